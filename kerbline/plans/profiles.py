"""Data profiling with mergeable sketches, whose size is independent of the data volume."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import utc_month
from kerbline.functions.lists import ATTRIBUTE_ID_LIMIT, distinct_values, lookup_first
from kerbline.functions.sql import literal, matches
from kerbline.operators import catalogue
from kerbline.operators.attributes import (
    DECIMAL_PATTERN,
    IS_NUMERIC_DATATYPE,
    get_catalogue_attribute_values,
)
from kerbline.operators.frames import summarise
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.sources.tables import read_table, read_tables

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_HLL_BITS = 14
# The rank error of a quantile is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_VALUE_BUCKETS = 256


def approx_objects_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and estimate distinct objects per county and month.

    A null county or month marks a rollup over that dimension. Totals across months are computed
    by merging the monthly sketches, which avoids a second scan.
    """
    deliveries = (
        read_table(spark, data_dir, "road_objects")
        .filter("array_max(lokasjon.fylker) IS NOT NULL")
        .selectExpr(
            "id",
            f"{utc_month('fetched_at')} AS month",
            f"explode(array_append({distinct_values('lokasjon.fylker')}, NULL)) AS fylke",
        )
    )
    group_keys = ["fylke", "month"]
    monthly_sketches = summarise(
        deliveries, group_keys, n="count(*)", ids=f"hll_sketch_agg(id, {_HLL_BITS})"
    )
    rollup_rows = monthly_sketches.selectExpr(
        "fylke", "explode(array(month, NULL)) AS month", "n", "ids"
    )
    return summarise(
        rollup_rows.filter("fylke IS NOT NULL OR month IS NOT NULL"),
        group_keys,
        n_rows="sum(n)",
        approx_objects="hll_sketch_estimate(hll_union_agg(ids))",
    )


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric attribute's range and approximate quantiles to help find unit errors."""
    objects, catalogue_types = read_tables(
        spark, data_dir, "road_objects", "catalogue_types"
    )
    parse_number_expr = f"IF({matches('text', DECIMAL_PATTERN)}, double(text), NULL)"
    numeric_values = get_catalogue_attribute_values(
        objects,
        catalogue.attributes(catalogue_types).filter(IS_NUMERIC_DATATYPE),
        number=f"transform(egenskaper.verdi, text -> {parse_number_expr})",
    ).filter("number IS NOT NULL")
    quantiles_expr = (
        f"approx_percentile(number, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return summarise(
        numeric_values,
        ["type_id", "attribute_id"],
        n_values="count(*)",
        min_value="min(number)",
        max_value="max(number)",
        p50=f"{quantiles_expr}[0]",
        p90=f"{quantiles_expr}[1]",
        p99=f"{quantiles_expr}[2]",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.05
) -> DataFrame:
    """Find each attribute's values with a frequency of at least `min_share` across all deliveries.

    The first pass counts values per hash bucket. A frequent value can only occur in a frequent
    bucket, so the second pass computes exact counts for those buckets only. This avoids shuffling
    the long tail of unique values.
    """
    values = (
        read_table(spark, data_dir, "road_objects")
        .selectExpr("egenskaper.id AS ids", "egenskaper.verdi AS texts")
        .selectExpr("*", "explode(array_distinct(ids)) AS attribute_id")
        .selectExpr(
            "attribute_id", f"{lookup_first('ids', 'attribute_id', 'texts')} AS value"
        )
        .filter(f"attribute_id < {ATTRIBUTE_ID_LIMIT} AND value IS NOT NULL")
        .selectExpr("*", f"pmod(xxhash64(value), {_VALUE_BUCKETS}) AS bucket")
    )
    is_frequent = f"approx_count / n_values >= {literal(float(min_share))}"
    bucket_keys = ["attribute_id", "bucket"]
    bucket_counts = summarise(values, bucket_keys, approx_count="count(*)").selectExpr(
        "*", "sum(approx_count) OVER (PARTITION BY attribute_id) AS n_values"
    )
    frequent_buckets = stage(
        bucket_counts.filter(is_frequent).drop("approx_count")
    ).rows
    return summarise(
        skew_safe_join(values, frequent_buckets, bucket_keys),
        ["attribute_id", "value"],
        approx_count="count(*)",
        n_values="max(n_values)",
    ).filter(is_frequent)
