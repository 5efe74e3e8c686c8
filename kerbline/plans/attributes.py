"""Long-format feature-table columns for all types, and data quality checks on attribute values."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import parse_date
from kerbline.functions.lists import (
    ATTRIBUTE_ID_LIMIT,
    attribute_value,
    distinct_values,
    lookup_first,
    related_ids_of_type,
)
from kerbline.functions.sql import matching_labels, matches
from kerbline.object_types import BARRIER_FIELD, CONDITION, MATERIAL, RETAINING_EDGE
from kerbline.operators import catalogue
from kerbline.operators.attributes import (
    MATCHES_DATATYPE,
    get_catalogue_attribute_values,
)
from kerbline.operators.features import (
    QUALITY_COLUMNS,
    RELATION_LISTS,
    ROAD_REFERENCE_COLUMNS,
)
from kerbline.operators.flatten import normalize_column_names
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import scan, split_hint, total
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import IS_OPEN, get_current_rows
from kerbline.scratch import stage
from kerbline.sources.tables import read_table, read_tables

_QUALITY_COLUMN_NAMES = (
    "malemetode",
    "datafangstmetode",
    "noyaktighet",
    "synbarhet",
    "malemetode_hoyde",
    "datafangstmetode_hoyde",
    "noyaktighet_hoyde",
    "datafangstdato",
    "hoydereferanse",
)
_ATTRIBUTE_KEYS = ["type_id", "attribute_id"]


def _read_objects_and_attributes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    objects_df, types_df = read_tables(
        spark, data_dir, "road_objects", "catalogue_types"
    )
    return objects_df, catalogue.attributes(types_df)


def catalogue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute, parent and child labels that name each type's feature-table columns."""
    return catalogue.build_labels(read_table(spark, data_dir, "catalogue_types"))


def attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current object's value and `present` flag for every attribute of its type."""
    values_df = get_catalogue_attribute_values(
        *_read_objects_and_attributes(spark, data_dir)
    )
    return values_df.select(
        "object_id", "attribute_id", "type_id", "label", "value", "present"
    )


def geometry_quality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how and when each geometry attribute of every delivery was measured."""
    objects_df, attributes_df = _read_objects_and_attributes(spark, data_dir)
    field_aliases = zip(QUALITY_COLUMNS.values(), _QUALITY_COLUMN_NAMES, strict=True)
    return skew_safe_join(
        objects_df, attributes_df.filter("is_geometry"), ["type_id"]
    ).selectExpr(
        "row_id",
        "attribute_id",
        *(
            f"{attribute_value('attribute_id', field)} AS {alias}"
            for field, alias in field_aliases
        ),
    )


def relation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's parents and children, one row per related type in the catalogue."""
    allowed_relations_df = catalogue_labels(spark, data_dir).filter(
        "kind != 'attribute'"
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {related_ids_of_type(source, 'ref_id')}"
        for kind, source in RELATION_LISTS.items()
    )
    return skew_safe_join(
        read_table(spark, data_dir, "road_objects"), allowed_relations_df, ["type_id"]
    ).selectExpr(
        "row_id",
        "kind AS direction",
        "ref_id AS related_type_id",
        "id AS object_id",
        "column_name",
        f"CASE kind {when_clauses} END AS related_ids",
    )


def road_reference_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's twenty road-reference columns for every delivery."""
    objects_df = read_table(spark, data_dir, "road_objects")
    values_df = objects_df.selectExpr(
        "row_id", *(column.value for column in ROAD_REFERENCE_COLUMNS)
    )
    return normalize_column_names(
        values_df.toDF("row_id", *(c.header for c in ROAD_REFERENCE_COLUMNS))
    )


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalogue attribute's fill rate and distinct value count over open objects."""
    objects_df, attributes_df = _read_objects_and_attributes(spark, data_dir)
    counts_df = summarise(
        get_catalogue_attribute_values(objects_df, attributes_df, where=IS_OPEN),
        _ATTRIBUTE_KEYS,
        n_objects="count(*)",
        n_filled="count(nullif(value, ''))",
        n_distinct="count(DISTINCT nullif(value, ''))",
    )
    return attributes_df.join(counts_df, _ATTRIBUTE_KEYS, "left").selectExpr(
        *_ATTRIBUTE_KEYS,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_objects", "n_filled", "n_distinct")
        ),
        "n_filled / n_objects AS fill_rate",
    )


def attribute_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue rule violations in current objects, one row per object, attribute and rule.

    The rules are 'unlisted', 'repeated', 'required' (but missing), 'not_allowed' and 'wrong_type'.
    """
    objects_df, types_df = read_tables(
        spark, data_dir, "road_objects", "catalogue_types"
    )
    required_ids = f"filter({catalogue.catalogue_items('attribute')}, a -> a.obligatorisk).id AS required_ids"
    current_df = get_current_rows(
        objects_df, ids="egenskaper.id", texts="egenskaper.verdi"
    )
    values_df = (
        skew_safe_join(
            current_df, types_df.selectExpr("type_id", required_ids), ["type_id"]
        )
        .selectExpr(
            "*", "explode(array_union(nvl(ids, array()), required_ids)) AS attribute_id"
        )
        .filter(f"attribute_id < {ATTRIBUTE_ID_LIMIT}")
        .selectExpr(
            "object_id",
            *_ATTRIBUTE_KEYS,
            f"{lookup_first('ids', 'attribute_id', 'texts')} AS value",
            "array_size(ids) - array_size(array_remove(ids, attribute_id)) AS times",
        )
    )
    violated_rules = matching_labels(
        {
            "unlisted": "label IS NULL",
            "repeated": "times > 1",
            "required": "required AND value IS NULL",
            "not_allowed": "size(allowed) > 0 AND array_position(allowed, value) = 0",
            "wrong_type": f"value IS NOT NULL AND NOT {MATCHES_DATATYPE}",
        }
    )
    return skew_safe_join(
        values_df, catalogue.attributes(types_df), _ATTRIBUTE_KEYS, "left"
    ).selectExpr(
        "object_id", "attribute_id", f"explode({violated_rules}) AS rule", "value"
    )


def geometry_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stated accuracy of open objects' geometries by type and capture method.

    The median is exact. It is computed from cumulative counts over the histogram of accuracies.
    """
    objects_df, attributes_df = _read_objects_and_attributes(spark, data_dir)
    measurements_df = get_catalogue_attribute_values(
        objects_df,
        attributes_df.filter("is_geometry"),
        where=IS_OPEN,
        method="egenskaper.kvalitet.datafangstmetode",
        stated="egenskaper.kvalitet.`nøyaktighet`",
        captured="egenskaper.datafangstdato",
    ).filter("present")
    accuracies_df = measurements_df.selectExpr(
        "struct(type_id, method) AS kind",
        f"IF({matches('stated', '[0-9]{1,9}')}, try_cast(stated AS BIGINT), NULL) AS cm",
        f"{parse_date('captured')} AS day",
    )
    histogram = stage(
        summarise(accuracies_df, ["kind", "cm"], n="count(*)", oldest="min(day)")
    )
    totals_df = summarise(histogram.rows, ["kind"], n_rated="sum(IF(cm IS NULL, 0, n))")
    cumulative_df = scan(
        histogram.rows,
        ["kind"],
        ["cm"],
        split=split_hint(histogram),
        up_to=total("IF(cm IS NULL, 0, n)"),
    )
    median_bounds = [
        f"min(IF(up_to > (n_rated - {offset}) div 2, cm, NULL))" for offset in (0, 1)
    ]
    report_df = summarise(
        skew_safe_join(cumulative_df, totals_df, ["kind"]),
        ["kind"],
        n_measured="sum(n)",
        n_rated="max(n_rated)",
        median_cm=f"({' + '.join(median_bounds)}) / 2",
        worst_cm="max(cm)",
        oldest_capture="min(oldest)",
    )
    return report_df.selectExpr("kind.*", "* EXCEPT (kind)")


def objects_with_parent_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each retaining edge's material with the condition of its parent barrier fields."""
    objects_df = read_table(spark, data_dir, "road_objects")
    retaining_edges_df = get_current_rows(
        objects_df,
        where=f"type_id = {RETAINING_EDGE}",
        parents=distinct_values(
            related_ids_of_type("relasjoner.foreldre", BARRIER_FIELD)
        ),
        material=attribute_value(MATERIAL),
    ).selectExpr("object_id", "explode_outer(parents) AS parent_id", "material")
    barrier_fields_df = get_current_rows(
        objects_df,
        where=f"type_id = {BARRIER_FIELD}",
        parent_condition=attribute_value(CONDITION),
        parent_sluttdato="metadata.sluttdato",
    ).withColumnRenamed("object_id", "parent_id")
    return skew_safe_join(
        retaining_edges_df, barrier_fields_df, ["parent_id"], "left"
    ).selectExpr(
        "object_id",
        "parent_id",
        "material",
        "row_id IS NOT NULL AS parent_found",
        "parent_condition",
        "parent_sluttdato",
    )
