"""Track object changes across versions and over time."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import day_literal, ceil_to_year, is_active_on
from kerbline.functions.lists import ATTRIBUTE_ID_LIMIT, lookup_first
from kerbline.functions.sql import Sql, matching_labels
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import bit_or_before, last_non_null_before
from kerbline.operators.versions import (
    HIGHEST_VERSION_FIRST,
    VALIDITY_PERIOD,
    scan_versions,
    get_latest_rows_per_version,
)
from kerbline.sources.tables import read_table

_YEARS_PER_BITMASK = 62


def _read_versioned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_objects").filter(
        "metadata.versjon IS NOT NULL"
    )


def version_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and other version history errors that break point-in-time queries."""
    versions = scan_versions(
        _read_versioned_deliveries(spark, data_dir),
        VALIDITY_PERIOD,
        before=last_non_null_before("struct(versjon, end_day)"),
    )
    faults = matching_labels(
        {
            "no_start": "start_day IS NULL",
            "ends_before_start": "end_day < start_day",
            "skipped_number": "before.versjon + 1 < versjon",
            "gap": "start_day > before.end_day",
            "overlap": "before IS NOT NULL AND start_day IS NOT NULL"
            " AND coalesce(before.end_day > start_day, true)",
        }
    )
    return versions.selectExpr(
        "object_id",
        "versjon",
        f"explode({faults}) AS fault",
        "before.versjon AS previous_versjon",
    )


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute values added, removed or changed between consecutive versions."""
    versions = scan_versions(
        _read_versioned_deliveries(spark, data_dir),
        {"ids": "coalesce(egenskaper.id, array())", "texts": "egenskaper.verdi"},
        before=last_non_null_before("struct(versjon, ids, texts)"),
    )
    attributes = versions.selectExpr(
        "*", "explode(array_union(ids, before.ids)) AS attribute_id"
    )
    value_pairs = attributes.filter(f"attribute_id < {ATTRIBUTE_ID_LIMIT}").selectExpr(
        "object_id",
        "versjon",
        "attribute_id",
        "before.versjon AS previous_versjon",
        f"{lookup_first('before.ids', 'attribute_id', 'before.texts')} AS old_value",
        f"{lookup_first('ids', 'attribute_id', 'texts')} AS new_value",
    )
    return value_pairs.filter("NOT old_value <=> new_value").selectExpr(
        "*",
        "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'"
        " ELSE 'changed' END AS change",
    )


def changes_between_days(
    spark: SparkSession,
    data_dir: str,
    *,
    old_day: str = "2015-01-01",
    new_day: str = "2025-01-01",
) -> DataFrame:
    """Return the objects that were added, removed or revised between two dates."""

    def row_id_as_of(day: str) -> Sql:
        is_active = is_active_on("start_day", "end_day", day_literal(day))
        return f"(max(struct(versjon, row_id)) FILTER (WHERE {is_active})).row_id"

    snapshots = summarise(
        get_latest_rows_per_version(
            read_table(spark, data_dir, "road_objects"), **VALIDITY_PERIOD
        ),
        ["object_id"],
        old_row_id=row_id_as_of(old_day),
        new_row_id=row_id_as_of(new_day),
    )
    return snapshots.filter("NOT old_row_id <=> new_row_id").selectExpr(
        "*",
        "CASE WHEN old_row_id IS NULL THEN 'appeared' WHEN new_row_id IS NULL THEN 'vanished'"
        " ELSE 'revised' END AS change",
    )


def yearly_object_stock(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Return the object count and total length per type as of 1 January of each year.

    Each version's active years are encoded as bitmasks, with years covered by higher versions
    cleared. Rows are exploded by year only just before the final aggregation, so the exploded
    rows are never shuffled.
    """
    if last_year < first_year:
        raise ValueError("The last year lies before the first")
    base_years = range(first_year, last_year + 1, _YEARS_PER_BITMASK)

    def mask_years_before(day: Sql, base_year: int) -> Sql:
        bit_count = f"least({ceil_to_year(day)} - {base_year}, {_YEARS_PER_BITMASK})"
        return f"(shiftleft(1L, greatest({bit_count}, 0)) - 1)"

    year_masks = {
        f"years_{i}": f"{mask_years_before(VALIDITY_PERIOD['end_day'], base_year)}"
        f" & ~{mask_years_before(VALIDITY_PERIOD['start_day'], base_year)}"
        for i, base_year in enumerate(base_years)
    }
    versions = scan_versions(
        read_table(spark, data_dir, "road_objects"),
        {**year_masks, "length_m": "coalesce(lokasjon.lengde, 0)"},
        order=HIGHEST_VERSION_FIRST,
        **{f"taken_{mask}": bit_or_before(mask) for mask in year_masks},
    )
    effective_masks = ", ".join(
        f"{mask} & ~coalesce(taken_{mask}, 0)" for mask in year_masks
    )
    mask_index, bit_index = (
        f"int((year - {first_year}) {op} {_YEARS_PER_BITMASK})" for op in ("DIV", "%")
    )
    exploded = versions.selectExpr(
        "type_id", "length_m", f"array({effective_masks}) AS years"
    ).selectExpr("*", f"explode(sequence({first_year}, {last_year})) AS year")
    return summarise(
        exploded.filter(f"bit_get(years[{mask_index}], {bit_index}) = 1"),
        ["year", "type_id"],
        n_objects="count(*)",
        length_m="sum(length_m)",
    )
