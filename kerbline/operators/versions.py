"""Deduplicate deliveries into object versions.

The store holds every delivery (fetched record) of every version of an object. A version's
*latest row* is its most recent delivery. An object's *current row* is the latest row of its
highest version, where a null version number ranks lowest.

Callers specify the columns they need. These are projected before the shuffle, to avoid reading
and shuffling whole objects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.dates import (
    day_literal,
    is_active_on,
    is_open_ended,
    parse_date,
)
from kerbline.functions.sql import Sql, alias_columns
from kerbline.operators.frames import first_per_key
from kerbline.operators.ordered import RunningAggregate, scan
from kerbline.operators.skew import has_large_group

LATEST_DELIVERY_FIRST = "fetched_at DESC, row_id DESC"
# `scan` only sorts ascending; the bitwise complement reverses the order of any version number.
HIGHEST_VERSION_FIRST = ("versjon IS NULL", "~versjon")
IS_OPEN = is_open_ended("metadata.sluttdato")
VALIDITY_PERIOD = {
    "start_day": parse_date("metadata.startdato"),
    "end_day": parse_date("metadata.sluttdato"),
}


def _select_deliveries(objects_df: DataFrame, columns: dict[str, Sql]) -> DataFrame:
    base_columns = [
        "id AS object_id",
        "metadata.versjon AS versjon",
        "type_id",
        "fetched_at",
        "row_id",
    ]
    return objects_df.selectExpr(*base_columns, *alias_columns(columns))


def get_full_latest_rows_per_version(objects_df: DataFrame) -> DataFrame:
    """Return the latest row of each version, with all columns."""
    return first_per_key(objects_df, ["id", "metadata.versjon"], LATEST_DELIVERY_FIRST)


def get_full_current_rows(objects_df: DataFrame) -> DataFrame:
    """Return the current row of each object, with all columns."""
    return first_per_key(
        objects_df, ["id"], f"metadata.versjon DESC, {LATEST_DELIVERY_FIRST}"
    )


def get_latest_rows_per_version(objects_df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Return the latest row of each version.

    The output has object_id, versjon, type_id, fetched_at, row_id and `columns`.
    """
    return first_per_key(
        _select_deliveries(objects_df, columns),
        ["object_id", "versjon"],
        LATEST_DELIVERY_FIRST,
    )


def get_current_rows(
    objects_df: DataFrame, /, where: Sql = "true", **columns: Sql
) -> DataFrame:
    """Return the current rows matching `where`, with the schema of `get_latest_rows_per_version`.

    The filter can't be applied before ranking, as an older delivery could then be selected as
    current. Deliveries that fail it are still ranked, but with their `columns` set to null.
    """
    masked_columns = {
        name: f"IF({where}, {expr}, NULL)" for name, expr in columns.items()
    }
    deliveries_df = _select_deliveries(objects_df, {"_wanted": where, **masked_columns})
    current_df = first_per_key(
        deliveries_df, ["object_id"], f"versjon DESC, {LATEST_DELIVERY_FIRST}"
    )
    return current_df.filter("_wanted").drop("_wanted")


def get_versions_as_of(
    objects_df: DataFrame, days: Sequence[str], /, **columns: Sql
) -> DataFrame:
    """Return the latest row of each object's highest version valid on each date (`tidspunkt`)."""
    candidates_df = (
        get_latest_rows_per_version(objects_df, **VALIDITY_PERIOD, **columns)
        .selectExpr(
            "*", f"explode(array({', '.join(map(day_literal, days))})) AS tidspunkt"
        )
        .filter(is_active_on("start_day", "end_day", "tidspunkt"))
    )
    return first_per_key(candidates_df, ["object_id", "tidspunkt"], "versjon DESC")


def scan_versions(
    objects_df: DataFrame,
    columns: dict[str, Sql],
    order: Sequence[Sql] = ("versjon",),
    per: Sequence[str] = (),
    **running_aggregates: RunningAggregate,
) -> DataFrame:
    """Return each version's latest row with `columns` and running aggregates over the versions.

    The aggregates are partitioned by object and by the columns in `per`.
    """
    deliveries_df = _select_deliveries(objects_df, columns)
    is_skewed = has_large_group(objects_df, ["id"])
    if not is_skewed:
        # Repartition up front so that the deduplication and the scan share one shuffle.
        deliveries_df = deliveries_df.repartition("object_id")
    latest_df = first_per_key(
        deliveries_df, ["object_id", "versjon"], LATEST_DELIVERY_FIRST
    )
    return scan(
        latest_df, ["object_id", *per], order, split=is_skewed, **running_aggregates
    )
