"""A published snapshot of the stored object versions, with a data-skipping index.

Counties, municipalities and roads are array columns, which Parquet statistics can't prune on.
Rows are therefore clustered by counties and object type, and an index summarizes the contents of
each cluster in each file.

Each publish creates a new generation, committed through a manifest on any storage backend. Readers
open the latest generation and stay pinned to it. The owner is responsible for deleting old ones.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import is_committed, resolve_output_path
from kerbline.filesystem import FileSystem
from kerbline.functions.dates import day_literal, is_active_on
from kerbline.functions.lists import distinct_values
from kerbline.functions.sql import Sql, alias_columns, all_of, literals, matches
from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.requests import (
    requires_history,
    select_included_sections,
    object_condition,
    parse_road_tokens,
)
from kerbline.operators.versions import VALIDITY_PERIOD, get_latest_rows_per_version
from kerbline.schemas import TABLES, table_ddl
from kerbline.scratch import scratch_scope, stage
from kerbline.sinks.outputs import fingerprint_inputs, publish, read_report

INDEX_KEYS = ["type_id", "counties"]

_OBJECT_FIELDS = TABLES["road_objects"]
# Whether a row is its object's highest version, across the whole store and within its type.
_VERSION_FLAGS = {"is_current": "boolean", "is_latest_of_type": "boolean"}
_COUNTIES = f"array_join(sort_array({distinct_values('lokasjon.fylker')}), ',')"
_CLUSTERING_EXPRS = {
    "counties": _COUNTIES,
    "first_county": "IF(counties = '', 'none', substring_index(counties, ',', 1))",
    "unended": "metadata.sluttdato IS NULL",
    "kommuner": "lokasjon.kommuner",
    "startdato": "metadata.startdato",
}
# A large cluster spans many files, split by open-ended status, municipality and start date.
_CLUSTERING_KEYS = [
    "first_county",
    "counties",
    "type_id",
    "unended",
    "kommuner",
    "startdato",
    "row_id",
]
_ROAD_LABELS = """transform(lokasjon.vegsystemreferanser.vegsystem, road ->
    concat(road.vegkategori, '/', nvl(road.fase, ''), '/', nvl(string(road.nummer), '')))"""
# Aggregates for row- or file-level entries; `counted` prevents double counting after the explode.
_INDEX_AGGREGATES = {
    **{
        n: f"sum(IF(counted, {n}, 0))"
        for n in ("n_versions", "n_current", "n_latest_of_type")
    },
    "kommuner": "sort_array(collect_set(listed.kommuner))",
    "roads": "sort_array(collect_set(listed.roads))",
    "first_day": "min(first_day)",
    "end_day": "IF(count(end_day) = count(*), max(end_day), NULL)",
}


@dataclass(frozen=True)
class IndexedStore:
    """Reader for one generation of a store."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per cluster: counts, `kommuner`, `roads`, validity period and `files`."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def files(
        self, type_id: int | None = None, /, **parameters: str | None
    ) -> list[str]:
        """Return the paths of the files that may contain rows matching the request."""
        index_df = self.spark.read.parquet(f"{self.folder}/file_index")
        candidates_df = (
            index_df.filter(_pruning_predicate(type_id, parameters))
            .select("file")
            .distinct()
        )
        return sorted(
            f"{self.folder}/rows/{file}" for (file,) in candidates_df.collect()
        )

    def select(
        self, type_id: int | None = None, /, **parameters: str | None
    ) -> DataFrame:
        """Return the same result as `select_objects` on the published rows, without a shuffle."""
        conditions = [object_condition(**parameters), *_type_filters(type_id)]
        if not requires_history(parameters):
            conditions.append("is_current" if type_id is None else "is_latest_of_type")
        reader = self.spark.read.schema(table_ddl(_OBJECT_FIELDS | _VERSION_FLAGS))
        df = reader.load(self.files(type_id, **parameters), "parquet")
        return select_included_sections(
            df.filter(all_of(conditions)).drop(*_VERSION_FLAGS), parameters
        )


def _type_filters(type_id: int | None) -> list[Sql]:
    return [] if type_id is None else [f"type_id = {int(type_id)}"]


def _pruning_predicate(type_id: int | None, parameters: dict[str, str | None]) -> Sql:
    """Build a predicate that keeps every index entry whose rows may match the request."""
    conditions = _type_filters(type_id)
    area_exprs = {
        "fylke": "try_cast(split(counties, ',') AS ARRAY<BIGINT>)",
        "kommune": "kommuner",
    }
    for key, array_expr in area_exprs.items():
        if parameters.get(key) is not None:
            area_codes = map(int, str(parameters[key]).split(","))
            conditions.append(
                f"arrays_overlap({array_expr}, array({literals(area_codes)}))"
            )
    if tokens := parameters.get("vegsystemreferanse"):
        patterns = (
            "/".join("(?s:.*)" if part is None else str(part) for part in token)
            for token in parse_road_tokens(tokens)
        )
        conditions.append(
            f"exists(roads, road -> {matches('road', '|'.join(patterns))})"
        )
    if as_of_date := parameters.get("tidspunkt"):
        conditions.append(
            is_active_on("first_day", "end_day", day_literal(str(as_of_date)))
        )
    if not requires_history(parameters):
        conditions.append(
            "n_current > 0" if type_id is None else "n_latest_of_type > 0"
        )
    return all_of(conditions)


def _list_generations(spark: SparkSession, path: str) -> list[str]:
    folders = (f"{path}/{name}" for name in FileSystem(spark, path).names(path))
    return [
        folder for folder in folders if is_committed(spark, folder, by_manifest=True)
    ]


def open_store(spark: SparkSession, path: str) -> IndexedStore:
    """Open the latest committed generation at `path`."""
    if not (generations := _list_generations(spark, path)):
        raise FileNotFoundError(f"No store has been published in {path}")
    return IndexedStore(spark, resolve_output_path(spark, generations[-1]))


def publish_store(objects: DataFrame, path: str, rows_per_file: int) -> IndexedStore:
    """Publish the latest row per object version, unless the input fingerprint is unchanged."""
    if rows_per_file < 1:
        raise ValueError("A file must have room for at least one row")
    spark = objects.sparkSession
    report = {"input_files": fingerprint_inputs([objects])}
    latest = _list_generations(spark, path)[-1:]
    if not latest or read_report(spark, latest[0]) != report:
        generation_no = int(latest[0].rpartition("-")[2]) + 1 if latest else 0
        write = partial(_write_generation, objects, rows_per_file, report)
        publish(
            spark, f"{path}/generation-{generation_no:010d}", write, by_manifest=True
        )
    return open_store(spark, path)


def _write_generation(
    objects: DataFrame, rows_per_file: int, report: dict, path: str
) -> dict:
    with scratch_scope():
        clustered_df = _cluster_rows(objects).select(
            *_OBJECT_FIELDS, *_VERSION_FLAGS, "counties", "first_county"
        )
        writer = clustered_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{path}/rows", partitionBy="first_county")

    spark = objects.sparkSession
    entry_exprs = {
        "file": "substring_index(_metadata.file_path, '/', -2)",
        "n_versions": "1L",
        "n_current": "bigint(is_current)",
        "n_latest_of_type": "bigint(is_latest_of_type)",
        "kommuner": distinct_values("lokasjon.kommuner"),
        "roads": distinct_values(_ROAD_LABELS),
        "first_day": VALIDITY_PERIOD["start_day"],
        "end_day": VALIDITY_PERIOD["end_day"],
    }
    written_df = spark.read.schema(clustered_df.schema).parquet(f"{path}/rows")
    file_index_df = _aggregate_index_entries(
        written_df.selectExpr(*INDEX_KEYS, *alias_columns(entry_exprs)),
        [*INDEX_KEYS, "file"],
    )
    file_index_df.write.parquet(f"{path}/file_index")
    file_index_df = spark.read.schema(file_index_df.schema).parquet(
        f"{path}/file_index"
    )
    _aggregate_index_entries(
        file_index_df, INDEX_KEYS, files="sort_array(collect_set(file))"
    ).write.parquet(f"{path}/index")
    return report


def _cluster_rows(objects: DataFrame) -> DataFrame:
    """Return the latest row per version with its `_VERSION_FLAGS`, sorted by `_CLUSTERING_KEYS`.

    Joining the flags onto the full rows would cost an extra shuffle of those rows. Instead, flags
    and rows are unioned and range-partitioned together, and a window copies the flags to each row.
    """
    keyed_df = objects.selectExpr(*_OBJECT_FIELDS, *alias_columns(_CLUSTERING_EXPRS))
    flags_df = keyed_df.select(*_CLUSTERING_KEYS).join(
        _compute_version_flags(objects), "row_id"
    )
    combined_df = union(
        [keyed_df.selectExpr("*", "true AS is_row"), flags_df]
    ).repartitionByRange(*_CLUSTERING_KEYS)
    flag_exprs = {
        flag: f"max({flag}) OVER (PARTITION BY {', '.join(_CLUSTERING_KEYS)})"
        for flag in _VERSION_FLAGS
    }
    flagged_df = combined_df.selectExpr(
        *keyed_df.columns, "is_row", *alias_columns(flag_exprs)
    )
    return flagged_df.filter("is_row AND is_current IS NOT NULL").sortWithinPartitions(
        *_CLUSTERING_KEYS
    )


def _compute_version_flags(objects: DataFrame) -> DataFrame:
    """Return `row_id` and `_VERSION_FLAGS` for each version's latest row, using only key columns."""
    versions_df = stage(get_latest_rows_per_version(objects)).rows
    latest_of_type_df = first_per_key(
        versions_df, ["object_id", "type_id"], "versjon DESC"
    )
    current_df = first_per_key(versions_df, ["object_id"], "versjon DESC")
    row_ids_df = union(
        df.select("row_id") for df in (versions_df, latest_of_type_df, current_df)
    )
    return summarise(
        row_ids_df,
        ["row_id"],
        is_current="count(*) = 3",
        is_latest_of_type="count(*) >= 2",
    )


def _aggregate_index_entries(
    entries_df: DataFrame, keys: list[str], **extra_aggs: Sql
) -> DataFrame:
    zipped_expr = "arrays_zip(kommuner, roads)"
    exploded_df = entries_df.selectExpr(
        "*", f"posexplode_outer({zipped_expr}) AS (at, listed)"
    )
    return summarise(
        exploded_df.selectExpr("*", "nvl(at, 0) = 0 AS counted"),
        keys,
        **_INDEX_AGGREGATES,
        **extra_aggs,
    )
