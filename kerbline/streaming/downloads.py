"""Streaming jobs that incrementally update tables as pages and deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import utc_hour
from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.segments import ROAD_CATEGORY, IN_SERVICE
from kerbline.operators.versions import get_full_current_rows
from kerbline.schemas import OBJECT, OBJECT_SECTIONS, SEGMENT
from kerbline.scratch import stage
from kerbline.service import HTTP_OK
from kerbline.sinks.keyed_table import insert_or_replace_older
from kerbline.sources.pages import (
    PAGE_ERROR,
    LATEST_ELEMENT_ORDER,
    elements,
    parse_responses,
)
from kerbline.streaming.runner import StreamRun, deduplicate_stream

# Add and retract lengths as decimals to avoid floating-point drift across micro-batches.
_METRES_TYPE = "DECIMAL(38, 9)"


def stream_object_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append each object version from the incoming pages to `objects`, exactly once.

    Failed and malformed responses are written to `quarantine`.
    """
    lineage_columns = ("page_id", "type_id", "fetched_at")
    with StreamRun(spark, out_dir, "stream_object_ingest", every) as run:
        responses_df = run.read(data_dir, "object_pages")
        objects_df = elements(
            parse_responses(responses_df, OBJECT), *lineage_columns
        ).selectExpr(
            "id AS object_id", "metadata.versjon", *lineage_columns, *OBJECT_SECTIONS
        )
        valid_df = objects_df.filter("object_id IS NOT NULL AND versjon IS NOT NULL")
        versions_df = deduplicate_stream(valid_df, ["object_id", "versjon"])
        path = run.append("objects", versions_df)
        unreadable_df = parse_responses(responses_df, {}).filter("NOT readable")
        quarantine_df = unreadable_df.selectExpr(
            *responses_df.columns, f"{PAGE_ERROR} AS verdict"
        )
        run.append("quarantine", deduplicate_stream(quarantine_df, ["page_id"]))
    written_df = spark.read.schema(versions_df.schema).parquet(path)
    return written_df.select(
        "object_id", "versjon", "page_id", "type_id", "metadata.sist_modifisert"
    )


def stream_current_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each object's latest row into `current`, ignoring late-arriving older deliveries."""
    with StreamRun(spark, out_dir, "stream_current_objects", every) as run:
        deliveries_df = run.read(data_dir, "road_objects")
        current_table = run.table("current", deliveries_df, ["id"])
        merge_rule = insert_or_replace_older("metadata.versjon", "fetched_at", "row_id")

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            current_table.merge(batch_id, get_full_current_rows(batch_df), merge_rule)

        run.for_each_batch("current", deliveries_df, upsert_batch)
    return current_table.read().selectExpr(
        "id AS object_id",
        "row_id",
        "type_id",
        "metadata.versjon",
        "fetched_at",
        "metadata.sluttdato",
        "geometri.wkt AS geometri",
    )


def stream_network_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count and length of open, drivable segments per county and category in `totals`.

    `segments` stores the contribution of each segment's latest delivery. Each micro-batch adds the
    new contributions to the totals and retracts the ones they replace.
    """
    group_keys = ["fylke", "vegkategori"]
    required_fields = (
        "segment_id",
        "fylke",
        "sluttdato",
        "lengde",
        "vegsystemreferanse",
    )
    with StreamRun(spark, out_dir, "stream_network_totals", every) as run:
        parsed_df = parse_responses(
            run.read(data_dir, "segment_pages"),
            {name: SEGMENT[name] for name in required_fields},
        )
        deliveries_df = elements(parsed_df, "fetched_at", "page_id").selectExpr(
            "segment_id",
            "fetched_at",
            "page_id",
            "pos",
            "fylke",
            ROAD_CATEGORY,
            f"IF({IN_SERVICE}, 1L, 0L) AS n",
            f"CAST(IF({IN_SERVICE}, coalesce(lengde, 0), 0) AS {_METRES_TYPE}) AS metres",
        )
        segments_table = run.table("segments", deliveries_df, ["segment_id"])
        totals_table = run.table(
            "totals", deliveries_df.select(*group_keys, "n", "metres"), group_keys
        )

        def update_totals(batch_df: DataFrame, batch_id: int) -> None:
            staged_latest = stage(
                first_per_key(batch_df, ["segment_id"], LATEST_ELEMENT_ORDER)
            )
            merge_rule = insert_or_replace_older("fetched_at", "page_id", "pos")
            segments_table.merge(batch_id, staged_latest.rows, merge_rule)
            upserted_df = segments_table.changes(batch_id)
            replaced_df = segments_table.read(
                before=batch_id, among=upserted_df.select("segment_id")
            )
            retractions_df = replaced_df.selectExpr(
                *group_keys, "-n AS n", "-metres AS metres"
            )
            combined_df = union(
                [totals_table.read(before=batch_id), upserted_df, retractions_df]
            )
            totals_df = summarise(
                combined_df, group_keys, n="sum(n)", metres="sum(metres)"
            )
            totals_table.commit(
                batch_id, totals_df, action="IF(n > 0, 'updated', 'deleted')"
            )

        run.for_each_batch(
            "totals", deliveries_df.filter("segment_id IS NOT NULL"), update_totals
        )
    return totals_table.read().selectExpr(
        *group_keys, "n AS n_segments", "double(metres) AS length_m"
    )


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of responses, failures and fetched objects per UTC hour in `health`."""
    with StreamRun(spark, out_dir, "stream_download_health", every) as run:
        responses_df = parse_responses(
            run.read(data_dir, "object_pages"), {}
        ).selectExpr(
            "page_id",
            f"{utc_hour('fetched_at')} AS hour_start",
            "status",
            "readable",
            "returnert",
        )
        hourly_df = summarise(
            deduplicate_stream(responses_df, ["page_id"]),
            ["hour_start"],
            n_responses="count(*)",
            n_failed=f"count_if(status != {HTTP_OK})",
            n_malformed=f"count_if(status = {HTTP_OK} AND NOT readable)",
            n_fetched="sum(returnert)",
        )
        health_table = run.upsert("health", hourly_df, ["hour_start"])
    return health_table.read().select(health_table.columns)
