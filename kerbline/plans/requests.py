"""Serve download requests from stored deliveries without calling the service again."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.sql import matching_labels, literal
from kerbline.operators.flatten import flatten, normalize_column_names
from kerbline.operators.frames import summarise
from kerbline.operators.requests import (
    match_saved_requests,
    object_condition,
    matches_road_tokens,
    parse_request,
    parse_saved_requests,
    select_objects,
    join_sections,
)
from kerbline.operators.versions import (
    get_current_rows,
    get_versions_as_of,
    get_full_current_rows,
)
from kerbline.scratch import stage
from kerbline.sinks.outputs import JobOutput
from kerbline.sinks.task_files import create_folders
from kerbline.sources.tables import read_table, read_tables


def current_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each object's current row to the `current` table and return it with delivery counts."""
    objects = read_table(spark, data_dir, "road_objects")
    output = JobOutput(out_dir, "current_objects", [objects])
    current_rows = output.table("current", get_full_current_rows(objects))
    counts = summarise(
        objects,
        ["id"],
        n_deliveries="count(*)",
        n_versions="count(DISTINCT metadata.versjon)",
    )
    return current_rows.join(counts, "id").selectExpr(
        "id AS object_id",
        "row_id",
        "type_id",
        "metadata.versjon",
        "metadata.startdato",
        "metadata.sluttdato",
        "n_deliveries",
        "n_versions",
    )


def requested_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    request: str = "vegsystemreferanse=E,R,F&tidspunkt=2015-01-01&inkluder=metadata,geometri",
    type_id: int | None = None,
) -> DataFrame:
    """Run a request with any parameter combination and return the requested sections, flattened."""
    objects = read_table(spark, data_dir, "road_objects")
    return normalize_column_names(
        flatten(select_objects(objects, type_id, **parse_request(request)))
    )


def objects_in_area(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: tuple[str, ...] = (
        "fylke=50,34",
        "kommune=5071,3471",
        "fylke=50&kommune=5072,3471",
    ),
) -> DataFrame:
    """Return the current objects in each request's counties and municipalities, in one pass."""
    matching_requests_expr = matching_labels(
        {request: object_condition(**parse_request(request)) for request in requests}
    )
    current_rows = get_current_rows(
        read_table(spark, data_dir, "road_objects"),
        answered=matching_requests_expr,
        fylker="lokasjon.fylker",
        kommuner="lokasjon.kommuner",
    )
    return current_rows.selectExpr(
        "explode(answered) AS request",
        "object_id",
        "type_id",
        "versjon",
        "fylker",
        "kommuner",
    )


def objects_on_roads(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: tuple[str, ...] = ("EV6", "RV3,FV65", "E,R,F"),
) -> DataFrame:
    """Return the current objects on each request's roads, with the matching road references."""
    match_structs = ", ".join(
        f"struct({literal(tokens)} AS request, filter(lokasjon.vegsystemreferanser,"
        f" r -> {matches_road_tokens('r.vegsystem', tokens)}).kortform AS matched)"
        for tokens in requests
    )
    current_rows = get_current_rows(
        read_table(spark, data_dir, "road_objects"),
        answers=f"filter(array({match_structs}), answer -> size(answer.matched) > 0)",
    )
    return current_rows.selectExpr("object_id", "type_id", "inline(answers)").select(
        "request", "object_id", "type_id", "matched"
    )


def objects_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    days: tuple[str, ...] = ("2000-01-01", "2015-01-01", "2025-01-01"),
) -> DataFrame:
    """Return point-in-time snapshots with each object's highest valid version on each date."""
    versions = get_versions_as_of(read_table(spark, data_dir, "road_objects"), days)
    return versions.select("tidspunkt", "object_id", "row_id", "type_id", "versjon")


def saved_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all saved requests as one batch and write matching versions to `extracts/extract_id=N`.

    Each partition contains JSON Lines files with the requested sections. A request with no
    matches gets an empty directory. Invalid requests are written to `invalid_requests` with the
    validation error. Returns the version and object counts for each request.
    """
    objects, saved_requests = read_tables(
        spark, data_dir, "road_objects", "extract_requests"
    )
    output = JobOutput(out_dir, "saved_extracts", [objects, saved_requests])
    requests = stage(parse_saved_requests(saved_requests)).rows
    invalid_requests = requests.filter("problem IS NOT NULL").select(
        *saved_requests.columns, "problem"
    )
    output.set_aside("invalid_requests", invalid_requests)

    matched_versions = stage(match_saved_requests(objects, requests)).rows
    matched_extract_ids = matched_versions.select("extract_id").distinct()
    # Rebalancing coalesces a small extract into one file but still splits a large one across tasks.
    extracts = join_sections(matched_versions, objects, requests).hint(
        "rebalance", "extract_id"
    )

    def write_extracts(path: str) -> None:
        extracts.write.partitionBy("extract_id").json(path)
        unmatched_extract_ids = (
            requests.filter("problem IS NULL")
            .select("extract_id")
            .subtract(matched_extract_ids)
        )
        create_folders(
            unmatched_extract_ids.selectExpr(
                "'extract_id=' || extract_id AS folder_name"
            ),
            path,
        )

    output.publish("extracts", write_extracts)
    counts = summarise(
        matched_versions,
        ["extract_id"],
        n_rows="count(*)",
        n_objects="count(DISTINCT object_id)",
    )
    return requests.join(counts, "extract_id", "left").selectExpr(
        "extract_id",
        "problem IS NULL AS valid",
        *(
            f"IF(problem IS NULL, coalesce({column}, 0), NULL) AS {column}"
            for column in ("n_rows", "n_objects")
        ),
    )
