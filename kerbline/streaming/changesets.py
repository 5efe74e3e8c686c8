"""Streaming jobs that monitor change sets as they are built and submitted."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operations import (
    LIFECYCLE_OPERATIONS,
    UPDATE_OPERATIONS,
    DuplicatePolicy,
    operation_in,
    filter_by_duplicate_policy,
)
from kerbline.operators.frames import summarise, union
from kerbline.operators.ordered import last_non_null_before, scan, split_hint
from kerbline.operators.outcomes import SUCCESS_STATUS
from kerbline.scratch import stage
from kerbline.sources.tables import read_table
from kerbline.streaming.runner import StreamRun, deduplicate_stream


def stream_changeset_guard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each change set's size and state in `sets` as entries are added.

    A set without duplicates is 'clean'. With duplicates, a close or restore set is 'refused', and a
    remove or update set is 'deduplicated'. The stream counts both distinct objects and distinct
    versions, so only one aggregated row per changed set is joined to `change_sets`, which is re-read
    for every micro-batch. Entries whose set hasn't arrived yet are stored with a null state. The
    arrival of a set also triggers an update, so it gets its state even if no further entry follows.
    """
    rejects_duplicates = operation_in(
        filter_by_duplicate_policy(DuplicatePolicy.REFUSE_OBJECT_TWICE)
    )
    accepts_entries = operation_in((*LIFECYCLE_OPERATIONS, *UPDATE_OPERATIONS))

    def with_state(counts_df: DataFrame) -> DataFrame:
        changesets_df = read_table(spark, data_dir, "change_sets").filter(
            accepts_entries
        )
        joined_df = counts_df.filter("n_added > 0").join(
            changesets_df, "changeset_id", "left"
        )
        n_unique = f"CASE WHEN {rejects_duplicates} THEN n_objects WHEN NOT ({rejects_duplicates}) THEN n_versions END"
        return joined_df.selectExpr(
            "changeset_id",
            "operation",
            "n_added",
            f"{n_unique} AS n_unique",
            f"CASE WHEN n_added = {n_unique} THEN 'clean' WHEN {rejects_duplicates} THEN 'refused'"
            " WHEN operation IS NOT NULL THEN 'deduplicated' END AS state",
        )

    with StreamRun(spark, out_dir, "stream_changeset_guard", every) as run:
        entries_df = run.read(data_dir, "change_entries")
        keys_df = entries_df.selectExpr(
            "changeset_id", "object_id", "explode(array(versjon, NULL)) AS versjon"
        )
        distinct_keys_df = deduplicate_stream(keys_df, keys_df.columns)
        new_changesets_df = run.read(data_dir, "change_sets").select("changeset_id")
        counts_df = summarise(
            union(
                [
                    entries_df.select("changeset_id", "entry_id"),
                    distinct_keys_df,
                    new_changesets_df,
                ]
            ),
            ["changeset_id"],
            n_added="count(entry_id)",
            n_versions="count(versjon)",
            n_objects="count(object_id) - count(versjon)",
        )
        sets_table = run.upsert("sets", counts_df, ["changeset_id"], with_state)
    return sets_table.read().filter("state IS NOT NULL").select(sets_table.columns)


def stream_submission_starts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_minutes: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Match each registration to its request's first start within `within_minutes`.

    Registrations without a match are flagged as stalled. The two responses may arrive in either
    order and with any delay, so each micro-batch recomputes the matches for the affected requests,
    including their stored responses, and upserts the rows that changed.
    """
    is_success = " OR ".join(
        f"(stage = '{name}' AND status = {SUCCESS_STATUS[name]})"
        for name in ("register", "start")
    )
    response_columns = ["response_id", "request_id", "received_at", "registers"]
    delay_micros = "unix_micros(next_start) - unix_micros(received_at)"
    started_at_expr = f"IF(registers AND {delay_micros} <= {int(within_minutes) * 60_000_000}, next_start, NULL)"
    with StreamRun(spark, out_dir, "stream_submission_starts", every) as run:
        responses_df = (
            run.read(data_dir, "submit_responses")
            .filter(is_success)
            .selectExpr(*response_columns[:3], "stage = 'register' AS registers")
        )
        template_df = responses_df.selectExpr("*", "received_at AS started_at")
        responses_table = run.table(
            "answers", template_df, ["response_id"], split_by=["request_id"]
        )

        def match_responses(batch_df: DataFrame, batch_id: int) -> None:
            existing_df = responses_table.read(
                before=batch_id, among=batch_df.select("request_id").distinct()
            )
            staged = stage(
                summarise(
                    union([existing_df, batch_df]),
                    response_columns,
                    is_new="count(action) = 0",
                    was_started_at="max(started_at)",
                )
            )
            with_next_start_df = scan(
                staged.rows,
                ["request_id"],
                ["-unix_micros(received_at)", "registers", "response_id"],
                split=split_hint(staged),
                next_start=last_non_null_before("IF(registers, NULL, received_at)"),
            )
            matched_df = with_next_start_df.selectExpr(
                "*", f"{started_at_expr} AS started_at"
            )
            changed_df = matched_df.filter(
                "is_new OR NOT started_at <=> was_started_at"
            )
            responses_table.commit(
                batch_id, changed_df, action="IF(is_new, 'inserted', 'updated')"
            )

        run.for_each_batch("answers", responses_df, match_responses)
    registrations_df = responses_table.read().filter("registers")
    return registrations_df.selectExpr(
        "response_id",
        "request_id",
        "received_at AS registered_at",
        "started_at",
        "started_at IS NULL AS stalled",
    )
