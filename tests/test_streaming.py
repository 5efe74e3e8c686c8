"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.jobs import get_reference_sql, with_shared_definitions
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.streaming import changesets, downloads
from kerbline.streaming.runner import FILES_PER_BATCH
from tests.builders import make_changeset, make_entry
from tests.comparison import assert_matches_sql, run_sql
from tests.unruly_registry import generate_dirty_tables

ROWS = generate_dirty_tables(seed=11)


def split_into_batches(table_name: str) -> list[list[dict]]:
    rows = random.Random(1).sample(ROWS[table_name], len(ROWS[table_name]))
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (downloads.stream_current_objects, "road_objects"),
        (downloads.stream_network_totals, "segment_pages"),
        (downloads.stream_download_health, "object_pages"),
        (changesets.stream_changeset_guard, "change_entries"),
        (changesets.stream_submission_starts, "submit_responses"),
    ],
)
def test_failure_between_sink_commit_and_checkpoint_creates_no_duplicates(
    spark, tables, out, configure, monkeypatch, job, source
):
    configure({FILES_PER_BATCH: 1})
    first_batch, second_batch, late_batch = split_into_batches(source)
    tables(change_sets=ROWS["change_sets"], **{source: first_batch})
    data_dir = tables(**{source: second_batch})
    original_commit = KeyedTable.commit

    def commit_then_fail(table, batch_id, *args, **kwargs):
        original_commit(table, batch_id, *args, **kwargs)
        if batch_id == 1:
            raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "commit", commit_then_fail)
        job(spark, data_dir, str(out))

    tables(**{source: late_batch})
    assert_matches_sql(
        job(spark, data_dir, str(out)).toArrow(), get_reference_sql(job), data_dir
    )
    assert not spark.streams.active


def test_ingest_deduplicates_deliveries_by_object_version(spark, tables, out):
    for rows in split_into_batches("object_pages"):
        data_dir = tables(object_pages=rows)
        ingested = downloads.stream_object_ingest(spark, data_dir, str(out)).collect()

    def query_expected_rows(statement: str) -> set[tuple]:
        table = run_sql(with_shared_definitions(statement), data_dir)
        return {tuple(row.values()) for row in table.to_pylist()}

    delivered = query_expected_rows("""-- uses: delivered_objects
        SELECT object_id, versjon, page_id, type_id, sist_modifisert FROM delivered_objects
        WHERE object_id IS NOT NULL AND versjon IS NOT NULL""")
    assert set(ingested) <= delivered
    assert sorted(row[:2] for row in ingested) == sorted({row[:2] for row in delivered})

    quarantined = spark.read.parquet(f"{out}/quarantine").select("page_id").collect()
    unreadable = query_expected_rows(
        "-- uses: responses\nSELECT page_id FROM responses WHERE NOT readable"
    )
    assert sorted(quarantined) == sorted(unreadable)


def test_running_guard_picks_up_changesets_created_after_startup(spark, tables, out):
    def add_changeset(changeset_id: int) -> str:
        tables(change_sets=[make_changeset(changeset_id, "Lukk")])
        return tables(
            change_entries=[
                make_entry(10 * changeset_id + n, changeset_id, 7)
                for n in range(changeset_id)
            ]
        )

    data_dir = add_changeset(1)
    with ThreadPoolExecutor() as pool:
        guard_future = pool.submit(
            changesets.stream_changeset_guard,
            spark,
            data_dir,
            str(out),
            every="1 second",
        )
        while not spark.streams.active and not guard_future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_changeset(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert {row[0]: row.state for row in guard_future.result().collect()} == {
        1: "clean",
        2: "refused",
    }


def test_stream_leaves_session_config_unchanged(spark, tables):
    original_conf = spark.conf.getAll
    assert downloads.stream_download_health(spark, tables()).isEmpty()
    assert spark.conf.getAll == original_conf


def test_guard_assigns_state_to_changeset_arriving_after_its_entries(
    spark, tables, out
):
    entries = [make_entry(1, 1, 7), make_entry(2, 2, 7), make_entry(3, 2, 7, versjon=2)]
    data_dir = tables(change_sets=[make_changeset(1, "Lukk")], change_entries=entries)
    clean_row = (1, "Lukk", 1, 1, "clean")
    refused_row = (2, "Lukk", 2, 1, "refused")
    assert changesets.stream_changeset_guard(spark, data_dir, str(out)).collect() == [
        clean_row
    ]
    tables(change_sets=[make_changeset(2, "Lukk"), make_changeset(3, "Lukk")])
    for output_dir in (str(out), None):
        actual = changesets.stream_changeset_guard(
            spark, data_dir, output_dir
        ).collect()
        assert sorted(actual) == [clean_row, refused_row]
