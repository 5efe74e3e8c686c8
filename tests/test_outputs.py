"""Tests that output writes are atomic and idempotent, and leave existing files untouched."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from kerbline.scratch import scratch_scope, get_shared_dir, stage
from kerbline.sinks import keyed_table
from kerbline.sinks.keyed_table import KeyedTable, insert_or_replace_older
from kerbline.sinks.outputs import JobOutput, publish
from kerbline.sources.tables import read_table
from tests.builders import make_delivery, read_parquet_rows, load_report


def test_publish_is_atomic_and_idempotent(spark, out):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        publish(spark, f"{out}/table", write_then_fail)
    assert list(out.iterdir()) == []

    for df in (spark.range(5), spark.range(9)):
        publish(spark, f"{out}/table", df.write.parquet)
    assert len(read_parquet_rows(out / "table")) == 5


def test_publish_returns_stored_report_on_rerun(spark, out):
    assert publish(spark, f"{out}/figures", lambda _: {"rows": 3}) == {"rows": 3}
    assert publish(spark, f"{out}/figures", lambda _: {"rows": 4}) == {"rows": 3}


def test_output_dir_rejects_different_job_parameters_or_inputs(spark, tables, out):
    def open_output(job="a", **parameters):
        return JobOutput(
            str(out), job, [read_table(spark, data_dir, "road_objects")], **parameters
        )

    data_dir = tables(road_objects=[make_delivery(1, 1)])
    out.mkdir()
    (out / "notes.txt").write_text("mine")
    open_output(size=(1, 2))
    open_output(size=(1, 2))
    for conflicting_kwargs in ({"size": 2}, {"job": "b", "size": (1, 2)}):
        with pytest.raises(FileExistsError):
            open_output(**conflicting_kwargs)
    tables(road_objects=[make_delivery(2, 2)])
    with pytest.raises(FileExistsError):
        open_output(size=(1, 2))
    assert (out / "notes.txt").read_text() == "mine"


def test_stage_writes_to_shared_dir(spark):
    staged = stage(spark.range(7), top="max(id)")
    assert (staged.count, staged.measures) == (7, {"top": 6})
    assert staged.folder.path.startswith(get_shared_dir(spark))


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_dir = stage(spark.range(1)).folder
    with scratch_scope():
        inner_dir = stage(spark.range(1)).folder
        assert inner_dir.exists(inner_dir.path)
    assert outer_dir.exists(outer_dir.path) and not inner_dir.exists(inner_dir.path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"


def make_keyed_df(spark, *rows):
    return spark.createDataFrame(rows, "key long, age long")


def read_ages_by_key(table: KeyedTable, **read_options) -> dict:
    rows = table.read(**read_options).collect()
    assert len({row.key for row in rows}) == len(rows)
    return {row.key: row.age for row in rows}


def test_keyed_table_applies_inserts_updates_and_deletes(spark, out):
    table = KeyedTable(str(out), make_keyed_df(spark), ["key"])
    upsert_action = insert_or_replace_older("age")
    assert (table.next_commit(), read_ages_by_key(table)) == (0, {})
    table.merge(
        0, make_keyed_df(spark, (1, 5), (2, 5), (3, None), (None, 1)), upsert_action
    )
    table.merge(
        1,
        make_keyed_df(spark, (1, 4), (2, 6), (3, 0), (4, None), (None, 2)),
        upsert_action,
    )
    table.commit(2, make_keyed_df(spark, (2, 0)), action="'deleted'")
    table.commit(2, make_keyed_df(spark, (1, 0)), action="'deleted'")
    assert read_ages_by_key(table) == {1: 5, 3: 0, 4: None, None: 2}
    assert read_ages_by_key(table, before=1) == {1: 5, 2: 5, 3: None, None: 1}
    assert table.changes(1).count() == 4


def test_failed_merge_leaves_table_unchanged(spark, out):
    table = KeyedTable(str(out), make_keyed_df(spark), ["key"])
    table.commit(0, make_keyed_df(spark, (1, 5)), action="'inserted'")
    failing_action = "IF(new.key = 1, 'updated', raise_error('stopped'))"
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(1, make_keyed_df(spark, (1, 6), (2, 6)), failing_action)
    assert (table.next_commit(), read_ages_by_key(table)) == (1, {1: 5})


def test_snapshots_limit_directories_scanned_per_read(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(str(out), make_keyed_df(spark), ["key"])
    for commit_no in range(6):
        action = "'deleted'" if commit_no == 4 else "'updated'"
        table.commit(
            commit_no, make_keyed_df(spark, (commit_no % 4, commit_no)), action
        )
    assert read_ages_by_key(table) == {1: 5, 2: 2, 3: 3}
    assert read_ages_by_key(table, before=4) == {0: 0, 1: 1, 2: 2, 3: 3}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    obsolete_dirs = [Path(folder).name[9:] for folder in table.retired_folders()]
    assert obsolete_dirs == [
        "0-changes",
        "1-changes",
        "2-changes",
        "2-snapshot",
        "3-changes",
    ]


def test_single_key_batch_reads_and_compacts_only_its_partition(
    spark, out, monkeypatch, configure
):
    configure({keyed_table.ROWS_PER_PARTITION: 100})
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(str(out), make_keyed_df(spark), ["key"])
    table.commit(0, spark.range(500).selectExpr("id AS key", "0L AS age"), "'inserted'")
    configure({keyed_table.ROWS_PER_PARTITION: 300})
    for commit_no in (1, 2):
        table.merge(
            commit_no,
            make_keyed_df(spark, (7, commit_no)),
            insert_or_replace_older("age"),
        )
    single_key_df = table.read(among=spark.sql("SELECT 7 AS key"))
    (file,) = map(Path, single_key_df.inputFiles())
    assert [partition.name for partition in out.glob("*2-snapshot/part=*")] == [
        file.parent.name
    ]
    assert read_ages_by_key(table) == dict.fromkeys(range(500), 0) | {7: 2}


def test_batch_lookup_scans_similar_bytes_in_10x_larger_table(spark, out, configure):
    configure({keyed_table.ROWS_PER_PARTITION: 1_000})

    def measure_input_bytes(n_rows: int) -> int:
        table = KeyedTable(f"{out}/{n_rows}", make_keyed_df(spark), ["key"])
        table.commit(
            0,
            spark.range(n_rows).selectExpr("id key", "xxhash64(id) age"),
            "'inserted'",
        )
        batch_df = spark.range(1_000).selectExpr(
            f"id % 4 * {n_rows // 4} + id DIV 4 AS key"
        )
        stored_df = table.read(among=batch_df)
        assert stored_df.count() == 1_000
        return sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in stored_df.inputFiles()
        )

    assert measure_input_bytes(80_000) < 1.6 * measure_input_bytes(8_000)


def process_bytes_read(spark) -> int:
    """Return the total number of bytes the Spark JVM process has read so far."""
    counters = (
        Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/io").read_text().split()
    )
    return int(counters[counters.index("rchar:") + 1])


@pytest.mark.skipif(
    not Path("/proc/self/io").exists(), reason="needs the kernel's read counters"
)
def test_scattered_key_lookup_reads_similar_bytes_in_10x_larger_table(spark, out):
    def measure_lookup_bytes(n_rows: int) -> tuple[int, int]:
        df = spark.range(n_rows).selectExpr(
            "id AS key", "unhex(sha2(string(id), 512)) AS note"
        )
        table = KeyedTable(f"{out}/{n_rows}", df, ["key"])
        table.commit(0, df, "'inserted'")
        stored_df = table.read(
            among=spark.range(1_000).selectExpr(f"id * {n_rows // 1_000} AS key")
        )
        bytes_before = process_bytes_read(spark)
        assert len({row.note for row in stored_df.collect()}) == 1_000
        files = (Path(file.removeprefix("file:")) for file in stored_df.inputFiles())
        return process_bytes_read(spark) - bytes_before, sum(
            file.stat().st_size for file in files
        )

    (small_bytes, _), (large_bytes, file_bytes) = measure_lookup_bytes(
        210_000
    ), measure_lookup_bytes(2_100_000)
    assert 0 < large_bytes < 1.3 * small_bytes and large_bytes < file_bytes / 8


@pytest.mark.parametrize(
    "most_sought", [keyed_table.MOST_SOUGHT_KEYS, 3], ids=["pages", "parts"]
)
def test_page_and_partition_pruning_handle_edge_case_keys(
    spark, out, configure, monkeypatch, most_sought
):
    configure(
        {keyed_table.ROWS_PER_PARTITION: 2_000, "spark.sql.codegen.fallback": "false"}
    )
    monkeypatch.setattr(keyed_table, "MOST_SOUGHT_KEYS", most_sought)
    monkeypatch.setattr(keyed_table, "_LEAST_ROWS_PER_SOUGHT_KEY", 1)
    # The keys are synthetic; one of them is invalid UTF-8.
    key_expr = (
        "decode(id, 0, NULL, 3, '', 6, string(X'FF27'), concat('å\\'', id)) AS key"
    )
    df = spark.range(4_500).selectExpr(key_expr, "id AS age")
    table = KeyedTable(str(out), df, ["key"])
    table.commit(0, df, "'inserted'")
    table.commit(1, df.filter("age = 9"), "'deleted'")
    lookup_keys_df = df.filter("age % 3 = 0").select("key")
    matched_rows = table.read(among=lookup_keys_df).select("age").collect()
    assert sorted(row.age for row in matched_rows) == [
        age for age in range(0, 4_500, 3) if age != 9
    ]
    assert table.read(among=lookup_keys_df.limit(0)).isEmpty()


def test_partitions_split_as_they_grow_but_never_within_a_lookup_key(
    spark, out, configure
):
    configure({keyed_table.ROWS_PER_PARTITION: 40})
    owner_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('å\"', id % 50) END owner"
    batches = [
        spark.range(n, n + 150).selectExpr("id key", owner_expr, f"{n}L age")
        for n in (0, 100)
    ]
    table = KeyedTable(str(out), batches[0], ["key"], split_by=["owner"])
    for commit_no, batch_df in enumerate(batches):
        table.merge(commit_no, batch_df, insert_or_replace_older("age"))
    assert read_ages_by_key(table) == {key: 100 * (key >= 100) for key in range(250)}
    partition_counts = [
        len(load_report(folder)["parts"]) for folder in sorted(out.glob("*-snapshot"))
    ]
    assert 1 < partition_counts[0] < partition_counts[1]
    lookup_keys_df = spark.sql("SELECT explode(array('hot', NULL)) AS owner")
    assert set(read_ages_by_key(table, among=lookup_keys_df)) == {
        n for n in range(250) if n % 3 == 0 or n % 7 == 0
    }


def test_migrates_legacy_hash_partitioned_table(spark, out, configure):
    configure({keyed_table.ROWS_PER_PARTITION: 10})
    first_commit_dir = out / "0000000000-changes"
    columns = ("id key", "0L age", "'inserted' action", "0L commit_no", "id % 2 part")
    spark.range(30).selectExpr(*columns).write.parquet(
        str(first_commit_dir), partitionBy="part"
    )
    live_dirs = {f"part={partition}": [first_commit_dir.name] for partition in (0, 1)}
    (first_commit_dir / "_report.json").write_text(
        json.dumps({"n_parts": 2, "live": live_dirs})
    )
    table = KeyedTable(str(out), make_keyed_df(spark), ["key"])
    table.merge(1, make_keyed_df(spark, (4, 1), (5, 1)), insert_or_replace_older("age"))
    assert read_ages_by_key(table) == dict.fromkeys(range(30), 0) | {4: 1, 5: 1}
    assert len(load_report(out / "0000000001-snapshot")["parts"]) == 6
