"""Tests that outputs are committed atomically on storage without atomic directory renames."""

import shutil
from pathlib import Path

import pytest

from kerbline.commits import COMMIT, is_committed, resolve_output_path
from kerbline.filesystem import FileSystem
from kerbline.plans.changesets import changeset_documents
from kerbline.plans.exports import flat_pages_export
from kerbline.sinks.formats import read_export, write_export
from kerbline.sinks.keyed_table import KeyedTable
from kerbline.sinks.outputs import publish
from kerbline.sources.documents import read_document_files
from tests.builders import (
    make_changeset,
    read_csv_table,
    make_entry,
    make_page_body,
    make_response,
)


class NonAtomicMoveStore:
    """Fake object store whose move copies files one at a time and can fail between copies."""

    def __init__(self):
        self.copies_left = float("inf")

    def move(self, source: str, target: str) -> None:
        source_path = Path(source)
        for file in (
            [source_path]
            if source_path.is_file()
            else sorted(source_path.rglob("part-*"))
        ):
            target_file = Path(target, file.relative_to(source_path))
            target_file.parent.mkdir(parents=True, exist_ok=True)
            if not self.copies_left:
                self.copies_left = float("inf")
                raise ConnectionError
            self.copies_left -= 1
            shutil.copy(file, target_file)


@pytest.fixture
def store(monkeypatch, configure) -> NonAtomicMoveStore:
    configure({COMMIT: "manifest"})
    store = NonAtomicMoveStore()
    monkeypatch.setattr(FileSystem, "rename", lambda _, *paths: store.move(*paths))
    return store


def visible_files(directory: Path) -> list[Path]:
    paths = (file.relative_to(directory) for file in directory.rglob("part-*"))
    return [
        path for path in paths if not any(name.startswith("_") for name in path.parts)
    ]


def test_interrupted_commit_exposes_partial_output_with_rename_but_not_manifest(
    spark, out, store, configure
):
    df = spark.range(0, 30, numPartitions=3)
    path = f"{out}/manifest/rows.csv"
    for commit_mode, store.copies_left, n_visible in (
        ("rename", 1, 1),
        ("manifest", 0, 0),
    ):
        configure({COMMIT: commit_mode})
        with pytest.raises(ConnectionError):
            publish(
                spark,
                f"{out}/{commit_mode}/rows.csv",
                lambda directory: write_export(df, directory),
            )
        assert len(visible_files(out / commit_mode)) == n_visible
    assert not is_committed(spark, path)

    for attempt_df in (df, df.union(df)):
        publish(spark, path, lambda directory: write_export(attempt_df, directory))
    assert sorted(read_export(spark, path, df.schema).collect()) == df.collect()


def test_export_commits_each_type_separately_and_resumes(spark, tables, out, store):
    responses = [
        make_response(n, make_page_body([{"id": n}], "more"), type_id=n)
        for n in (1, 2, 3)
    ]
    data_dir = tables(object_pages=responses)
    # The run, page and column outputs are committed before the first type.
    store.copies_left = 4
    with pytest.raises(ConnectionError):
        flat_pages_export(spark, data_dir, str(out))
    paths = {n: f"{out}/objects/type_id={n}" for n in (1, 2, 3)}
    assert [is_committed(spark, path) for path in paths.values()] == [
        True,
        False,
        False,
    ]
    committed_path = resolve_output_path(spark, paths[1])

    flat_pages_export(spark, data_dir, str(out))
    assert resolve_output_path(spark, paths[1]) == committed_path
    for n, path in paths.items():
        assert read_csv_table(Path(resolve_output_path(spark, path))) == (
            ["id"],
            [[str(n)]],
        )


def test_documents_are_read_via_manifest(spark, tables, out, store):
    data_dir = tables(
        change_sets=[make_changeset(1, "Fjern")], change_entries=[make_entry(1, 1, 7)]
    )
    (returned,) = changeset_documents(
        spark, data_dir, str(out), id_key="nummer"
    ).collect()
    (saved,) = read_document_files(spark, f"{out}/documents.json").collect()
    assert saved.document == returned.document and '"nummer":7' in saved.document


def test_keyed_table_commit_can_be_retried_after_manifest_write_fails(
    spark, out, store
):
    table = KeyedTable(str(out), spark.range(0), ["id"])
    table.commit(0, spark.range(3), "'inserted'")
    store.copies_left = 0
    with pytest.raises(ConnectionError):
        table.commit(1, spark.range(2), "'deleted'")
    assert (table.next_commit(), table.read().count()) == (1, 3)
    table.commit(1, spark.range(2), "'deleted'")
    assert table.read().select("id").collect() == [(2,)]
