"""Test merges into stored tables, including incremental runs and idempotency."""

from kerbline.plans import stores
from tests.builders import (
    make_changeset,
    make_delivery,
    make_entry,
    make_page_body,
    read_parquet_rows,
    make_response,
    segment,
)


def make_version(object_id: int | None, modified_at: str, wkt: str) -> dict:
    metadata = {"versjon": 1, "sist_modifisert": modified_at}
    return {"id": object_id, "metadata": metadata, "geometri": {"wkt": wkt}}


def actions_by_key(result_df) -> dict:
    return {row[0]: row.action for row in result_df.collect()}


def test_object_merge_upserts_full_records_and_is_idempotent(spark, tables, out):
    incoming = [
        make_version(1, "c", "new"),
        make_version(2, "a", "old"),
        make_version(3, "a", "first"),
    ]
    data_dir = tables(
        road_objects=[
            *(make_delivery(n, n, metadata={"sist_modifisert": "b"}) for n in (1, 2)),
            make_delivery(9, 9, versjon=None),
        ],
        object_pages=[
            make_response(
                1, make_page_body([*incoming, make_version(None, "a", "stray")], None)
            )
        ],
    )
    first_run_df = stores.object_store_merge(spark, data_dir, str(out))
    rerun_df = stores.object_store_merge(spark, data_dir, str(out))
    assert actions_by_key(first_run_df) == {1: "updated", 2: "kept", 3: "inserted"}
    assert actions_by_key(rerun_df) == dict.fromkeys([1, 2, 3], "kept")
    assert sorted(first_run_df.drop("action").collect()) == sorted(
        rerun_df.drop("action").collect()
    )

    _, merged_rows, rerun_rows = (
        read_parquet_rows(commit) for commit in sorted(out.glob("store/*"))
    )
    assert (sorted(row["geometri"]["wkt"] for row in merged_rows), rerun_rows) == (
        ["first", "new"],
        [],
    )
    assert {row["id"] for row in read_parquet_rows(out / "quarantine")} == {9, None}


def test_segment_store_merges_daily_pages_incrementally(spark, tables, out):
    def merge(day: int, *segments: dict, **extra_tables) -> dict:
        data_dir = tables(
            segment_pages=[make_response(day, make_page_body(list(segments), None))],
            **extra_tables,
        )
        return actions_by_key(
            stores.segment_store_merge(
                spark, data_dir, f"{out}/{day}", store_dir=f"{out}/store"
            )
        )

    first_batch = [
        segment(1, geometri={}),
        segment(2, fase="A"),
        segment(3),
        segment(None),
    ]
    existing = [segment(1), segment(2), segment(2), segment(5, nummer=99999)]
    assert merge(1, *first_batch, road_segments=existing) == {
        1: "kept",
        2: "deleted",
        3: "inserted",
    }
    assert merge(2, segment(1, lengde=4.0)) == {1: "updated", 3: "kept"}
    assert merge(3, segment(2)) == {1: "kept", 2: "inserted", 3: "kept"}
    assert len(read_parquet_rows(out / "1/quarantine")) == 1


def test_apply_changesets_is_idempotent(spark, tables, out):
    data_dir = tables(
        road_objects=[
            make_delivery(n, n, metadata={"sluttdato": "2001-01-01"}) for n in range(4)
        ],
        change_sets=[
            make_changeset(1, "Lukk"),
            make_changeset(2, "Gjenopprett"),
            make_changeset(3, "Fjern"),
        ],
        change_entries=[
            make_entry(1, 3, 3),
            make_entry(2, 1, 1, lukkedato="x"),
            make_entry(3, 2, 2),
            make_entry(4, 2, 3),
        ],
    )
    remaining = [
        (0, 1, "kept", "2001-01-01"),
        (1, 1, "closed", "x"),
        (2, 1, "restored", None),
    ]
    first_run_df = stores.apply_changesets(spark, data_dir, str(out))
    assert sorted(first_run_df.collect()) == [*remaining, (3, 1, "removed", None)]
    assert (
        sorted(stores.apply_changesets(spark, data_dir, str(out)).collect())
        == remaining
    )
