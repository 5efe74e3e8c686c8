"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

Each merge commits one numbered folder containing only the changed rows, and readers take the latest
row per key. An interrupted merge commits nothing, so the table is always readable. Concurrent
writers are not supported.

Rows are range-partitioned by key, and a merge reads only the partitions that contain its keys.
A partition that grows too large or accumulates too many folders is compacted on its own and split
as needed. A batch therefore reads at most one partition per key, regardless of table size. For a
small batch, whose keys may span all partitions, predicate pushdown limits the read to the matching
Parquet pages (see `sorted_pages`). Each folder's report records the range bounds and the folders
that make up each partition as of that commit.
"""

import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from kerbline.commits import is_committed, resolve_output_path
from kerbline.filesystem import FileSystem
from kerbline.functions.sql import Sql, all_of, literal, literals
from kerbline.operators.frames import first_per_key
from kerbline.scratch import observe_metrics
from kerbline.session import rows_per_task
from kerbline.sinks.outputs import publish, read_report
from kerbline.sinks.sorted_pages import (
    MOST_SOUGHT_KEYS,
    PAGE_ROWS,
    supports_key_pushdown,
    key_pushdown_predicate,
    sorted_writer,
    encode_key_hex,
)

# Row count above which a partition is split; defaults to `rows_per_task`.
ROWS_PER_PARTITION = "spark.kerbline.rowsPerPart"
# A partition is compacted into a single snapshot once it spans this many folders.
SNAPSHOT_EVERY = 32
_SAMPLES_PER_PARTITION = 32
# Key pushdown is worthwhile only if it skips at least three out of four pages.
_LEAST_ROWS_PER_SOUGHT_KEY = 4 * PAGE_ROWS


@dataclass(frozen=True)
class _Partition:
    """A partition's folders (oldest first), total row count and row count at last compaction."""

    folders: list[str] = field(default_factory=list)
    rows: int = 0
    compacted_rows: int = 0

    def is_oversized(self, limit: int) -> bool:
        """Return whether the partition exceeds `limit` and has doubled since its last compaction.

        Rows that share a lookup key can't be split, so exceeding the limit alone is not enough.
        """
        return self.rows > max(limit, 2 * self.compacted_rows)


@dataclass(frozen=True)
class _PartitionLayout:
    """The partitions in key order, and the JSON-encoded lower bound of each except the first."""

    parts: list[_Partition] = field(default_factory=lambda: [_Partition()])
    bounds: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, report: dict) -> Self:
        """Parse the layout from a commit report.

        A hash-partitioned table is treated as one oversized range, which the next commit splits.
        """
        if "live" in report:
            folders = (
                f"{name}/{part}"
                for part, names in report["live"].items()
                for name in names
            )
            return cls([_Partition(sorted(folders), rows=sys.maxsize)])
        return cls([_Partition(**part) for part in report["parts"]], report["bounds"])


class KeyedTable:
    """A table at `path` with the schema of `template_df` and the primary key `keys`.

    Reads include two metadata columns: `action`, the last operation applied to the row, and
    `commit_no`, the commit that applied it. The action 'deleted' is a tombstone. For lookups by
    other columns, partition on them with `split_by`; their values must never change for a key.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        keys: Sequence[str],
        split_by: Sequence[str] | None = None,
    ):
        self.spark = template_df.sparkSession
        self.path = path
        self.keys = list(keys)
        self.columns = template_df.columns
        self._schema = (
            StructType([*template_df.schema])
            .add("action", "string")
            .add("commit_no", "long")
        )
        self._split_by = list(split_by or keys)
        self._files = FileSystem(self.spark, path)

    def _layout(self, before: int | None = None) -> _PartitionLayout:
        last_commit = (self.next_commit() if before is None else before) - 1
        for number in range(last_commit, -1, -1):
            for kind in ("snapshot", "changes"):
                if report := read_report(
                    self.spark, f"{self.path}/{_folder_name(number, kind)}"
                ):
                    return _PartitionLayout.of(report)
        return _PartitionLayout()

    @property
    def _key_type(self) -> str:
        return StructType(
            [self._schema[name] for name in self._split_by]
        ).simpleString()

    @property
    def _key(self) -> Sql:
        return f"CAST(struct({', '.join(self._split_by)}) AS {self._key_type})"

    def _part(self, layout: _PartitionLayout) -> Sql:
        """Build an expression that finds a row's partition ID by binary search over the bounds."""
        if not layout.bounds:
            return "0 AS part"
        bounds = f"from_json({literal(f'[{",".join(layout.bounds)}]')}, 'array<{self._key_type}>')"
        steps = literals(
            2**bit for bit in reversed(range(len(layout.bounds).bit_length()))
        )
        step_expr = (
            f"IF(get({bounds}, _at + _step - 1) <= {self._key}, _at + _step, _at)"
        )
        return f"aggregate(array({steps}), 0, (_at, _step) -> {step_expr}) AS part"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        resolve_path = cache(
            lambda name: resolve_output_path(self.spark, f"{self.path}/{name}")
        )
        split_folders = (folder.partition("/") for folder in folders)
        if not (
            paths := [f"{resolve_path(name)}/{part}" for name, _, part in split_folders]
        ):
            null_cols = [lit(None).cast(f.dataType).alias(f.name) for f in self._schema]
            return self.spark.range(0).select(null_cols).limit(0)
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def next_commit(self) -> int:
        """Return the next commit number, or 0 if the table doesn't exist yet."""
        for name in reversed(self._files.names(self.path)):
            if is_committed(self.spark, f"{self.path}/{name}"):
                return int(name.split("-")[0]) + 1
        return 0

    def changes(self, number: int) -> DataFrame:
        """Return the rows changed by a commit, including deletes."""
        return self._scan([_folder_name(number, "changes")])

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before commit number `before`.

        If `among` is given, the result is semi-joined to it on all of its columns.
        """
        layout = self._layout(before)
        if (
            layout.bounds
            and among is not None
            and set(self._split_by) <= set(among.columns)
        ):
            partition_ids, key_filter = self._locate(among, layout)
            return self._latest(
                [layout.parts[partition_id] for partition_id in partition_ids],
                among,
                key_filter,
            )
        return self._latest(layout.parts, among)

    def _locate(
        self, among: DataFrame, layout: _PartitionLayout
    ) -> tuple[list[int], Sql]:
        """Return the keys' partition IDs and, if there are few keys, a pushdown predicate."""
        leading_field = self._schema[self._split_by[0]]
        key_counts = dict(
            among.selectExpr(self._part(layout)).groupBy("part").count().collect()
        )
        n_rows = sum(layout.parts[partition_id].rows for partition_id in key_counts)
        max_keys = min(MOST_SOUGHT_KEYS, n_rows // _LEAST_ROWS_PER_SOUGHT_KEY)
        if (
            not supports_key_pushdown(leading_field)
            or not 0 < sum(key_counts.values()) <= max_keys
        ):
            return list(key_counts), "true"
        key_rows = among.selectExpr(encode_key_hex(leading_field)).collect()
        return list(key_counts), key_pushdown_predicate(
            leading_field, map(itemgetter(0), key_rows)
        )

    def _latest(
        self,
        partitions: list[_Partition],
        among: DataFrame | None = None,
        key_filter: Sql = "true",
    ) -> DataFrame:
        def scan(folders: list[str]) -> DataFrame:
            rows = self._scan(folders).filter(key_filter)
            return rows if among is None else _join_on_keys(rows, among, "left_semi")

        rows = scan(
            [folder for partition in partitions for folder in partition.folders[:1]]
        )
        if delta_folders := [
            folder for partition in partitions for folder in partition.folders[1:]
        ]:
            changes_df = scan(delta_folders)
            unchanged_df = _join_on_keys(
                rows, changes_df.select(self.keys), "left_anti"
            )
            rows = unchanged_df.unionByName(
                first_per_key(changes_df, self.keys, "commit_no DESC")
            )
        return rows.filter("action != 'deleted'")

    def retired_folders(self) -> list[str]:
        """Return the folders no longer needed to read the table or replay the last commit."""
        last_commit = self.next_commit() - 1
        partitions = [
            *self._layout(last_commit).parts,
            *self._layout(last_commit + 1).parts,
        ]
        referenced = {
            folder.partition("/")[0]
            for partition in partitions
            for folder in partition.folders
        }
        candidates = (
            name
            for name in self._files.names(self.path)
            if name < _folder_name(last_commit - 1, "")
        )
        return [
            resolve_output_path(self.spark, f"{self.path}/{name}")
            for name in candidates
            if name not in referenced
        ]

    def commit(
        self, number: int, changes_df: DataFrame, action: Sql = "action"
    ) -> None:
        """Commit changed rows, at most one per key. Repeating an existing commit is a no-op."""
        rows = changes_df.selectExpr(
            *self.columns, f"{action} AS action", f"{number}L AS commit_no"
        )
        layout = self._publish(number, "changes", rows, lambda: self._layout(number))
        limit = int(
            self.spark.conf.get(ROWS_PER_PARTITION, str(rows_per_task(self.spark)))
        )
        ids_to_compact = {
            partition_id
            for partition_id, partition in enumerate(layout.parts)
            if partition.is_oversized(limit) or len(partition.folders) >= SNAPSHOT_EVERY
        }
        if ids_to_compact:
            snapshot_df = self._latest(
                [layout.parts[partition_id] for partition_id in ids_to_compact]
            )
            self._publish(
                number,
                "snapshot",
                snapshot_df,
                lambda: self._split(layout, ids_to_compact, limit),
            )

    def _split(
        self, layout: _PartitionLayout, crowded: set[int], limit: int
    ) -> _PartitionLayout:
        """Return the layout to use for compacting the partitions whose IDs are in `crowded`.

        Those partitions are emptied, and oversized ones are split into ranges of about half `limit`.
        """
        split_points = {}
        stride = max(limit // (2 * _SAMPLES_PER_PARTITION), 1)
        if oversized := [
            partition for partition in layout.parts if partition.is_oversized(limit)
        ]:
            bucket_expr = f"xxhash64({', '.join(self.keys)}) % {stride}"
            sample_df = self._latest(oversized).filter(f"{bucket_expr} = 0")
            sorted_keys_df = sample_df.selectExpr(
                self._part(layout), f"{self._key} AS key"
            ).orderBy("key")
            step = max(limit // (2 * stride), 1)
            key_rows = sorted_keys_df.selectExpr(
                "part", "to_json(key)"
            ).toLocalIterator()
            for partition_id, samples in groupby(key_rows, itemgetter(0)):
                samples = [key for _, key in samples]
                split_points[partition_id] = list(
                    dict.fromkeys(samples[step : len(samples) - step // 2 : step])
                )
        partitions, bounds = [], []
        for partition_id, partition in enumerate(layout.parts):
            new_bounds = split_points.get(partition_id, [])
            partitions += (
                [_Partition()] * (len(new_bounds) + 1)
                if partition_id in crowded
                else [partition]
            )
            bounds += [*new_bounds, *layout.bounds[partition_id : partition_id + 1]]
        return _PartitionLayout(partitions, bounds)

    def _publish(
        self,
        number: int,
        kind: str,
        rows: DataFrame,
        get_layout: Callable[[], _PartitionLayout],
    ) -> _PartitionLayout:
        """Append rows to a layout's partitions, calling `get_layout` only if a write is needed."""

        def write(path: str) -> dict:
            layout = get_layout()
            partitioned_df = rows.selectExpr("*", self._part(layout)).hint(
                "rebalance", "part"
            )
            observed_df, observation = observe_metrics(
                partitioned_df, n_rows="count(*)"
            )
            sorted_writer(observed_df, ["part", *self._split_by]).partitionBy(
                "part"
            ).parquet(path)
            row_counts = [(0, observation.get["n_rows"])]
            partitions = list(layout.parts)
            if layout.bounds:
                written_df = self.spark.read.schema(partitioned_df.schema).parquet(path)
                row_counts = written_df.groupBy("part").count().collect()
            for partition_id, n_rows in filter(itemgetter(1), row_counts):
                previous = partitions[partition_id]
                folder = f"{_folder_name(number, kind)}/part={partition_id}"
                compacted_rows = (
                    n_rows if kind == "snapshot" else previous.compacted_rows
                )
                partitions[partition_id] = _Partition(
                    [*previous.folders, folder], previous.rows + n_rows, compacted_rows
                )
            return asdict(_PartitionLayout(partitions, layout.bounds))

        return _PartitionLayout.of(
            publish(self.spark, f"{self.path}/{_folder_name(number, kind)}", write)
        )

    def merge(self, number: int, source_df: DataFrame, action: Sql) -> None:
        """Commit the source rows, one per key, for which `action` is not null.

        `action` can reference the source row as `new` and the stored row as `old`. If the key is
        not in the table, `old.action` is null.
        """
        target_df = self.read(before=number, among=source_df.select(self.keys))
        join_condition = expr(all_of(f"new.{key} <=> old.{key}" for key in self.keys))
        changes_df = (
            source_df.alias("new")
            .join(target_df.alias("old"), join_condition, "left")
            .selectExpr("new.*", f"{action} AS action")
        )
        self.commit(number, changes_df.filter("action IS NOT NULL"))


def _folder_name(number: int, kind: str) -> str:
    return f"{number:010d}-{kind}"


def insert_or_replace_older(*recency: Sql) -> Sql:
    """Build an upsert action that updates only if the new `recency` is higher (nulls lowest)."""
    new, old = (
        "named_struct("
        + ", ".join(f"'f{i}', {side}.{f}" for i, f in enumerate(recency))
        + ")"
        for side in ("new", "old")
    )
    return f"CASE WHEN old.action IS NULL THEN 'inserted' WHEN {new} > {old} THEN 'updated' END"


def _join_on_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = all_of(f"this.{name} <=> that.{name}" for name in keys_df.columns)
    return rows.alias("this").join(keys_df.alias("that"), expr(join_condition), how)
