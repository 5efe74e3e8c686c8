"""Sparse tables with one column per distinct field path in their objects.

Text and JSON have no column limit. A table too wide for its format is split into column shards,
stored in `shard=N` directories. Each shard starts with the join key `ROW_COLUMN`. The first shard
contains every row; the others contain only rows that have a cell in that shard.
"""

from pyspark.sql import DataFrame

from kerbline.operators.frames import summarise
from kerbline.operators.ordered import scan, split_hint, total
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.sinks.table_files import TableSet

ROW_COLUMN = "_row"
# A worksheet has 16,384 columns, some of which are reserved for overflow from long strings. Parquet
# has no limit, but its readers allocate a buffer per column.
MAX_COLUMNS = {"xlsx": 16_000, "parquet": 1_000}


def build_column_manifest(objects: DataFrame, max_columns: int | None) -> DataFrame:
    """Map each (`folder`, `path`) to a `shard` (null if unsharded) and a zero-based `column_no`.

    `objects` must have `folder` and `fields` (see `extract_field_values`). Paths are sorted by
    code point.
    """
    if max_columns is not None and max_columns < 2:
        raise ValueError("A shard needs room for its key and at least one more column")
    paths = stage(
        objects.selectExpr("folder", "explode(fields.path) AS path").distinct()
    )
    numbered = scan(paths.rows, ["folder"], ["path"], split_hint(paths), number=total())
    if max_columns is None or paths.count <= max_columns:
        return numbered.selectExpr(
            "folder", "path", "bigint(NULL) shard", "number - 1 column_no"
        )
    width_checks = summarise(paths.rows, ["folder"], fits=f"count(*) <= {max_columns}")
    return skew_safe_join(numbered, width_checks, ["folder"]).selectExpr(
        "folder",
        "path",
        f"IF(fits, NULL, (number - 1) DIV {max_columns - 1}) AS shard",
        f"IF(fits, number - 1, (number - 1) % {max_columns - 1} + 1) AS column_no",
    )


def build_sparse_tables(objects: DataFrame, manifest: DataFrame) -> TableSet:
    """Arrange objects into tables according to the manifest from `build_column_manifest`.

    Each object must have a string `row_key`. A table with no field paths gets a single `id` column.
    """
    folder_columns = (
        objects.select("folder").distinct().join(manifest, "folder", "left")
    )
    shards = summarise(
        folder_columns,
        ["folder", "shard"],
        paths="sort_array(collect_list(nvl(path, 'id')))",
        low="min(path)",
        high="max(path)",
    )
    shards = stage(shards).rows
    folder = "concat(folder, nvl('shard=' || shard || '/', '')) AS folder"
    header = f"IF(shard IS NULL, paths, array('{ROW_COLUMN}') || paths) AS header"
    cells = objects.selectExpr(
        "folder", "row_key", "arrays_zip(fields.path, fields.value) cells"
    )
    key_cell = "array(struct(string(NULL) AS path, row_key AS value))"
    shard_cells = f"{key_cell} || filter(cells, cell -> cell.path BETWEEN low AND high)"
    records = skew_safe_join(cells, shards.drop("paths"), ["folder"]).selectExpr(
        folder, "shard", "row_key", f"IF(shard IS NULL, cells, {shard_cells}) AS record"
    )
    output_records = records.filter("nvl(shard, 0) = 0 OR size(record) > 1")
    return TableSet(shards.selectExpr(folder, header), output_records)
