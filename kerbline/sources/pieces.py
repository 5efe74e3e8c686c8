"""Helpers for reading a text file in parallel as delimited fragments while preserving their order."""

from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql, alias_columns, literal
from kerbline.operators.ordered import RunningAggregate, scan, split_hint
from kerbline.scratch import stage

_FRAGMENT_ORDER = ["file_block_start", "serial"]


def scan_fragments(
    text_df: DataFrame,
    columns: dict[str, Sql],
    small_files: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `file_path`, `columns` and per-file running `aggregates` to the text reader's rows.

    The rows are staged and counted first, unless `small_files` indicates that each file fits in
    one task.
    """
    fragments_df = text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
        "value",
        *alias_columns(columns),
    )
    if small_files:
        return scan(
            fragments_df, ["file_path"], _FRAGMENT_ORDER, split=False, **aggregates
        )
    staged = stage(fragments_df)
    return scan(
        staged.rows, ["file_path"], _FRAGMENT_ORDER, split_hint(staged), **aggregates
    )


def concat_fragments(text: Sql, separator: str = "") -> Sql:
    """Build an aggregate expression that concatenates `text` over `scan_fragments` rows in file order."""
    sorted_fragments = f"sort_array(collect_list(struct({', '.join(_FRAGMENT_ORDER)}, {text} AS text)))"
    return f"array_join({sorted_fragments}.text, {literal(separator)})"


def count_chars(characters: str, text: Sql) -> Sql:
    """Build an expression that counts occurrences of any of the ASCII `characters` in `text`."""
    stripped = text
    for character in characters:
        stripped = f"replace({stripped}, {literal(character)})"
    return f"(octet_length({text}) - octet_length({stripped}))"
