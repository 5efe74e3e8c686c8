"""Read large JSON files with any formatting in parallel, without loading a whole file in one task.

Files are split at every opening brace. Running counts of quotes and brackets determine which braces
are outside strings, and their nesting depth. Objects in arrays at a given depth are extracted into
separate rows. The remaining skeleton is the file's *frame*: the same document, with a short
placeholder for each run of extracted objects. A file is well-formed if and only if its frame is.
"""

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import resolve_output_path
from kerbline.filesystem import list_input_file_names
from kerbline.functions.json_text import parse_json
from kerbline.functions.sql import literal
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import total
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.sources.pieces import count_chars, concat_fragments, scan_fragments

# Randomised to prevent accidental or deliberate collisions with the input.
_PLACEHOLDER = secrets.token_hex(8)
_NON_STRUCTURAL_PATTERN = literal(r'(?s)\\.|[^"\\\[\]}]++')
_STRING_PATTERN = literal(r'"[^"]*+"?')
_WHITE_SPACE = literal(" \t\r\n")


@dataclass(frozen=True)
class SplitFiles:
    """JSON skeletons in `frames` (`file_name`, `frame`), extracted `objects` and all `file_names`."""

    frames: DataFrame
    objects: DataFrame
    file_names: DataFrame

    def elements(self, arrays_df: DataFrame) -> DataFrame:
        """Explode one array per file into `pos` and `element`, restoring the extracted objects.

        `arrays_df` must have `file_name` and `items`, an array from the frame parsed as
        `array<string>`. Its other columns are preserved. An empty array yields one row with a null
        position.
        """
        passthrough_cols = [name for name in arrays_df.columns if name != "items"]
        placeholder_parts = (
            f"IF(startswith(item, '{_PLACEHOLDER}'), split(item, ':'), NULL)"
        )
        items = arrays_df.selectExpr(
            *passthrough_cols, "posexplode_outer(items) AS (place, item)"
        ).selectExpr(
            "*",
            f"bigint({placeholder_parts}[1]) AS first_chunk",
            f"nvl(bigint({placeholder_parts}[2]), 1) AS n_chunks",
        )
        offset = "sum(n_chunks - 1) OVER (PARTITION BY file_name ORDER BY place) - (n_chunks - 1)"
        indexed = stage(items.selectExpr("*", f"place + {offset} AS pos")).rows
        restored = (
            skew_safe_join(
                self.objects, indexed.filter("first_chunk IS NOT NULL"), ["file_name"]
            )
            .filter("chunk - first_chunk BETWEEN 0 AND n_chunks - 1")
            .selectExpr(
                *passthrough_cols, "pos + chunk - first_chunk AS pos", "element"
            )
        )
        return restored.union(
            indexed.filter("first_chunk IS NULL").select(
                *passthrough_cols, "pos", "item"
            )
        )


def split_json_files(spark: SparkSession, folder: str, depth: int) -> SplitFiles:
    """Read the `.json` files in `folder`, extracting objects from arrays at nesting level `depth`."""
    raw_df = spark.read.text(
        resolve_output_path(spark, folder), lineSep="{", pathGlobFilter="*.json"
    )
    chunks = stage(_split_at_depth(raw_df, depth)).rows
    files = summarise(
        chunks,
        ["file_name"],
        kept="sort_array(collect_list(IF(element IS NULL, struct(chunk, text), NULL)))",
        # The reader drops a three-byte BOM, as well as an opening brace at the end of the file.
        is_complete="(max(file_size) - sum(n_bytes)) % 3 = 0",
    )
    run_start = "(get(kept, i - 1).chunk + 1)"
    placeholder = f"""concat('"{_PLACEHOLDER}:', {run_start}, ':', own.chunk - {run_start}, '",')"""
    frame_parts = f"transform(kept, (own, i) -> IF(own.chunk > {run_start}, {placeholder}, '') || own.text)"
    return SplitFiles(
        files.filter("is_complete").selectExpr(
            "file_name", f"array_join({frame_parts}, '') AS frame"
        ),
        chunks.filter("element IS NOT NULL").select("file_name", "chunk", "element"),
        list_input_file_names(raw_df),
    )


def _split_at_depth(raw_df: DataFrame, depth: int) -> DataFrame:
    """Split each file into chunks at every opening brace at nesting level `depth`.

    A chunk that is a JSON object followed by a comma is returned in `element`, any other in `text`.
    """
    brace = "IF(number > 1, '{', '')"
    in_string = f"(quotes - {count_chars('"', 'marks')}) % 2 = 1"
    prefixed_tokens = f"""concat(IF({in_string}, '"', ''), {brace}, marks)"""
    brackets = f"regexp_replace({prefixed_tokens}, {_STRING_PATTERN}, '')"
    depth_delta = f"({count_chars('[{', brackets)} - {count_chars(']}', brackets)})"
    # Adjacent quote pairs can be dropped because they don't change the in-string state.
    structural_tokens = (
        f"""replace(regexp_replace(value, {_NON_STRUCTURAL_PATTERN}, ''), '""')"""
    )
    fragments = scan_fragments(
        raw_df,
        {"file_size": "_metadata.file_size", "marks": structural_tokens},
        number=total(),
        quotes=total(count_chars('"', "marks")),
        level=total(depth_delta),
        chunk=total(
            f"int(number > 1 AND NOT {in_string} AND level - {depth_delta} = {depth})"
        ),
    )
    chunks = summarise(
        fragments,
        ["file_path", "file_size", "chunk"],
        text=concat_fragments(f"{brace} || value"),
    )
    trimmed = chunks.selectExpr(
        "*", f"trim(TRAILING {_WHITE_SPACE} FROM text) AS trimmed"
    )
    without_comma = "left(trimmed, length(trimmed) - 1)"
    is_object = f"{parse_json(without_comma, 'struct< >')} IS NOT NULL"
    is_array_element = f"chunk > 0 AND endswith(trimmed, ',') AND {is_object}"
    return trimmed.selectExpr(
        "substring_index(file_path, '/', -1) AS file_name",
        "file_size",
        "chunk",
        "octet_length(text) AS n_bytes",
        f"IF({is_array_element}, {without_comma}, NULL) AS element",
        "IF(element IS NULL, text, NULL) AS text",
    )
