"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

Faults are detected with windows and aggregates, so the search (see `edit_search`) sees only each
row's role initial and fault. No task holds the texts of more than one part of a conversation. The
parts of a long conversation are searched independently, for every pair of states, and the same search
then runs over their results; only the audit string, one letter per row, is assembled in one task.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.edit_search import (
    EditCosts,
    Step,
    find_min_cost_path,
    build_closing_step,
    compose_steps,
    build_row_step,
)
from kerbline.llm.frames import TEXT, TEXT_KEY, discard, materialize
from kerbline.operators.frames import summarise, union
from kerbline.operators.ordered import last_non_null_before, scan, total
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable, union_staged_tables
from kerbline.session import shuffle_partitions

FAULTS = ("blank", "duplicate", "truncated")

_LAST_CHARACTER = r"right(btrim(text, ' \t\n\u000B\u000C\r'), 1)"
_OUTCOME_SCHEMA = pa.schema(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "scripts": pa.list_(pa.string()),
        "step": pa.string(),
    }
)
# An edit script is an audit that also encodes new roles. Maps each edit to its user and assistant letters.
_SCRIPT_LETTERS = {"D": "DD", "I": "UA", "K": "KK", "R": "ua"}
# Most conversations share a few shapes (sequences of roles and faults), so each task caches their repairs.
_SHAPE_CACHE_SIZE = 4096


@dataclass(frozen=True)
class RepairResult:
    """A per-conversation fault report and the repaired conversations.

    `report` has `conv_id`, `gaps` (missing turn numbers), the row count for each of `FAULTS`,
    `illegal` (invalid role transitions between adjacent rows), `cost` and `audit`.

    `conversations` has `conv_id`, `part`, `is_whole` and `turns`, an array of `role` and `text`. A
    conversation with more than `part_rows` input rows is split into several parts, numbered from 0.
    """

    report: DataFrame
    conversations: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 128
) -> RepairResult:
    """Repair `turns` (`conv_id`, `turn`, `role`, `text`) into valid conversations at minimum cost.

    Each row gets the first fault that applies: blank if it has only ASCII whitespace, duplicate if
    its role and text occurred earlier, and truncated unless it ends in `.`, `!` or `?`. Blank and
    duplicate rows are always deleted. Roles are compared by their initial. Ties on cost are broken
    by the lexicographically smallest audit.

    Rows are ordered by turn, nulls first, then by role and text, so a repeated row follows its
    original as a duplicate. A null role or text is treated as empty, and rows with a null `conv_id`
    form one conversation. Texts are never shortened. Other columns are ignored, and empty input
    gives empty output. Results don't depend on `part_rows`.
    """
    if part_rows < 2:
        raise ValueError("part_rows must be at least 2")
    rows = _assign_row_positions(turns, part_rows).rows
    flagged = materialize(_flag_faults(rows))
    repairs = _find_repairs(flagged.rows, costs, part_rows)
    turn_span = "CAST(max(turn) AS DECIMAL(20)) - min(turn) + 1"
    fault_counts = summarise(
        flagged.rows,
        ["conv"],
        gaps=f"try_cast(nvl({turn_span} - count_if(is_new_turn), 0) AS BIGINT)",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
        illegal="count_if(is_illegal)",
    )
    report = materialize(
        fault_counts.join(repairs.select("conv", "cost", "audit"), "conv")
    ).rows
    discard(flagged)
    return RepairResult(
        report.select("conv.conv_id", *report.columns[1:]),
        _apply_repairs(rows, repairs),
    )


def _assign_row_positions(turns: DataFrame, part_rows: int) -> StagedTable:
    """Stage the rows with their position (`place`) and `part`. The `conv` struct is a null-safe join key."""
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conv",
        "bigint(turn) AS turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        f"{TEXT} AS text",
    )
    previous_row = last_non_null_before("struct(turn, left(role, 1) AS initial)")
    numbered = scan(
        rows, ["conv"], ["turn", "role", "text"], number=total(), before=previous_row
    )
    is_valid_transition = "concat(before.initial, left(role, 1)) IN ('su', 'ua', 'au')"
    annotated = numbered.selectExpr(
        *rows.columns,
        "number - 1 AS place",
        f"(number - 1) DIV {part_rows} AS part",
        f"{TEXT_KEY} AS key",
        f"{_LAST_CHARACTER} AS ending",
        "NOT turn <=> before.turn AS is_new_turn",
        f"number > 1 AND NOT {is_valid_transition} AS is_illegal",
    )
    return materialize(annotated)


def _flag_faults(rows: DataFrame) -> DataFrame:
    dedup_keys = ["conv", "role", "key"]
    duplicates = summarise(
        rows, dedup_keys, first="min(place)", copies="count(*)"
    ).where("copies > 1")
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
                    WHEN place > first THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    initial_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    joined = skew_safe_join(rows.drop("text"), duplicates, dedup_keys, "left")
    return joined.selectExpr(
        "conv", "place", "turn", "is_new_turn", "is_illegal", initial_expr, fault_expr
    )


def _find_repairs(flagged: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Compute each conversation's `cost`, `audit` and `scripts` by reducing its parts level by level."""

    def parse_row_step(text: str) -> Step:
        return build_row_step(text[0], text[1:] or None, costs)

    steps = flagged.selectExpr(
        "conv", "place", "concat(initial, nvl(fault, '')) AS step"
    )
    levels = [_search_parts(steps, parse_row_step, costs, part_rows, _SHAPE_CACHE_SIZE)]
    while levels[-1].measures["unfinished"]:
        steps = levels[-1].rows.where("step IS NOT NULL")
        levels.append(_search_parts(steps, json.loads, costs, part_rows, remembered=0))
    return union_staged_tables(levels).where("step IS NULL")


def _search_parts(
    steps: DataFrame,
    parser: Callable[[str], Step],
    costs: EditCosts,
    part_rows: int,
    remembered: int,
) -> StagedTable:
    """Solve conversations of fewer than `part_rows` steps; compose each part of the rest into one step.

    `remembered` is the size of the per-task result cache; 0 disables caching.
    """

    def search_partition(batches):
        parse_step = cache(parser) if remembered else parser
        closing_step = build_closing_step(costs)

        @lru_cache(remembered)
        def solve_part(shape: str, is_first: bool) -> dict:
            part_steps = list(map(parse_step, shape.split("\n")))
            if not is_first or len(part_steps) == part_rows:
                return {"step": json.dumps(compose_steps(part_steps))}
            cost, audit = find_min_cost_path([*part_steps, closing_step])
            return {
                "cost": cost,
                "audit": audit,
                "scripts": _split_edit_scripts(audit, part_rows),
            }

        for batch in batches:
            parts = zip(batch["shape"].to_pylist(), batch["place"].to_pylist())
            outcomes = [solve_part(shape, position == 0) for shape, position in parts]
            columns = pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA).columns
            yield pa.record_batch(
                [*columns, batch["conv"], batch["place"]], schema.names
            )

    shape_expr = r"array_join(sort_array(collect_list(struct(place, step))).step, '\n')"
    numbered = steps.selectExpr("*", f"place DIV {part_rows} AS part")
    # Use a fixed partition count, since parts are expensive to search even when small in bytes.
    partitioned = numbered.repartition(
        shuffle_partitions(steps.sparkSession), "conv", "part"
    )
    shapes = summarise(
        partitioned, ["conv", "part"], shape=shape_expr
    ).withColumnRenamed("part", "place")
    schema = (
        from_arrow_schema(_OUTCOME_SCHEMA)
        .add(shapes.schema["conv"])
        .add("place", "long")
    )
    return materialize(
        shapes.mapInArrow(search_partition, schema), unfinished="count(step)"
    )


def _split_edit_scripts(audit: str, part_rows: int) -> list[str]:
    """Split an audit into one edit script per part. Roles alternate back from the final assistant turn."""
    n_rows = len(audit) - audit.count("I")
    turns_left = len(audit) - audit.count("D")
    scripts = ["" for _ in range(0, n_rows, part_rows)]
    row = 0
    for edit in audit:
        scripts[min(row, n_rows - 1) // part_rows] += _SCRIPT_LETTERS[edit][
            turns_left % 2
        ]
        row = row + (edit != "I")
        turns_left = turns_left - (edit != "D")
    return scripts


def _apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    sorted_rows_expr = "sort_array(collect_list(struct(place, role, text)))"
    scripts = repairs.selectExpr(
        "conv", "size(scripts) = 1 AS is_whole", "posexplode(scripts) AS (part, script)"
    )
    row_edits_expr = "regexp_extract_all(script, '[UA]*+[DKua]|[UA]++', 0)"
    turn_expr = """struct(decode(lower(edit), 'u', 'user', 'a', 'assistant', own.role) AS role,
        IF(edit IN ('U', 'A'), '', own.text) AS text)"""
    row_turns_expr = (
        f"transform(regexp_extract_all(edits, '[^D]', 0), edit -> {turn_expr})"
    )
    turns_expr = f"flatten(zip_with({row_edits_expr}, given, (edits, own) -> {row_turns_expr})) AS turns"
    parts = summarise(rows, ["conv", "part"], given=sorted_rows_expr).join(
        scripts, ["conv", "part"]
    )
    return parts.selectExpr("conv.conv_id", "part", "is_whole", turns_expr)


def explode_repaired_turns(conversations: DataFrame) -> DataFrame:
    """Explode `RepairResult.conversations` into `conv_id`, `turn`, `role` and `text` rows for formatting.

    Turns are numbered consecutively from 0, and a conversation with no turns left has no rows. Offsets
    come from a running total of part sizes, so a long conversation's texts are never gathered in one task.
    """
    parts = materialize(
        conversations.selectExpr("struct(conv_id) AS conv", "part", "is_whole", "turns")
    )
    single_part = parts.rows.where("is_whole")
    multi_part = parts.rows.where("NOT is_whole")
    sizes = multi_part.selectExpr("conv", "part", "size(turns) AS n_turns")
    end_offsets = scan(sizes, ["conv"], ["part"], so_far=total("n_turns"))
    exploded = union(
        [single_part, multi_part.join(end_offsets, ["conv", "part"])]
    ).selectExpr(
        "conv.conv_id",
        "nvl(so_far - n_turns, 0L) AS earlier",
        "posexplode(turns) AS (own, said)",
    )
    return exploded.selectExpr(
        "conv_id", "earlier + own AS turn", "said.role", "said.text"
    )


def compute_transcript_digests(conversations: DataFrame) -> DataFrame:
    """Return each `conv_id` in `RepairResult.conversations` with the `sha256` of its `role:text` lines.

    SHA-256 is sequential, so the parts of a long conversation are streamed through one task.
    """

    def hash_parts(batches):
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            digest, separator = hashlib.sha256(), ""
            for lines in filter(None, map(itemgetter("lines"), conv_parts)):
                digest.update(f"{separator}{lines}".encode())
                separator = "\n"
            ids = pa.array([conv_id], pa.int64())
            yield pa.record_batch({"conv_id": ids, "sha256": [digest.hexdigest()]})

    lines_expr = (
        r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
    )
    hashed = conversations.selectExpr(
        "conv_id",
        "part",
        f"IF(is_whole, sha2({lines_expr}, 256), NULL) AS sha256",
        f"IF(is_whole, NULL, {lines_expr}) AS lines",
    )
    rows = materialize(hashed).rows
    single_part = rows.where("sha256 IS NOT NULL").select("conv_id", "sha256")
    parts = rows.where("sha256 IS NULL").repartition("conv_id")
    multi_part = parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        hash_parts, single_part.schema
    )
    return single_part.union(materialize(multi_part).rows)
