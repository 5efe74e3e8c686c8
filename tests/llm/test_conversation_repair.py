"""Tests for conversation repair, checked against brute force and DP. All turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest

from kerbline.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    compute_transcript_digests,
)
from kerbline.llm.edit_search import (
    EditCosts,
    find_min_cost_path,
    build_closing_step,
    compose_steps,
    build_row_step,
)
from kerbline.session import ROWS_PER_TASK
from tests.llm.corpora import sorted_tuples, frame
from tests.llm.plain_versions import find_faults, repair_with_dp, repair_report

ROLES = ["user", "assistant", "system", "tool", ""]


def random_rows(rng: random.Random, size: int) -> list[tuple[str, str]]:
    def sample_text() -> str:
        return rng.choice(
            ["", " \v\n", "Again.", *(f"{rng.random()}{end}" for end in ".!?. ,é")]
        )

    return [
        (rng.choices(ROLES, [8, 8, 2, 1, 1])[0], sample_text()) for _ in range(size)
    ]


def build_repair_steps(rows, costs=EditCosts()):
    return [
        build_row_step(role[:1], fault, costs)
        for (role, _), fault in zip(rows, find_faults(rows))
    ]


def brute_force_repair(rows, costs: EditCosts) -> tuple[int, str]:
    insertions = [
        ("I" * len(roles), costs.insert * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    choices = [insertions]
    for (role, _), fault in zip(rows, find_faults(rows)):
        penalty = costs.truncated * (fault == "truncated")
        keep_edits = [
            ("K", penalty, role[:1] or "?"),
            *(("R", costs.rerole + penalty, r) for r in "ua"),
        ]
        can_keep = fault in (None, "truncated")
        choices += [[("D", costs.delete, ""), *keep_edits * can_keep], insertions]
    repairs = (tuple(zip(*edits)) for edits in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(edit_costs), "".join(audit))
        for audit, edit_costs, roles in repairs
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, 9, 1, 0), EditCosts(1, 1, 1, 1)]
)
def test_min_cost_path_matches_brute_force(costs):
    rng = random.Random(1)
    for rows in (random_rows(rng, rng.randint(0, 3)) for _ in range(40)):
        steps = [*build_repair_steps(rows, costs), build_closing_step(costs)]
        assert find_min_cost_path(steps) == brute_force_repair(rows, costs)


def test_composing_steps_preserves_optimal_repair():
    rng = random.Random(2)
    closing_step = build_closing_step(EditCosts())
    for rows in (random_rows(rng, rng.randint(1, 40)) for _ in range(150)):
        steps, chunk_size = build_repair_steps(rows), rng.randint(1, 9)
        composed = [
            compose_steps(steps[start : start + chunk_size])
            for start in range(0, len(steps), chunk_size)
        ]
        cost, audit, _ = repair_with_dp(rows)
        assert (
            find_min_cost_path([*steps, closing_step])
            == find_min_cost_path([*composed, closing_step])
            == (cost, audit)
        )


def make_turns_df(spark, rows):
    string_columns = {"role": pa.string(), "text": pa.string()}
    return frame(spark, rows, conv_id=pa.int64(), turn=pa.int64(), **string_columns)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Which way?"),
        (1, 1, "user", "Which way?"),
        (1, 4, "assistant", "To the"),
        (1, 5, "user", " "),
        (1, 6, "user", "Go on!\n"),
    ]
    repair = repair_conversations(make_turns_df(spark, rows))
    assert repair.report.collect() == [(1, 2, 1, 1, 1, 2, 9, "KKDKDKI")]
    expected_turns = [rows[i][2:] for i in (0, 1, 3, 5)] + [("assistant", "")]
    assert repair.conversations.collect() == [(1, 0, True, expected_turns)]


@pytest.mark.parametrize("part_rows, rows_per_task", [(128, 10_000), (4, 50)])
def test_edge_cases_and_skewed_conversations_match_reference(
    spark, configure, part_rows, rows_per_task
):
    configure({ROWS_PER_TASK: rows_per_task})
    rng = random.Random(3)
    sizes = {None: 5, -1: 300, -2: 128, -3: 16, -4: 4} | {
        n: rng.randint(1, 9) for n in range(80)
    }
    conversations = {
        conv_id: [
            (rng.choice([None, *range(2 * size)]), *row)
            for row in random_rows(rng, size)
        ]
        for conv_id, size in sizes.items()
    }
    conversations[100] = [
        (None, None, None),
        (None, "user", "long " * 200_000),
        (None, None, "Who?"),
    ]
    conversations[101] = [(n, "user", None) for n in range(9)] + [
        (9, "user", "At last.")
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conv_turns in conversations.items()
        for row in conv_turns
    ]
    rng.shuffle(rows)
    repair = repair_conversations(make_turns_df(spark, rows), part_rows=part_rows)
    digests = dict(compute_transcript_digests(repair.conversations).collect())
    assert sorted_tuples(
        (*row, digests[row.conv_id]) for row in repair.report.collect()
    ) == sorted_tuples(
        (
            conv_id,
            *repair_report(
                [(turn, role or "", text or "") for turn, role, text in conv_turns]
            ),
        )
        for conv_id, conv_turns in conversations.items()
    )

    turns = explode_repaired_turns(repair.conversations).collect()
    for conv_id, digest in digests.items():
        conv_turns = sorted(row[1:] for row in turns if row.conv_id == conv_id)
        assert [turn for turn, *_ in conv_turns] == list(range(len(conv_turns)))
        transcript = "\n".join(f"{role}:{text}" for _, role, text in conv_turns)
        assert sha256(transcript.encode()).hexdigest() == digest


def test_empty_input(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert (
        repair.report.collect()
        == compute_transcript_digests(repair.conversations).collect()
        == []
    )
    assert explode_repaired_turns(repair.conversations).collect() == []
