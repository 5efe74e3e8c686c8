"""Naive reference implementations of the corpus operators, used as test oracles."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

import xxhash

_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def find_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    def classify_fault(index: int) -> str | None:
        text = rows[index][1].strip(" \t\n\v\f\r")
        if not text:
            return "blank"
        if rows[index] in rows[:index]:
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"

    return list(map(classify_fault, range(len(rows))))


def repair_with_dp(
    rows: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the optimal repair's cost, audit string and turns, by DP over (suffix, previous role)."""
    best = {prev_role: (0, "", []) for prev_role in ("", "a")}

    def relax(table, prev_role, cost, edit, turns, suffix):
        if suffix:
            candidate = (cost + suffix[0], edit + suffix[1], turns + suffix[2])
            table[prev_role] = min(table.get(prev_role, candidate), candidate)

    def relax_insertions(table):
        for prev_role in list(_NEXT_ROLES) * 3:
            next_role = _NEXT_ROLES[prev_role][-1]
            relax(
                table,
                prev_role,
                2,
                "I",
                [(_ROLES[next_role], "")],
                table.get(next_role),
            )
        return table

    for (role, text), fault in reversed(list(zip(rows, find_faults(rows)))):
        suffixes = relax_insertions(best)
        best = {}
        penalty = fault == "truncated"
        for prev_role, allowed in _NEXT_ROLES.items():
            relax(best, prev_role, 3, "D", [], suffixes[prev_role])
            if fault in (None, "truncated"):
                relax(
                    best,
                    prev_role,
                    2 + penalty,
                    "R",
                    [(_ROLES[allowed[-1]], text)],
                    suffixes[allowed[-1]],
                )
                if role and role[0] in allowed:
                    relax(
                        best, prev_role, penalty, "K", [(role, text)], suffixes[role[0]]
                    )
    return relax_insertions(best)[""]


def repair_report(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Return a conversation's gap, fault and illegal transition counts, cost, audit and digest."""
    ordered = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    rows = [row[1:] for row in ordered]
    turn_numbers = {row[0] for row in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(find_faults(rows).count, ("blank", "duplicate", "truncated"))
    n_illegal = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
    )
    cost, audit, repaired = repair_with_dp(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return n_gaps, *fault_counts, n_illegal, cost, audit, digest


def simhash(text: str | None, width: int) -> int:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = (" ".join(words[start : start + width]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def component_representatives(items, are_linked) -> dict:
    """Map each item to a representative of its connected component, using pairwise comparison."""
    representatives, unvisited = {}, set(items)
    while unvisited:
        component = [unvisited.pop()]
        for item in component:
            neighbours = {other for other in unvisited if are_linked(item, other)}
            unvisited -= neighbours
            component += neighbours
        representatives |= dict.fromkeys(component, component[0])
    return representatives


def simhash_rows(rows, width: int, radius: int = 4) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text, width)) for doc_id, text in rows]
    roots = component_representatives(
        (value for _, value in fingerprints), lambda a, b: (a ^ b).bit_count() <= radius
    )
    ids_by_root = defaultdict(list)
    for doc_id, value in fingerprints:
        ids_by_root[roots[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids_by_root[roots[value]], default=None))
        for doc_id, value in fingerprints
    ]


def phrase_counts(rows, max_words: int) -> dict[str, Counter]:
    """Count word n-grams per language. The empty tuple maps to the total word count."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts["und" if lang is None else lang].update(
                words[start:end]
                for start in range(len(words))
                for end in range(start, min(start + max_words, len(words)) + 1)
            )
    return counts


def collocation_rows(
    rows, max_words=4, min_count=30, percent=80, top=2000
) -> list[tuple]:
    result = []
    for lang, counts in phrase_counts(rows, max_words).items():
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        nested = {
            words[start:end]
            for words in candidates
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
            if end - start < len(words)
            and 100 * counts[words] >= percent * counts[words[start:end]]
        }
        scored = []
        for words in candidates - nested:
            count, splits = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            min_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
            scored.append(
                (
                    " ".join(words),
                    count,
                    *min_split,
                    counts[()],
                    2_000_000 * count // sum(min_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return result
