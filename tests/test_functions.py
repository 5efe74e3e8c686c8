"""Tests for row-level functions. Malformed inputs are synthetic."""

import json
import random
from datetime import date

import pytest

from kerbline.functions.dates import is_active_on, parse_date
from kerbline.functions.json_text import (
    is_json_container,
    parse_json,
    parse_json_exactly,
    parse_json_object,
)
from kerbline.functions.lists import (
    all_related_ids,
    any_has,
    attribute_value,
    pluck,
    value_set,
)
from kerbline.functions.roads import is_drivable
from kerbline.functions.sql import literal
from kerbline.functions.wkt import parse_line, parse_point


@pytest.fixture
def evaluate(spark):
    def run(expression: str, values: list, schema: str = "v string") -> list:
        df = spark.createDataFrame([(value,) for value in values], schema)
        return [row[0] for row in df.selectExpr(expression).collect()]

    return run


@pytest.mark.parametrize(
    "value", ["it's", "a\\b", "${spark.master}", "å\n`", -3, 2**40, 0.1]
)
def test_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00",
        "",
        None,
    ]
    assert (
        evaluate(parse_date("v"), ["2024-02-29", *invalid_dates])
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_active_period_includes_start_and_excludes_end(evaluate):
    days = [date(2020, 1, day) for day in (1, 2, 3, 4)]
    is_active = is_active_on("DATE'2020-01-02'", "DATE'2020-01-04'", "v")
    assert evaluate(is_active, days, "v date") == [False, True, True, False]


def _parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_json_validation_matches_stdlib_parser(evaluate):
    valid_json = '{"n": 1, "list": [{"a": "x\\"}]"}, null, -2.5e3], "o": {"value": {}}, "z": {"n": 2}}'
    rng = random.Random(1)
    texts = [
        valid_json[start:end]
        for start in range(len(valid_json))
        for end in range(start, len(valid_json) + 1)
    ]
    for _ in range(1500):
        position = rng.randrange(6, len(valid_json) + 1) + 1
        texts.append(
            valid_json[:position] + rng.choice("{}[],:\"'\\0\t") + valid_json[position:]
        )
    texts += [
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        '{"z": NaN}',
        "{'n': 1}",
        f"\n {valid_json}\t",
    ]
    texts += [valid_json + ',"end of value":null}} junk', '{"o": {1.5: 2}}']

    for parse_expr in (
        parse_json("v", "struct<n: bigint>"),
        parse_json_object("v", "struct<o: int>"),
        parse_json_exactly("v", "struct<list: string>"),
    ):
        is_parsed = evaluate(f"{parse_expr} IS NOT NULL", texts)
        assert is_parsed == [
            isinstance(_parse_strict_json(text), dict) for text in texts
        ]
    is_container = evaluate(is_json_container("v"), texts)
    assert is_container == [
        isinstance(_parse_strict_json(text), dict | list) for text in texts
    ]


def test_json_values_parse_as_strings_and_preserve_number_formatting(evaluate):
    values = ["3.50", "12345678.9", "0.0001", "1E2", "-7", "true", '{"k":[1]}']
    values += [
        "3.0",
        "-0.0",
        "0.001",
        "9999999.99",
        "0.12345678901234567890",
        "1" + "0" * 30,
    ]
    values += [
        '[{"id":9,"verdi":2.5}]',
        '{"x":12345678.90,"t":"a \\" 1.50]","y":[-1e-9]}',
    ]
    bodies = [
        f'{{"verdi": {value}}}' for value in [*values, '"\\u00f8"', "null", "01.5"]
    ]
    parse_expr = parse_json_exactly("v", "struct<verdi: string>")
    assert evaluate(f"{parse_expr}.verdi", bodies) == [*values, "ø", None, None]


def test_attribute_value_returns_first_match_even_if_null(evaluate):
    arrays = [
        [None, (None, "x"), (1, "a"), (1, "b")],
        [(1, None), (1, "b")],
        [(2, "c")],
        [],
        None,
    ]
    schema = "egenskaper array<struct<id: bigint, verdi: string>>"
    assert evaluate(attribute_value(1), arrays, schema) == ["a", None, None, None, None]


def test_array_functions_skip_null_elements_but_keep_null_fields(evaluate):
    arrays = [[("b",), None, (None,), ("a",), ("b",), (None,)], [None], [], None]
    schema = "v array<struct<f: string>>"
    assert evaluate(pluck("v", "f"), arrays, schema) == [
        ["b", None, "a", "b", None],
        [],
        [],
        None,
    ]
    assert evaluate(value_set("v", "f"), arrays, schema) == [
        ["a", "b", None],
        [],
        [],
        None,
    ]
    assert evaluate(any_has("v", "f"), arrays, schema) == [True, False, False, False]


def test_all_related_ids_ignores_nulls(evaluate):
    arrays = [[([1, None, 2],), None, (None,), ([2, 3],)], None]
    schema = "v array<struct<vegobjekter: array<bigint>>>"
    assert evaluate(all_related_ids("v"), arrays, schema) == [[1, 2, 3], []]


def test_is_drivable_allows_null_road_number_but_not_null_phase(evaluate):
    roads = [("V", 6), ("V", None), ("V", 99999), ("v", 6), (None, 6), None]
    schema = "v struct<fase: string, nummer: bigint>"
    assert evaluate(is_drivable("v"), roads, schema) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_wkt_parsing_tolerates_case_whitespace_and_number_formats(evaluate):
    lines_2d = ["LINESTRING(1 2,3 4)", " linestring\tZ ( +1.  2e0 ,\n3.0 .4E1 )\n"]
    assert evaluate(parse_line("v"), lines_2d) == [[(1, 2, None), (3, 4, None)]] * 2
    assert evaluate(parse_line("v"), ["LineString (1 2 -3, 4 5 6)"]) == [
        [(1, 2, -3), (4, 5, 6)]
    ]
    assert evaluate(parse_point("v"), ["point z(1 2 3)", "POINT (1 2, 3 4)"]) == [
        (1, 2, 3),
        None,
    ]


def test_parse_line_returns_null_for_invalid_input(evaluate):
    bodies = ["1 2", "1 2,", "1 2, 3 4 5", "1 2 3 4, 5 6 7 8"]
    bodies += ["1 2, 3d 4", "1 2, 1e999 4", "1 2, . 4"]
    texts = [f"LINESTRING ({body})" for body in bodies]
    texts += [
        "LINESTRING (1 2, 3 4",
        "MULTILINESTRING ((1 2, 3 4))",
        "LINESTRING EMPTY",
        "",
        None,
    ]
    assert evaluate(parse_line("v"), texts) == [None] * len(texts)


def test_parse_line_does_not_truncate_long_linestrings(evaluate):
    text = "LINESTRING (" + ",".join(f"{i} {i % 7}" for i in range(200_000)) + ")"
    assert evaluate(f"size({parse_line('v')})", [text]) == [200_000]
