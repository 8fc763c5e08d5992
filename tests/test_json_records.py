"""The malformed JSON bodies in these tests are synthetic."""

import pytest

from dialworth.sources.json_records import NO_JSON, to_json_body, parse_records
from tests.comparison import explain_plan, rows

LABELS = {"a": "A", "b": "B (g)"}
COMPLETE_BODY = '{"A": 1, "B (g)": 2}'


@pytest.fixture
def parse(table):
    def parse_bodies(bodies):
        df = parse_records(
            table("id INT, body STRING", list(enumerate(bodies))), "body", LABELS
        )
        return [row[1:] for row in rows(df, "id")]

    return parse_bodies


def test_body_must_be_single_valid_non_empty_json_object(parse):
    bodies = [
        None,
        "",
        " ",
        "{}",
        "null",
        "7",
        '"A"',
        f"[{COMPLETE_BODY}]",
        COMPLETE_BODY[:-1],
        "{'A': 1}",
    ]
    bodies += [
        '{"A": NaN}',
        '{"A": 01}',
        '{"A": 1,}',
        '{"A": "\t"}',
        '{"A": "\\q"}',
        "{A: 1}",
    ]
    bodies += ["{1.5: 2}", '{"A": 1.}', '{"A": 1 2}', '{"A": -}', '{"A": 1e}']
    bodies += [
        COMPLETE_BODY + suffix
        for suffix in (
            " x",
            COMPLETE_BODY,
            f",{COMPLETE_BODY}",
            "]}",
            f'],"items":[1,{COMPLETE_BODY}',
        )
    ]
    assert set(parse(bodies)) == {(None, None, None, NO_JSON)}


def test_missing_keys_are_reported_in_order(parse):
    bodies = ['{"a": 1, "nested": {"A": 1}}', '{"A ": 1, "B (g)": 2}']
    assert [row[2:] for row in parse(bodies)] == [
        (["A", "B (g)"], "Missing data for: A, B (g)"),
        (["A"], "Missing data for: A"),
    ]


def test_values_are_parsed_as_strings(parse):
    cases = {
        '\n{"B (g)": "", "A": null, "extra": 1}\n': (None, ""),
        '{"A": "first", "B (g)": 1, "A": "last", "B (g)": null}': ("last", None),
        '{"A": "\\u00e9 \\"%s\\"", "B (g)": 7.25}': ('é "%s"', "7.25"),
        '{"A": [1, {"x": true}], "B (g)": false}': ('[1,{"x":true}]', "false"),
    }
    assert parse(cases) == [(*expected, [], None) for expected in cases.values()]


def test_numeric_literals_are_preserved_verbatim(parse):
    numbers = ["1e999", "12345678.9", "0.0001", "7.50", "-0", "1E+2", "9" * 30]
    bodies = [
        f'{{"A": {n} , "B (g)": [{n}, "1.50\\"", {{"2e0": 2e0}}]}}' for n in numbers
    ]
    assert [row[:2] for row in parse(bodies)] == [
        (number, f'[{number},"1.50\\"",{{"2e0":2e0}}]') for number in numbers
    ]


def test_json_body_round_trips(table):
    df = table("a STRING, b STRING", [('"\\\n\x00😀', None), ("", "x" * 50_000)])
    bodies_df = df.select(to_json_body(LABELS).alias("body"))
    assert rows(parse_records(bodies_df, "body", LABELS).select("a", "b")) == rows(df)


def test_body_is_parsed_only_once(spark):
    parsed_df = parse_records(
        spark.range(9).selectExpr("STRING(id) AS body"), "body", LABELS
    )
    assert explain_plan(parsed_df.filter("error IS NULL")).count("from_json") == 1
