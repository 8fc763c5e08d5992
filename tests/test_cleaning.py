import math

import pytest
from pyspark.sql import functions as F

from dialworth.operators import fill, outliers, rules
from dialworth.operators.fill import ImputationStep
from dialworth.presets import PLAUSIBILITY_RULES
from dialworth.queries.profiling import oversize_diameter_counts
from tests.comparison import explain_plan, rows, values

VALID_ROWS = [
    ("Female", 40.0, 20.0),
    ("Unisex", 36.0, 200.0),
    ("Male", 50.0, None),
    ("Female", math.nan, math.inf),
    ("male", 99.0, 999.0),
    (None, 99.0, 999.0),
]
INVALID_ROWS = [("Female", 40.1, 151.0), ("Unisex", 35.9, 90.0), ("Male", None, 39.0)]


@pytest.fixture
def watches(table):
    ddl = "id INT, gender STRING, case_diameter DOUBLE, weight_g DOUBLE"
    return table(
        ddl, [(index, *row) for index, row in enumerate(VALID_ROWS + INVALID_ROWS)]
    )


def test_rules_allow_boundary_values_missing_values_and_unknown_genders(watches):
    assert values(rules.drop_violations(watches, PLAUSIBILITY_RULES), "id") == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]


def test_all_violations_are_reported_but_each_row_is_dropped_once(watches):
    assert rows(rules.find_rule_violations(watches, PLAUSIBILITY_RULES, ["id"])) == [
        (6, "female_diameter", 40.1),
        (6, "female_weight", 151),
        (7, "unisex_diameter", 35.9),
        (8, "male_weight", 39),
    ]
    funnel = rows(rules.rule_funnel(watches, PLAUSIBILITY_RULES))
    assert [step[3] for step in funnel] == [1, 1, 0, 0, 1, 0]
    assert (funnel[0][2], funnel[-1][4]) == (9, 6)


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [1, 2, 3]), ("left", [1, 2]), ("right", [2, 3]), ("neither", [2])],
)
def test_range_filter_respects_open_and_closed_bounds(table, closed, kept):
    df = table("x DOUBLE", [0.0, 1.0, 2.0, 3.0, math.nan, None])
    assert values(rules.filter_range(df, "x", 1, 3, closed), "x") == kept


def test_range_filters_are_pushed_down(spark, small_folder):
    physical_plan = explain_plan(oversize_diameter_counts(spark, small_folder))
    assert "GreaterThan(case_diameter,50.0)" in physical_plan
    assert "ReadSchema: struct<case_diameter:double>" in physical_plan


def test_iqr_bounds_and_outliers(table):
    df = table("x INT", [1, 2, 3, 10])
    assert outliers.iqr_bounds(df, ["x"])["x"] == outliers.QuartileFences(
        -2.75, 9.25, 1.75, 4.75
    )
    assert rows(outliers.iqr_outliers(df, ["x"], [])) == [("x", 10, "high", 9.25)]


@pytest.mark.parametrize("numbers", [[0.1] * 30, [1.0], [None], []])
def test_constant_or_empty_column_has_no_outliers(table, numbers):
    df = table("x DOUBLE", numbers).repartition(4)
    assert rows(outliers.zscore_outliers(df, "x")) == []
    assert rows(outliers.outlier_bounds(df, ["x"]).select("n_iqr", "n_z")) == [(0, 0)]


@pytest.mark.parametrize(
    ("method", "expected"), [("mean", 3.2), ("median", 2), ("mode", 1), (F.max, 10)]
)
def test_fill_methods(table, method, expected):
    df = table("x INT, nothing DOUBLE", [(x, math.nan) for x in [2, 2, 1, 1, 10, None]])
    filled = fill.fill_missing(df, df.columns, method)
    assert values(filled, "x") == [2, 2, 1, 1, 10, expected]
    assert values(filled, "nothing") == [None] * 6


@pytest.mark.parametrize(
    ("only", "expected"),
    [(None, [1.5, 5, None, None]), (1, [1.5, None, None, None]), (9, [None] * 4)],
)
def test_fill_by_category(table, only, expected, either_size):
    observed = [(1, 1.0), (1, 2.0), (2, 5.0), (None, 7.0)]
    records = [(1, None), (2, math.nan), (3, None), (None, None), *observed]
    df = table(
        "id INT, g INT, x DOUBLE", [(index, *row) for index, row in enumerate(records)]
    )
    filled = rows(fill.fill_by_category(df, "g", "x", "median", only))
    assert [x for *_, x in filled] == [*expected, 1, 2, 5, 7]


def test_imputation_steps_are_applied_sequentially(table):
    records = [
        ("a", 1.0, 0),
        ("a", None, 0),
        ("b", 7.0, 0),
        ("b", None, 0),
        ("b", 99.0, None),
    ]
    df = table("g STRING, x DOUBLE, y INT", records)
    steps = [
        ImputationStep("y", "drop"),
        ImputationStep("x", "mode", "g", only="a"),
        ImputationStep("x", "mean"),
    ]
    assert [x for _, x, _ in rows(fill.apply_imputation_steps(df, steps))] == [
        1,
        1,
        3,
        7,
    ]
    assert [tuple(row) for row in df.collect()] == records


@pytest.mark.parametrize(
    ("repair", "error"),
    [
        (ImputationStep("unknown"), KeyError),
        (ImputationStep("x", category="unknown"), KeyError),
        (ImputationStep("x", "guess"), ValueError),
        (ImputationStep("x", "drop", category="g"), ValueError),
        (ImputationStep("x", only="a"), ValueError),
        (ImputationStep("g", "median"), TypeError),
    ],
)
def test_invalid_imputation_steps_are_rejected(table, repair, error):
    with pytest.raises(error):
        fill.apply_imputation_steps(table("g STRING, x DOUBLE", []), [repair])


def test_fill_missing_rejects_non_dataframe_input():
    with pytest.raises(TypeError):
        fill.fill_missing([1, None], ["x"])
