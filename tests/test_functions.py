import hashlib
import math
from urllib.parse import quote

import pytest

from dialworth import presets
from dialworth.functions import aggregates
from dialworth.functions.columns import col, double_array, finite
from dialworth.functions.links import slug, uri_component
from dialworth.functions.numbers import (
    dollar_text,
    format_fixed_point,
    off_step,
    parse_decimal,
    parse_whole_number,
)
from dialworth.functions.splits import fold_number, split_side
from dialworth.functions.targets import Segmentation, log_target, restore_target
from tests.comparison import values


@pytest.fixture
def apply(table):
    return lambda function, data_type, inputs: values(
        table(f"x {data_type}", inputs), function(col("x"))
    )


def test_col_escapes_special_characters_in_names(table):
    df = table("`Code 11.59` INT, `a``b (g)` INT", [(1, 2)])
    assert values(df, col("Code 11.59") + col("a`b (g)")) == [3]


def test_finite_converts_nan_and_infinity_to_null(apply):
    inputs = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(finite, "DOUBLE", inputs) == [1.5, None, None, None, None]


def test_double_array_preserves_full_precision(table):
    numbers = [0.1, 1 / 3, 5e-324, -1.7976931348623157e308]
    assert values(table("x INT", [1]), double_array(numbers)) == [numbers]


def test_parse_decimal_accepts_standard_formats(apply):
    inputs = [" 42 ", "+42", "042", "42.", "4.2e1", ".42E+2"]
    assert set(apply(parse_decimal, "STRING", inputs)) == {42}


def test_parse_decimal_returns_null_for_invalid_input(apply):
    inputs = [None, "", " ", ".", "42d", "42mm", "41,5", "4_2"]
    inputs += ["0x2A", "４２", "NaN", "1e999", "42\n"]
    assert set(apply(parse_decimal, "STRING", inputs)) == {None}


def test_parse_whole_number_accepts_only_64_bit_integers(apply):
    inputs = [" +7 ", str(-(2**63)), str(2**63), "7.", "7e0"]
    assert apply(parse_whole_number, "STRING", inputs) == [
        7,
        -(2**63),
        None,
        None,
        None,
    ]


def test_off_step_tolerates_floating_point_error(apply):
    flags = apply(
        lambda x: off_step(x, 0.1, 28), "DOUBLE", [39.1, 39.15, 1.7e308, None]
    )
    assert flags == [False, True, False, None]


def test_number_formatting_rounds_half_to_even(apply):
    amounts = [1234.5, -1.0, 0.125, 0.375, 1.005, 999999.996]
    assert apply(dollar_text, "DOUBLE", amounts) == [
        f"${amount:,.2f}" for amount in amounts
    ]
    assert apply(lambda x: format_fixed_point(x, 2), "DOUBLE", amounts) == [
        f"{x:.2f}" for x in amounts
    ]


def test_restore_target_inverts_log_transform(apply):
    restored = apply(
        lambda x: restore_target(log_target(x)), "DOUBLE", [0.0, 499.99, -0.5, -1.0]
    )
    assert restored == [0, pytest.approx(499.99, rel=1e-14), 0, None]
    assert apply(restore_target, "DOUBLE", [math.nan, 1e9, None]) == [None] * 3


@pytest.mark.parametrize(
    ("segmentation", "expected"),
    [
        (presets.RESEARCH_SEGMENTS, [None, "Budget", "Budget", "Mid", "Luxury"]),
        (
            presets.API_SEGMENTS,
            ["Premium Luxury", "Budget", "Mid-Range", "Luxury", "Premium Luxury"],
        ),
        (
            presets.APP_SEGMENTS,
            ["Undefined", "Budget", "Mid", "Luxury", "Premium Luxury"],
        ),
    ],
)
def test_segmentation_presets_label_boundary_values(apply, segmentation, expected):
    prices = [-1.0, 0.0, 500.0, 2500.0, 10000.0, 10000.01, math.nan, None]
    assert apply(segmentation.label, "DOUBLE", prices) == [
        *expected,
        "Premium Luxury",
        segmentation.outside,
        None,
    ]


@pytest.mark.parametrize(
    "arguments",
    [((0, 1), ("a", "b"), "left"), ((1, 0), ("a",), "left"), ((0, 1), ("a",), "both")],
)
def test_segmentation_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Segmentation(*arguments)


def test_slug_collapses_whitespace_to_hyphens(apply):
    inputs = [" Ébène \u00a0\tMk.2\u3000", "ΟΔΟΣ İ", "", None]
    assert apply(slug, "STRING", inputs) == ["-ébène-mk.2-", "οδος-i\u0307", "", None]


def test_uri_component_encodes_all_but_unreserved_characters(apply):
    inputs = ["".join(map(chr, range(128))), "é😀 %21+", ""]
    assert apply(uri_component, "STRING", inputs) == [
        quote(text, "!*'()") for text in inputs
    ]


def test_splits_and_folds_are_assigned_by_key_hash(apply):
    def md5_hash32(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)

    keys = [*range(-20, 200), 2**63 - 1]
    expected_splits = [
        "test" if md5_hash32(f"42:{key}") / 2**32 < 0.2 else "train" for key in keys
    ]
    assert apply(split_side, "BIGINT", keys) == expected_splits
    assert apply(fold_number, "BIGINT", keys) == [
        md5_hash32(f"fold:42:{key}") % 3 for key in keys
    ]


@pytest.mark.parametrize(
    ("numbers", "deviation", "skewness"),
    [
        ([1.0, 2.0, 3.0, 10.0], pytest.approx(4.082483), pytest.approx(1.763633)),
        (
            [1e9 + 1, 1e9 + 2, 1e9 + 3, 1e9 + 10],
            pytest.approx(4.082483),
            pytest.approx(1.763633),
        ),
        ([0.1] * 49, 0, 0),
        ([1.0, 3.0], pytest.approx(2**0.5), None),
        ([1.0, None], None, None),
    ],
)
def test_sample_stddev_and_skewness(table, numbers, deviation, skewness):
    df = table("x DOUBLE", numbers).repartition(5)
    assert values(df, aggregates.sample_stddev(col("x"))) == [deviation]
    assert values(df, aggregates.sample_skewness(col("x"))) == [skewness]


def test_correlation_is_null_when_column_is_constant_in_complete_pairs(table):
    df = table("x DOUBLE, y DOUBLE", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)])
    assert values(df.repartition(3), aggregates.correlation(col("x"), col("y"))) == [
        None
    ]
