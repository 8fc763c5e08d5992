import datetime
import math
from decimal import Decimal

import numpy as np
import pytest

from dialworth.operators import distributions, frequencies, gaps
from dialworth.operators.profile import build_column_reports, profile
from dialworth.operators.shape import select_by_type, select_features
from dialworth.queries import profiling
from dialworth.sources.tables import read_listings
from tests.comparison import rows

DAY = datetime.date(2026, 1, 1)


@pytest.fixture(scope="module")
def mixed(table):
    return table(
        "id INT, `v1.0 (g)` FLOAT, big BIGINT, cost DECIMAL(9, 2), "
        "kind STRING, day DATE, no DOUBLE",
        [
            (1, 1.0, 2**60, Decimal("1.50"), "b", DAY, None),
            (2, math.nan, 2**60 + 1, Decimal("2.50"), "a", DAY, None),
            (3, 3.0, None, None, None, None, math.inf),
        ],
    )


def test_select_by_type_returns_matching_columns(mixed):
    assert select_by_type(mixed, "numeric").columns == [
        "id",
        "v1.0 (g)",
        "big",
        "cost",
        "no",
    ]
    assert select_by_type(mixed, "text").columns == ["kind"]
    with pytest.raises(ValueError):
        select_by_type(mixed, "pictures")


def test_select_features_puts_key_first_and_label_last(mixed):
    features_df = select_features(
        mixed, key="big", label="v1.0 (g)", drop=["id", "cost"]
    )
    assert features_df.columns == ["big", "kind", "day", "no", "v1.0 (g)"]


def test_summary_supports_mixed_column_types(mixed):
    summary = {
        row.column_name: row for row in build_column_reports(mixed)["summary"].collect()
    }
    assert summary["big"].n_unique == 2
    assert summary["cost"].median_value == summary["v1.0 (g)"].mean_value == 2
    assert (summary["kind"].top_value, summary["kind"].top_count) == ("a", 1)
    assert (summary["day"].top_value, summary["day"].top_count) == ("2026-01-01", 2)
    assert tuple(summary["no"])[1:] == ("numeric", 3, 0, 1.0, 0, *[None] * 9)


def test_full_profile_supports_mixed_column_types(mixed):
    reports = profile(mixed, "id", target="cost", with_distributions=True)
    report_rows = {name: report.collect() for name, report in reports.items()}
    assert all(report_rows.values())
    assert tuple(report_rows["shape"][0]) == (3, 7, mixed.columns)
    assert ("bigint", 1, 16) in map(tuple, report_rows["types"])
    assert {
        "target_shares",
        "target_means",
        "histograms",
        "target_density",
    } <= report_rows.keys()


def test_target_reports_are_skipped_without_target_column(mixed):
    reports = profile(mixed.select("id", "kind"), "id", target="price")
    assert not [name for name in reports if name.startswith("target")]
    assert reports["summary"].count() == 1


def test_cardinality_lists_distinct_values_up_to_threshold(table):
    df = table(
        "few INT, many STRING, none STRING", [(n % 2, str(n), None) for n in range(3)]
    )
    assert rows(frequencies.cardinality(df, unique_threshold=2)) == [
        ("few", 2, True, None, [0, 1]),
        ("many", 3, False, None, None),
        ("none", 0, True, [], None),
    ]


def test_approx_cardinality_is_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "id % 9000 / 7 AS some",
        "if(id % 2 = 0, '', 'a') AS text",
        "array(0D, -0D, DOUBLE('NaN'))[INT(id % 3)] AS zero",
        "STRING(NULL) AS nothing",
    )
    assert rows(frequencies.approx_cardinality(df)) == [
        ("id", 300_000, pytest.approx(300_000, rel=0.05)),
        ("nothing", 0, 0),
        ("some", 300_000, pytest.approx(9000, rel=0.05)),
        ("text", 300_000, 2),
        ("zero", 200_000, 1),
    ]


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.range(20_000).selectExpr(
        *(f"if(id < {n}, NULL, 1) AS c{n}" for n in (29, 31, 0))
    )
    summary_df = gaps.missing_summary(df).select(
        "gap_rank", "column_name", "missing_percent"
    )
    assert rows(summary_df) == [(1, "c31", 0.16), (2, "c29", 0.14)]


def test_missing_map_is_exact_across_full_bigint_key_range(table):
    df = table(
        "id BIGINT, x INT", [(-(2**63), None), (-1, 1), (0, 1), (2**63 - 1, None)]
    )
    result_df = gaps.missing_map(df, "id").select("block_no", "n_miss")
    assert rows(result_df) == [(0, 1), (49, 0), (50, 0), (99, 1)]


@pytest.mark.parametrize(
    "numbers", [np.random.default_rng(1).lognormal(0, 1, 999), np.full(5, 3.0)]
)
def test_histograms_match_numpy(table, numbers):
    df = table("x DOUBLE, nothing DOUBLE", [(x, None) for x in numbers])
    for result_df, bins in [
        (distributions.histogram(df, df.columns), 30),
        (distributions.auto_histogram(df, df.columns), "auto"),
    ]:
        _, _, lower_edges, upper_edges, counts = zip(*rows(result_df))
        expected_counts, edges = np.histogram(numbers, bins)
        assert list(counts) == expected_counts.tolist()
        np.testing.assert_allclose([lower_edges, upper_edges], [edges[:-1], edges[1:]])


def test_kernel_density_matches_brute_force_gaussian_kde(table):
    numbers = np.append(np.random.default_rng(2).normal(0, 1, 5000).round(1), 900)
    df = table("x DOUBLE, constant DOUBLE", [(x, 1.0) for x in numbers])
    _, _, grid, density = zip(*rows(distributions.kernel_density(df, df.columns)))
    bandwidth = numbers.std(ddof=1) * len(numbers) ** -0.2
    kernels = np.exp(-(((np.array(grid)[:, None] - numbers) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(grid, np.linspace(numbers.min(), 900, 200))
    np.testing.assert_allclose(
        density, np.where(expected < 1e-30, 0, expected), rtol=1e-9
    )


def test_distributions_are_empty_for_empty_input(table):
    df = table("x DOUBLE, y DOUBLE", [])
    assert rows(distributions.histogram(df, ["x"])) == []
    assert rows(distributions.auto_histogram(df, ["x"])) == []
    assert rows(distributions.kernel_density(df, ["x"])) == []
    assert rows(distributions.joint_histogram(df, "x", "y")) == []


def test_listing_sketches_stay_within_error_bounds(spark, medium_folder):
    listings = read_listings(spark, medium_folder).toPandas()
    quantiles = profiling.approx_quantiles(spark, medium_folder).collect()
    assert (
        len({(row.column_name, row.pct) for row in quantiles}) == len(quantiles) == 40
    )
    for row in quantiles:
        non_null_values = listings[row.column_name].dropna()
        assert row.n_values == len(non_null_values)
        assert (non_null_values < row.quantile_value).mean() <= row.pct / 100 + 0.001
        assert (non_null_values <= row.quantile_value).mean() >= row.pct / 100 - 0.001

    assert rows(profiling.approx_cardinality(spark, medium_folder)) == [
        (
            name,
            listings[name].count(),
            pytest.approx(listings[name].nunique(), rel=0.05, abs=1),
        )
        for name in sorted(listings)
    ]
