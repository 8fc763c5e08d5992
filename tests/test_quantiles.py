import math

import numpy as np
import pytest

from dialworth.operators.quantiles import group_median, group_quantiles, quantile_table
from tests.comparison import rows

PROBABILITIES = [0, 0.05, 0.25, 1 / 3, 0.5, 0.99, 1]


def make_samples() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(6, 2, 3000).round(2),
        "both signs": np.append(rng.normal(0, 1, 500), [0.0, -0.0] * 20),
        "nearly equal": 1e9 + rng.random(500) * 1e-3,
        "mostly one value": np.append(np.full(900, 40.0), rng.normal(40, 9, 50)),
        "extremes": np.array([-1e300, -5e-324, 5e-324, 1e-300, 1e300]),
        "single": np.array([7.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.fixture(scope="module")
def grouped(table):
    records = [
        (name, float(x)) for name, numbers in make_samples().items() for x in numbers
    ]
    missing = [
        (name, x)
        for name in ("single", "only gaps")
        for x in (None, math.nan, math.inf)
    ]
    return table("g STRING, x DOUBLE", records + missing).repartition(5)


def test_exact_quantiles_match_numpy(grouped, either_size):
    actual = {
        row.g: row
        for row in group_quantiles(grouped, ["g"], "x", PROBABILITIES).collect()
    }
    assert actual.keys() == make_samples().keys()
    for name, numbers in make_samples().items():
        assert actual[name].n_values == len(numbers)
        expected = np.quantile(numbers, PROBABILITIES)
        np.testing.assert_allclose(
            actual[name].quantiles, expected, rtol=1e-14, atol=1e-320
        )


def test_quantiles_without_group_keys(table, either_size):
    df = table("x INT", [1, 2, 3, 10])
    assert rows(group_quantiles(df, [], "x", [0.25, 0.5, 0.75])) == [
        (4, [1.75, 2.5, 4.75])
    ]
    assert rows(group_quantiles(df.limit(0), [], "x", [0.5])) == []


def test_group_median_excludes_null_keys(grouped):
    assert group_median(grouped, ["g"], "x").filter("g IS NULL").isEmpty()


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=6)
    df = df.selectExpr("exp(3 * randn(1)) AS x", "DOUBLE(NULL) y")
    sorted_values = np.sort(df.toArrow()["x"].to_numpy())
    actual = rows(quantile_table(df, ["x", "y"], [0, 5, 50, 99, 100], exact=False))
    assert (actual[0][3], actual[4][3]) == (sorted_values[0], sorted_values[-1])
    for _, pct, n, value in actual[:5]:
        assert n == len(sorted_values)
        assert abs(np.searchsorted(sorted_values, value) / n - pct / 100) <= 0.001
    assert {row[2:] for row in actual[5:]} == {(0, None)}


def test_group_quantiles_rejects_out_of_range_probabilities(grouped):
    with pytest.raises(ValueError):
        group_quantiles(grouped, ["g"], "x", [50])
