import pytest

from dialworth.functions import sketches
from dialworth.operators.frequencies import approx_cardinality
from dialworth.operators.quantiles import group_quantiles
from tests.comparison import rows

N_ROWS = 300_000


@pytest.fixture
def numbers(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_MERGE", 2)
    return spark.range(N_ROWS, numPartitions=7)


def test_quantile_sketches_cover_all_rows_across_merge_groups(numbers):
    probs = [0, 0.05, 0.5, 0.99, 1]
    [actual] = group_quantiles(numbers, [], "id", probs, exact=False).collect()
    assert actual.n_values == N_ROWS
    assert (actual.quantiles[0], actual.quantiles[-1]) == (0, N_ROWS - 1)
    assert actual.quantiles == pytest.approx(
        [p * N_ROWS for p in probs], abs=N_ROWS / 1000
    )


def test_approx_cardinality_deduplicates_across_merge_groups(numbers):
    df = numbers.selectExpr("id", "id % 50 AS few", "CAST(NULL AS DOUBLE) AS none")
    assert rows(approx_cardinality(df)) == [
        ("few", N_ROWS, 50),
        ("id", N_ROWS, pytest.approx(N_ROWS, rel=0.05)),
        ("none", 0, 0),
    ]


def test_empty_input_has_no_quantiles_or_distinct_values(table):
    empty_df = table("x DOUBLE", [])
    assert rows(group_quantiles(empty_df, [], "x", [0.5], exact=False)) == []
    assert rows(approx_cardinality(empty_df)) == [("x", 0, 0)]
