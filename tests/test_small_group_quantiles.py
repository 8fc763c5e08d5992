import numpy as np
import pytest

from dialworth.operators import quantiles, ranking


@pytest.mark.parametrize(("n_largest", "needs_grid"), [(20, False), (21, True)])
def test_uses_grid_only_when_group_exceeds_sort_limit(
    table, monkeypatch, n_largest, needs_grid
):
    rng = np.random.default_rng(0)
    probs = [0, 0.3, 0.5, 1]
    sizes = {"a": n_largest, "b": 1, "c": 12, None: 15}
    groups = {
        k: rng.normal(size=n).repeat(rng.integers(1, 4, n)) for k, n in sizes.items()
    }
    df = table(
        "k STRING, x DOUBLE",
        [(key, x) for key, values in groups.items() for x in values],
    )
    inside_calls = []
    original_inside = quantiles._inside

    def spy_inside(*args):
        inside_calls.append(args)
        return original_inside(*args)

    monkeypatch.setattr(ranking, "ROWS_PER_SORT", 20)
    monkeypatch.setattr(quantiles, "_inside", spy_inside)
    actual = quantiles.group_quantiles(df, ["k"], "x", probs).collect()
    assert {key: (n, quantile_values) for key, n, quantile_values in actual} == {
        key: (len(values), pytest.approx(list(np.quantile(values, probs))))
        for key, values in groups.items()
    }
    assert bool(inside_calls) == needs_grid
