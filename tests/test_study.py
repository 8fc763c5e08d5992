import math
from dataclasses import replace

import pytest

from dialworth import presets
from dialworth.plans.preparation import build_research_features
from dialworth.sources.tables import read_listings, read_table
from tests.comparison import rows


@pytest.fixture(scope="module")
def odd_features(spark, odd_folder):
    return build_research_features(read_listings(spark, odd_folder)).stored()


def test_sampled_hyperparameters_are_reproducible_and_cover_search_space():
    candidates = presets.BOOSTER_SEARCH_SPACE.draw(30, 42)
    assert candidates == presets.BOOSTER_SEARCH_SPACE.draw(30, 42)
    assert candidates != presets.BOOSTER_SEARCH_SPACE.draw(30, 43)
    assert {params.max_depth for params in candidates} == {4, 5, 6, 7}
    assert {params.min_gain for params in candidates} == {0, 0.1, 0.2}
    for params in candidates:
        assert 300 <= params.n_trees <= 999 and 0.03 <= params.learning_rate <= 0.1
