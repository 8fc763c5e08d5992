"""Check that price model training avoids recomputation and runs independent steps concurrently."""

import threading

from dialworth.features.encoding import LevelEncoder
from dialworth.features.imputers import GroupMedianImputer
from dialworth.plans import preparation
from dialworth.schemas import KEY, TEXT_FEATURES
from dialworth.sources.tables import read_listings
from tests.comparison import rows


def test_encoder_and_imputer_are_fitted_concurrently(spark, odd_folder, monkeypatch):
    listings_df = preparation.filter_plausible_listings(
        read_listings(spark, odd_folder)
    )
    sequential_model = preparation.build_production_preprocessor().fit(listings_df)
    barrier = threading.Barrier(2)
    for stage in (GroupMedianImputer, LevelEncoder):

        def fit_after_barrier(self, dataset, original_fit=stage._fit):
            barrier.wait(timeout=60)
            return original_fit(self, dataset)

        monkeypatch.setattr(stage, "_fit", fit_after_barrier)
    concurrent_model = preparation.fit_production_preprocessor(
        listings_df, TEXT_FEATURES
    )
    actual, expected = (
        rows(model.transform(listings_df).select(KEY, "measures", "slots"))
        for model in (concurrent_model, sequential_model)
    )
    assert actual == expected
