"""Synthetic encoded rows for estimator tests, stored as arrays for brute-force comparison."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

N_SLOTS = 21


@dataclass
class Examples:
    labels: np.ndarray
    measures: np.ndarray
    slots: np.ndarray

    @classmethod
    def draw(
        cls, n_rows: int, seed: int = 0, duplicate_fraction: float = 0.0
    ) -> "Examples":
        """Generate rows with a constant numeric feature and a "model" that determines "brand"."""
        rng = np.random.default_rng(seed)
        model = rng.integers(0, 12, n_rows)
        color = rng.integers(0, 6, n_rows)
        slots = np.stack(
            [model // 3 - 1, 3 + model, np.where(color, 15 + color, -1)], axis=1
        )
        continuous = rng.normal(0, 1, n_rows)
        discrete = rng.integers(0, 3, n_rows)
        measures = np.stack([continuous, discrete, np.zeros(n_rows)], axis=1)
        is_duplicate = rng.random(n_rows) < duplicate_fraction
        slots[is_duplicate], measures[is_duplicate] = [-1, 3, -1], [0.5, 1, 0]
        signal = 5 + 2 * slots[:, 0] + np.sin(slots[:, 1]) + measures[:, 0] / 2
        return cls(signal + rng.normal(0, 0.1, n_rows), measures, slots)

    @property
    def dense(self) -> np.ndarray:
        one_hot = (self.slots[:, :, None] == np.arange(N_SLOTS)).any(axis=1)
        return np.hstack([self.measures, one_hot])

    def frame(self, table) -> DataFrame:
        columns = self.labels.tolist(), self.measures.tolist(), self.slots.tolist()
        records = list(zip(range(len(self.labels)), *columns))
        return table(
            "id BIGINT, y DOUBLE, measures ARRAY<DOUBLE>, slots ARRAY<INT>", records
        )

    def r2(self, predictions: np.ndarray) -> float:
        return 1 - np.mean((predictions - self.labels) ** 2) / self.labels.var()


def collect_predictions(model: Transformer, df: DataFrame) -> np.ndarray:
    """Return the model's predictions ordered by ``id``."""
    return model.transform(df).toArrow().sort_by("id")["prediction"].to_numpy()
