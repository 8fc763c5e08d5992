"""Base class and shared utilities for regressors.

Regressors read features from two fixed-length arrays: ``measures`` (finite doubles, from
``NumericFeatureAssembler``) and ``slots`` (from ``LevelEncoder``). Their models add ``prediction``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.features.stage import LearningStage
from dialworth.functions.columns import col, cols, finite
from dialworth.functions.splits import fold_number
from dialworth.operators.shape import columns_of_kind, require_columns
from dialworth.session import run_concurrently

PREDICTION = "prediction"


@dataclass(eq=False)
class BaseRegressor(LearningStage):
    """Base regressor. ``label`` names the target column and ``key`` the row identifier column."""

    key: str
    label: str

    def examples(self, dataset: DataFrame) -> DataFrame:
        """Return the labelled rows as ``id, label, measures, slots``. String keys are hashed."""
        require_columns(dataset, [self.key, self.label, "measures", "slots"])
        is_text = self.key in columns_of_kind(dataset, "text")
        return dataset.select(
            (
                F.xxhash64(col(self.key)) if is_text else col(self.key).cast("bigint")
            ).alias("id"),
            finite(col(self.label).cast("double")).alias("label"),
            "measures",
            "slots",
        ).filter("label IS NOT NULL")

    def fit_folds(
        self, dataset: DataFrame, n_folds: int, seed: int
    ) -> list[Transformer | None]:
        """Fit one model per fold on the remaining folds; ``None`` if they have no labelled rows."""
        fold = fold_number(col(self.key), n_folds, seed)

        def fit_fold(validation_fold: int) -> Transformer | None:
            train_df = dataset.filter(fold != validation_fold)
            return None if self.examples(train_df).isEmpty() else self.fit(train_df)

        return run_concurrently(
            dataset.sparkSession, [partial(fit_fold, n) for n in range(n_folds)]
        )


def sort_partitions_by_features(
    df: DataFrame, features: Sequence[str] = ("slots", "measures")
) -> DataFrame:
    """Sort each partition by the features, without a shuffle, before scoring with a large ensemble.

    Consecutive rows then traverse the same tree nodes, which improves CPU cache locality. Missing
    feature columns are skipped. Streaming DataFrames cannot be sorted and are returned unchanged.
    """
    sort_columns = [name for name in features if name in df.columns]
    return (
        df.sortWithinPartitions(cols(sort_columns))
        if sort_columns and not df.isStreaming
        else df
    )


class EmptyTrainingSetError(ValueError):
    def __init__(self) -> None:
        super().__init__("There are no labelled rows to learn from")
