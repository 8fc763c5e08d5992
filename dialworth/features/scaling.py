"""Stages that standardize numeric features and assemble them for the regressors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.features.stage import FittedStage, LearningStage
from dialworth.functions.aggregates import mean, has_multiple_values
from dialworth.functions.columns import col, cols, finite
from dialworth.operators.shape import (
    explode_records,
    non_finite_to_null,
    require_columns,
)


def scaled_name(name: str) -> str:
    return f"z_{name}"


@dataclass(eq=False)
class Standardizer(LearningStage):
    """Computes each column's mean and population standard deviation, ignoring missing values.

    MLlib's ``StandardScaler`` divides by n - 1 instead and does not support missing values.
    """

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        require_columns(dataset, self.columns)
        agg_exprs = {}
        for name in self.columns:
            value = non_finite_to_null(dataset, name)
            stddev = F.when(has_multiple_values(value), F.stddev_pop(value)).otherwise(
                1.0
            )
            agg_exprs[name] = {"mean": mean(value), "deviation": stddev}
        stats = dataset.select(explode_records(agg_exprs)).collect()
        return StandardizerModel(
            means={row.column_name: row.mean for row in stats},
            deviations={row.column_name: row.deviation for row in stats},
        )


@dataclass(eq=False)
class StandardizerModel(FittedStage):
    """Adds ``z_<column>``, preserving nulls. Columns constant at fit time are only centered."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.means)
        scaled_columns = {
            scaled_name(name): F.try_divide(
                non_finite_to_null(dataset, name) - F.lit(column_mean),
                F.lit(self.deviations[name]),
            )
            for name, column_mean in self.means.items()
        }
        return dataset.withColumns(scaled_columns)


@dataclass(eq=False)
class NumericFeatureAssembler(FittedStage):
    """Assembles standardized columns into ``measures``. Missing values become 0 (the mean)."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_columns = {
            name: F.coalesce(finite(col(name)), F.lit(0.0)) for name in self.columns
        }
        numeric_features = F.array(*cols(self.columns)).cast("array<double>")
        return dataset.withColumns(imputed_columns).withColumn(
            "measures", numeric_features
        )
