"""Baseline regressor for model comparison: predicts the mean label of each row's group."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.features.stage import FittedStage, LearningStage
from dialworth.functions.columns import col
from dialworth.learners.base import PREDICTION
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.shape import non_finite_to_null, require_columns


@dataclass(eq=False)
class GroupMeanModel(FittedStage):
    """Predicts group means. Null or unseen groups get the global mean (null without any labels)."""

    group: str
    means: LookupTable
    overall: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lookup_join(
            dataset, self.means, [self.group], defaults={PREDICTION: self.overall}
        )


@dataclass(eq=False)
class GroupMeanRegressor(LearningStage):
    group: str
    label: str

    def _fit(self, dataset: DataFrame) -> GroupMeanModel:
        require_columns(dataset, [self.group, self.label])
        label = non_finite_to_null(dataset, self.label)
        group_stats = LookupTable.stored(
            dataset.groupBy(col(self.group)).agg(
                F.avg(label).alias(PREDICTION), F.count(label).alias("_n")
            )
        )
        global_mean = F.try_divide(F.sum(col(PREDICTION) * col("_n")), F.sum("_n"))
        group_means = group_stats.part(col("_n") > 0, col(self.group), PREDICTION)
        return GroupMeanModel(
            self.group, group_means, group_stats.rows.agg(global_mean).first()[0]
        )
