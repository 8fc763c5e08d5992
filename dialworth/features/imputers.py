"""Imputers that fit fill values on one DataFrame and apply them to batch or streaming data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.features.stage import FittedStage, LearningStage
from dialworth.functions.columns import all_of, col, cols
from dialworth.operators.fill import column_statistics, drop_missing, fill_constant
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.quantiles import group_quantiles
from dialworth.operators.shape import (
    non_finite_to_null,
    require_columns,
    unpivot_numeric,
)

_UNSEEN_POLICIES = ("keep", "overall", "error")


@dataclass(eq=False)
class ConstantImputer(FittedStage):
    """Fills missing values with a constant per column. Skips columns absent from the input."""

    values: Mapping[str, object]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = {
            name: value
            for name, value in self.values.items()
            if name in dataset.columns
        }
        return fill_constant(dataset, fill_values)


@dataclass(eq=False)
class MedianImputer(LearningStage):
    """Computes column medians. Unlike MLlib's ``Imputer``, it averages the two middle values."""

    columns: Sequence[str]
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        return ConstantImputer(
            column_statistics(dataset, self.columns, "median", self.exact)
        )


@dataclass(eq=False)
class GroupMedianImputer(LearningStage):
    """Computes per-group medians; ``groups`` maps each column to its grouping keys.

    With ``complete_cases``, only rows with a value in every imputed column are used for fitting.
    ``on_unseen`` controls how a missing value is handled when a key is null or its group has no
    median: "keep" leaves it missing, "overall" uses the global median, and "error" fails the job.
    """

    groups: Mapping[str, Sequence[str]]
    complete_cases: bool = False
    on_unseen: str = "keep"
    exact: bool = True

    def _fit(self, dataset: DataFrame) -> "GroupMedianModel":
        if self.on_unseen not in _UNSEEN_POLICIES:
            raise ValueError(f"on_unseen must be one of {', '.join(_UNSEEN_POLICIES)}")
        columns = list(self.groups)
        if self.complete_cases:
            dataset = drop_missing(dataset, columns)
        global_medians = {}
        if self.on_unseen == "overall":
            global_medians = column_statistics(dataset, columns, "median", self.exact)
        group_medians = LookupTable.stored(self._medians(dataset))
        return GroupMedianModel(
            dict(self.groups), group_medians, self.on_unseen, global_medians
        )

    def _medians(self, dataset: DataFrame) -> DataFrame:
        """Compute all group medians in one scan by unpivoting and nulling out unused keys."""
        keys = list(
            dict.fromkeys(
                key for group_keys in self.groups.values() for key in group_keys
            )
        )
        require_columns(dataset, keys)
        uses_key = {
            key: col("column_name").isin(
                [name for name, group_keys in self.groups.items() if key in group_keys]
            )
            for key in keys
        }
        unpivoted_df = (
            unpivot_numeric(dataset, list(self.groups), keep=keys)
            .filter(all_of(~uses_key[key] | col(key).isNotNull() for key in keys))
            .withColumns({key: F.when(uses_key[key], col(key)) for key in keys})
        )
        medians_df = group_quantiles(
            unpivoted_df, ["column_name", *keys], "value", [0.5], self.exact
        )
        return medians_df.select(
            "column_name", *cols(keys), col("quantiles")[0].alias("median")
        )


@dataclass(eq=False)
class GroupMedianModel(FittedStage):
    """Imputes missing values with the fitted medians.

    Adds ``<column>_source`` for each column: "given", "group", "overall", or null if the value is
    still missing. If the input lacks one of a column's grouping keys, all groups count as unseen.
    """

    groups: Mapping[str, Sequence[str]]
    medians: LookupTable
    on_unseen: str
    overall: Mapping[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.groups)
        for name, keys in self.groups.items():
            value = non_finite_to_null(dataset, name)
            source = (
                F.when(value.isNotNull(), "given")
                .when(col("_median").isNotNull(), "group")
                .otherwise("overall" if self.on_unseen == "overall" else None)
            )
            imputed = F.coalesce(value, "_median", self._last_resort(name))
            dataset = (
                self._with_median(dataset, name, keys)
                .withColumns({name: imputed, f"{name}_source": source})
                .drop("_median")
            )
        return dataset

    def _with_median(
        self, dataset: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        if not set(keys) <= set(dataset.columns):
            return dataset.withColumn("_median", F.lit(None))
        medians = self.medians.part(
            col("column_name") == name, *cols(keys), col("median").alias("_median")
        )
        return lookup_join(dataset, medians, keys)

    def _last_resort(self, name: str) -> Column:
        if self.on_unseen == "error":
            return F.raise_error(f"No median of {name} was learned for a row's group")
        return F.lit(self.overall.get(name))
