"""Outlier detection using IQR fences and z-scores. Outliers are reported, never removed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.aggregates import mean, sample_stddev
from dialworth.functions.columns import cols, count_true
from dialworth.operators.quantiles import column_quantiles
from dialworth.operators.rules import RangeRule, first_violated_rule
from dialworth.operators.shape import (
    explode_records,
    non_finite_to_null,
    require_columns,
)

# Comparison tolerance, so that floating-point error in a bound does not cause false positives.
_MARGIN = 1e-9


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


@dataclass(frozen=True)
class Bounds:
    """Lower and upper outlier thresholds. An unknown bound is ``None`` and flags no values."""

    low: float | None = None
    high: float | None = None

    def undershot_by(self, value: Column) -> Column:
        return _double_literal(self.low) - value > _MARGIN

    def overshot_by(self, value: Column) -> Column:
        return value - _double_literal(self.high) > _MARGIN

    def exclude(self, value: Column) -> Column:
        return self.undershot_by(value) | self.overshot_by(value)


@dataclass(frozen=True)
class QuartileFences(Bounds):
    q1: float | None = None
    q3: float | None = None

    def report(self) -> dict[str, Column]:
        stats = {
            "q1": self.q1,
            "q3": self.q3,
            "iqr_low": self.low,
            "iqr_high": self.high,
        }
        return {name: _double_literal(value) for name, value in stats.items()}


@dataclass(frozen=True)
class SigmaBounds(Bounds):
    mean: float | None = None
    deviation: float | None = None

    def report(self) -> dict[str, Column]:
        stats = {
            "mean_value": self.mean,
            "std_value": self.deviation,
            "z_low": self.low,
            "z_high": self.high,
        }
        return {name: _double_literal(value) for name, value in stats.items()}


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, exact: bool = True
) -> dict[str, QuartileFences]:
    """Compute the fences ``Q1 - k * IQR`` and ``Q3 + k * IQR`` for each column."""
    fences = dict.fromkeys(columns, QuartileFences())
    for name, (q1, q3) in column_quantiles(df, columns, [0.25, 0.75], exact).items():
        fences[name] = QuartileFences(q1 - k * (q3 - q1), q3 + k * (q3 - q1), q1, q3)
    return fences


def zscore_bounds(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> dict[str, SigmaBounds]:
    """Compute bounds at ``threshold`` sample standard deviations from each column's mean."""
    require_columns(df, columns)
    values = {name: non_finite_to_null(df, name) for name in columns}
    moments = {
        name: {"mean": mean(x), "std": sample_stddev(x)} for name, x in values.items()
    }
    return {
        name: (
            SigmaBounds(mean=avg)
            if std is None
            else SigmaBounds(avg - threshold * std, avg + threshold * std, avg, std)
        )
        for name, avg, std in df.select(explode_records(moments)).collect()
    }


def outlier_bounds(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, threshold: float = 3.0
) -> DataFrame:
    """Report IQR and z-score bounds per column, with outlier counts (``n_iqr``, ``n_z``)."""
    fences = iqr_bounds(df, columns, k)
    z_bounds = zscore_bounds(df, columns, threshold)
    report = {
        name: {
            **fences[name].report(),
            "n_iqr": F.count_if(fences[name].exclude(non_finite_to_null(df, name))),
            **z_bounds[name].report(),
            "n_z": F.count_if(z_bounds[name].exclude(non_finite_to_null(df, name))),
        }
        for name in columns
    }
    return df.select(explode_records(report))


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    k: float = 1.5,
    exact: bool = True,
) -> DataFrame:
    """Return one row per IQR outlier value, with its ``side`` and the ``fence`` it crossed."""
    fences = iqr_bounds(df, columns, k, exact)
    outlier_exprs, flags = {}, []
    for name, bounds in fences.items():
        value = non_finite_to_null(df, name).cast("double")
        is_low = bounds.undershot_by(value)
        is_high = bounds.overshot_by(value)
        flags.append(is_low | is_high)
        outlier_exprs[name] = {
            "outlier_value": value,
            "side": F.when(is_low, "low").when(is_high, "high"),
            "fence": F.when(is_low, _double_literal(bounds.low)).otherwise(
                _double_literal(bounds.high)
            ),
        }
    flagged_df = df.filter(count_true(flags) > 0)
    return flagged_df.select(*cols(keep), explode_records(outlier_exprs)).filter(
        "side IS NOT NULL"
    )


def zscore_outliers(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Add ``z_score`` and return the rows where its absolute value exceeds ``threshold``."""
    bounds = zscore_bounds(df, [column], threshold)[column]
    z_score = F.try_divide(
        non_finite_to_null(df, column) - _double_literal(bounds.mean),
        _double_literal(bounds.deviation),
    )
    return df.withColumn("z_score", z_score).filter(F.abs("z_score") > threshold)


@dataclass(frozen=True)
class CleaningStage:
    """A named cleaning stage covering the rows that pass all of its ``rules``."""

    name: str
    rules: Sequence[RangeRule] = ()


def summarize_outliers_by_stage(
    df: DataFrame, stages: Mapping[str, CleaningStage], k: float = 1.5
) -> DataFrame:
    """Report IQR fences and outlier counts for each column over the rows of its cleaning stage.

    Excluded values are masked with null rather than filtered out, so all stages share each scan.
    """
    is_valid = {
        name: first_violated_rule(stage.rules).isNull()
        for name, stage in stages.items()
    }
    values = {
        name: F.when(is_valid[name], non_finite_to_null(df, name)) for name in stages
    }
    masked_df = df.select([value.alias(name) for name, value in values.items()])
    report = {
        name: {
            "stage": stages[name].name,
            "n_rows": F.count_if(is_valid[name]),
            **fences.report(),
            "n_below": F.count_if(fences.undershot_by(values[name])),
            "n_above": F.count_if(fences.overshot_by(values[name])),
        }
        for name, fences in iqr_bounds(masked_df, list(stages), k).items()
    }
    return df.select(explode_records(report))
