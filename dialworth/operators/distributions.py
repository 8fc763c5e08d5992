"""Aggregations for histograms, density curves and scatter plots.

Each operator first collects per-column statistics, such as the range, and then aggregates the
DataFrame into a fixed number of bins or grid points.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialworth.functions.aggregates import sample_stddev
from dialworth.functions.columns import col
from dialworth.operators.fill import drop_missing
from dialworth.operators.quantiles import group_quantiles
from dialworth.operators.shape import (
    create_column_names_df,
    lookup_by_column_name,
    unpivot_numeric,
)

# A Gaussian kernel underflows double precision this many bandwidths from its center.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-30


class Bins(NamedTuple):
    """``n_bins`` equal-width bins; the last one includes its upper edge."""

    low: float
    span: float
    n_bins: int

    @classmethod
    def covering(cls, low: float, high: float, n_bins: int) -> "Bins":
        """Create bins from ``low`` to ``high``, padding a zero-width range by 0.5 on each side."""
        if low == high:
            low, high = low - 0.5, high + 0.5
        return cls(low, high - low, n_bins)


def _bin_number(value: Column, low: Column, span: Column, n_bins: Column) -> Column:
    return F.least(
        F.floor(F.try_divide((value - low) * n_bins, span)), n_bins - 1
    ).cast("int")


def _bin_edge(bin_index: Column, low: Column, span: Column, n_bins: Column) -> Column:
    return low + bin_index * span / n_bins


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_numeric(df, list(columns)).filter("value IS NOT NULL")


def _collect_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect the count, min, max and standard deviation of each column that has values."""
    stats = (
        _values(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            sample_stddev(col("value")).alias("deviation"),
        )
    )
    return {row.column_name: row for row in stats.collect()}


def binned_counts(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Return ``column_name, bin_no, bin_low, bin_high, n_values`` per bin, including empty bins."""
    low = lookup_by_column_name({name: spec.low for name, spec in bins.items()})
    span = lookup_by_column_name({name: spec.span for name, spec in bins.items()})
    n_bins = lookup_by_column_name(
        {name: spec.n_bins for name, spec in bins.items()}
    ).cast("int")
    binned_values = _values(df, list(bins)).select(
        "column_name",
        _bin_number(col("value"), low, span, n_bins).alias("bin_no"),
        F.expr("1 AS n"),
    )
    all_bins = create_column_names_df(df.sparkSession, list(bins)).select(
        "column_name",
        F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin_no"),
        F.expr("0 AS n"),
    )
    return (
        binned_values.unionByName(all_bins)
        .groupBy("column_name", "bin_no")
        .agg(
            _bin_edge(col("bin_no"), low, span, n_bins).alias("bin_low"),
            _bin_edge(col("bin_no") + 1, low, span, n_bins).alias("bin_high"),
            F.sum("n").alias("n_values"),
        )
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in ``bins`` equal-width bins between each column's minimum and maximum."""
    stats = _collect_column_stats(df, columns)
    return binned_counts(
        df,
        {name: Bins.covering(row.low, row.high, bins) for name, row in stats.items()},
    )


def automatic_bin_count(n: int, span: float, interquartile_range: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts.

    The latter is capped at twice the square-root rule, because a small interquartile range could
    otherwise produce millions of bins.
    """
    if span == 0:
        return 1
    sturges = span / (math.log2(n) + 1)
    freedman_diaconis = max(
        2 * interquartile_range / n ** (1 / 3), span / (2 * math.sqrt(n))
    )
    return math.ceil(span / min(sturges, freedman_diaconis))


def auto_histogram(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute histograms, deriving each column's bin count from its sample size and spread."""
    quantiles = group_quantiles(
        _values(df, columns), ["column_name"], "value", [0, 0.25, 0.75, 1], exact
    )
    bins = {
        name: Bins.covering(low, high, automatic_bin_count(n, high - low, q3 - q1))
        for name, n, (low, q1, q3, high) in quantiles.collect()
    }
    return binned_counts(df, bins)


def kernel_density(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points from minimum to maximum.

    The bandwidth follows Scott's rule. Duplicate values are pre-aggregated, and each distinct value
    contributes only to grid points within the kernel cutoff, which narrows as the row count grows.
    """
    stats = {
        name: row
        for name, row in _collect_column_stats(df, columns).items()
        if row.low < row.high
    }
    n = lookup_by_column_name({name: row.n for name, row in stats.items()})
    low = lookup_by_column_name({name: row.low for name, row in stats.items()})
    span = lookup_by_column_name(
        {name: row.high - row.low for name, row in stats.items()}
    )
    bandwidth = lookup_by_column_name(
        {name: row.deviation * row.n**-0.2 for name, row in stats.items()}
    )
    last_index = F.lit(n_points - 1)
    grid_value = _bin_edge(col("point_no"), low, span, last_index)

    def get_grid_index(n_bandwidths: int) -> Column:
        position = (col("value") + n_bandwidths * bandwidth - low) * last_index / span
        return F.rint(F.greatest(F.lit(0), F.least(last_index, position))).cast("int")

    grid_indices = F.sequence(
        get_grid_index(-_KERNEL_CUTOFF), get_grid_index(_KERNEL_CUTOFF)
    )
    distance = (grid_value - col("value")) / bandwidth
    contributions = (
        _values(df, list(stats))
        .groupBy("column_name", "value")
        .count()
        .withColumn("point_no", F.explode(grid_indices))
        .select(
            "column_name", "point_no", col("count") * F.exp(-distance * distance / 2)
        )
    )
    all_points = create_column_names_df(df.sparkSession, list(stats)).select(
        "column_name",
        F.explode(F.sequence(F.lit(0), last_index)).alias("point_no"),
        F.expr("0D AS mass"),
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        all_points.union(contributions)
        .groupBy("column_name", "point_no")
        .agg(
            grid_value.alias("grid_value"),
            F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )


def joint_histogram(df: DataFrame, x: str, y: str, bins: int = 30) -> DataFrame:
    """Return ``x_bin, y_bin, x_low, y_low, n_rows`` for each non-empty bin of a 2D histogram."""
    pairs = drop_missing(df, [x, y])
    stats = _collect_column_stats(pairs, [x, y])

    def get_bin_params(name: str) -> list[Column]:
        low, high = (stats[name].low, stats[name].high) if stats else (0.0, 0.0)
        return [F.lit(param) for param in Bins.covering(low, high, bins)]

    counts = pairs.groupBy(
        _bin_number(col(x), *get_bin_params(x)).alias("x_bin"),
        _bin_number(col(y), *get_bin_params(y)).alias("y_bin"),
    ).count()
    return counts.select(
        "x_bin",
        "y_bin",
        _bin_edge(col("x_bin"), *get_bin_params(x)).alias("x_low"),
        _bin_edge(col("y_bin"), *get_bin_params(y)).alias("y_low"),
        col("count").alias("n_rows"),
    )
