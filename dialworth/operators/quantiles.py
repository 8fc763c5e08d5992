"""Quantiles and medians for groups of any size.

Exact quantiles start by counting each distinct value. Spark's ``percentile`` holds all distinct
values of a group in one in-memory buffer, so it is used only when total cardinality is low. If
total cardinality is high but low within every group, each group is sorted. Otherwise the target
ranks are located by logarithmic bucketing: coarse buckets, then fine buckets within those that
contain a target rank, then the values within those. Doubles have a fixed range and precision, so
no step sorts more than a few million rows per bucket, regardless of group size or distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialworth.functions.columns import all_of, col, cols, double_array, finite
from dialworth.functions.sketches import merge_group_key
from dialworth.operators import ranking
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.shape import (
    create_column_names_df,
    require_columns,
    unpivot_numeric,
)
from dialworth.sources.scratch import materialize_with_metric

# Buckets per unit of ln|value|. Powers of two make the buckets nest exactly.
_COARSE, _FINE = 2**8, 2**30
# Offset that makes ln|value| positive even for the smallest double, so the sign of the bucket ID
# orders negative values before positive ones.
_LOG_SHIFT = 750
# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
_SKETCH_SIZE = 8192


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
    exact: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Return the keys, ``n_values`` and a ``quantiles`` array for each group with finite values.

    Exact quantiles interpolate linearly at position ``p * (n - 1)`` and accept a frequency
    ``weight`` column. Approximate quantiles are input values taken from a randomized sketch, and
    may differ slightly between runs for large groups. As in ``groupBy``, null keys form a group.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")
    if weight and not exact:
        raise ValueError("Only exact quantiles can be weighted")
    values = df.withColumn("_value", finite(col(column).cast("double"))).filter(
        "_value IS NOT NULL"
    )
    if not exact:
        return _sketch_quantiles(values, keys, probabilities)
    n_rows = F.sum(col(weight)) if weight else F.count("*")
    counts = values.groupBy(*cols(keys), "_value").agg(n_rows.alias("_n"))
    counts, n_distinct = materialize_with_metric(counts, F.count("*"))
    if n_distinct > ranking.ROWS_PER_SORT:
        return _interpolate(
            _values_at_ranks(counts, keys, probabilities), keys, probabilities
        )
    quantiles = F.percentile("_value", double_array(probabilities), col("_n")).alias(
        "quantiles"
    )
    quantiles_df = counts.groupBy(*cols(keys)).agg(
        F.sum("_n").alias("n_values"), quantiles
    )
    return quantiles_df.filter("n_values > 0")


def _sketch_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Approximate quantiles with KLL sketches. The minimum and maximum are exact."""
    partials_df = values.groupBy(*cols(keys), merge_group_key()).agg(
        F.count("*").alias("_n"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
        F.kll_sketch_agg_double("_value", _SKETCH_SIZE).alias("_sketch"),
    )
    sketch = F.kll_merge_agg_double("_sketch", _SKETCH_SIZE)
    extremes = {0: F.min("_least"), 1: F.max("_greatest")}
    quantiles = [
        extremes.get(p, F.kll_sketch_get_quantile_double(sketch, F.lit(float(p))))
        for p in probabilities
    ]
    # Querying an empty sketch raises an error.
    quantile_array = F.when(F.sum("_n") > 0, F.array(*quantiles)).alias("quantiles")
    quantiles_df = partials_df.groupBy(*cols(keys)).agg(
        F.sum("_n").alias("n_values"), quantile_array
    )
    return quantiles_df.filter("n_values > 0")


def group_median(
    df: DataFrame, keys: Sequence[str], column: str, exact: bool = True
) -> DataFrame:
    """Return the keys, ``n_values`` and ``median`` for each group with finite values.

    Rows with a null key are excluded.
    """
    require_columns(df, [*keys, column])
    valid_df = df.filter(all_of(key.isNotNull() for key in cols(keys)))
    return group_quantiles(valid_df, keys, column, [0.5], exact).select(
        *cols(keys), "n_values", F.col("quantiles")[0].alias("median")
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> dict[str, list[float]]:
    """Compute quantiles for each column with finite values in a single scan."""
    unpivoted_df = unpivot_numeric(df, columns)
    quantiles_df = group_quantiles(
        unpivoted_df, ["column_name"], "value", probabilities, exact
    )
    return {row.column_name: row.quantiles for row in quantiles_df.collect()}


def quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    exact: bool = True,
) -> DataFrame:
    """Return ``column_name, pct, n_values, quantile_value``, including columns with no values."""
    return tabulate_quantiles(unpivot_numeric(df, columns), columns, percentiles, exact)


def tabulate_quantiles(
    cells: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    exact: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Build a :func:`quantile_table` from raw or pre-aggregated ``column_name, value`` rows."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = group_quantiles(
        cells, ["column_name"], "value", probabilities, exact, weight
    )
    return (
        create_column_names_df(cells.sparkSession, columns)
        .join(F.broadcast(quantiles_df), "column_name", "left")
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "column_name",
            "pct",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            F.get("quantiles", "place").alias("quantile_value"),
        )
    )


def _position(probability: Column) -> Column:
    return probability * F.expr("n_values - 1")


def _grid_cell(resolution: int) -> Column:
    """Return an integer log-scale bucket ID that is non-decreasing in ``_value``."""
    value = F.col("_value")
    magnitude = F.floor((F.log(F.abs(value)) + _LOG_SHIFT) * resolution)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _values_at_ranks(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Find the distinct values bracketing each quantile, with rank ranges ``[_start, _end)``."""
    contains_target_rank = F.exists(
        double_array(probabilities),
        lambda p: (_position(p) > F.col("_start") - 1) & (_position(p) < F.col("_end")),
    )

    def filter_by_rank(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        end_rank = F.col("_start") + F.sum("_n").over(
            Window.partitionBy(*cols(partition_by)).orderBy(order_by)
        )
        ranked_df = df.withColumn("_end", end_rank).withColumn(
            "_start", F.expr("_end - _n")
        )
        return ranked_df.filter(contains_target_rank)

    group_exprs = {
        "_start": F.lit(0),
        "n_values": F.sum("_n").over(Window.partitionBy(cols(keys))),
    }
    cardinality_df = counts.groupBy(cols(keys)).agg(F.count("*").alias("_n"))
    if (
        keys
        and (cardinality_df.agg(F.max("_n")).first()[0] or 0) <= ranking.ROWS_PER_SORT
    ):
        return filter_by_rank(counts.withColumns(group_exprs), keys, "_value")

    counts = counts.withColumns(
        {"_coarse": _grid_cell(_COARSE), "_fine": _grid_cell(_FINE)}
    )
    coarse_keys = [*keys, "_coarse"]
    fine_keys = [*keys, "_coarse", "_fine"]
    bucket_size = F.sum("_n").alias("_n")

    coarse_df = (
        counts.groupBy(cols(coarse_keys)).agg(bucket_size).withColumns(group_exprs)
    )
    fine_df = _inside(counts, filter_by_rank(coarse_df, keys, "_coarse"), coarse_keys)
    fine_df = fine_df.groupBy(*cols(fine_keys), "_start", "n_values").agg(bucket_size)
    candidates_df = _inside(
        counts, filter_by_rank(fine_df, coarse_keys, "_fine"), fine_keys
    )
    return filter_by_rank(candidates_df, fine_keys, "_value")


def _inside(counts: DataFrame, cells: DataFrame, path: Sequence[str]) -> DataFrame:
    """Filter value counts to the buckets in ``cells`` and add each bucket's starting rank."""
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(cols(path)).alias("_cell")
    lookup = LookupTable.stored(cells.select(join_key, "_start", "n_values"))
    return lookup_join(counts.select("*", join_key), lookup, ["_cell"], "inner")


def _interpolate(
    ranked_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    def get_value_at_rank(rank: Column) -> Column:
        return F.filter("_ranked", lambda entry: entry["_end"] > rank)[0]["_value"]

    def compute_quantile(probability: Column) -> Column:
        position = _position(probability)
        low = get_value_at_rank(F.floor(position))
        high = get_value_at_rank(F.ceil(position))
        fraction = position - F.floor(position)
        return F.greatest(low, F.least(high, (1 - fraction) * low + fraction * high))

    # collect_list is bounded: each group has at most two values per probability.
    return (
        ranked_df.groupBy(*cols(keys), "n_values")
        .agg(F.sort_array(F.collect_list(F.struct("_end", "_value"))).alias("_ranked"))
        .withColumn(
            "quantiles", F.transform(double_array(probabilities), compute_quantile)
        )
        .drop("_ranked")
    )
