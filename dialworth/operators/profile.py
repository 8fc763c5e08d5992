"""Column-level data profiling. Column kinds are determined from the schema."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions import aggregates
from dialworth.functions.columns import col
from dialworth.operators import distributions, frequencies
from dialworth.operators.gaps import rank_missing_counts
from dialworth.operators.quantiles import tabulate_quantiles
from dialworth.operators.ranking import head_and_tail_rows
from dialworth.operators.shape import (
    explode_records,
    columns_of_kind,
    non_finite_to_null,
    require_columns,
)
from dialworth.session import run_concurrently
from dialworth.sources.scratch import materialize

PROFILE_PERCENTS = (0, 5, 25, 50, 75, 95, 99, 100)

# Limit the column pairs per scan so their aggregation buffers fit in whole-stage codegen.
_PAIRS_PER_SCAN = 5

# Bytes per value for fixed-width types. Other types are sized by their string representation.
_TYPE_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def summary_aggregates(value: Column) -> dict[str, Column]:
    """Build aggregate expressions for the mean, sample standard deviation, min and max."""
    value = value.cast("double")
    return {
        "mean_value": aggregates.mean(value),
        "std_value": aggregates.sample_stddev(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def _size_aggregates(df: DataFrame) -> dict[str, dict[str, object]]:
    """Return each column's position, data type and an aggregate for its size in bytes."""

    def estimate_bytes(name: str, data_type: str) -> Column:
        if data_type in _TYPE_WIDTHS:
            return F.count(col(name)) * _TYPE_WIDTHS[data_type]
        return F.coalesce(F.sum(F.octet_length(col(name).cast("string"))), F.lit(0))

    return {
        name: {
            "column_pos": pos,
            "data_type": data_type,
            "n_bytes": estimate_bytes(name, data_type),
        }
        for pos, (name, data_type) in enumerate(df.dtypes, start=1)
    }


def _with_total_row(sizes_df: DataFrame) -> DataFrame:
    total_df = sizes_df.agg(
        F.lit("(total)").alias("column_name"), F.sum("n_bytes").alias("n_bytes")
    )
    return (
        sizes_df.select("column_name", "column_pos", "data_type", "n_bytes")
        .unionByName(total_df, allowMissingColumns=True)
        .withColumn("size_mib", col("n_bytes") / 2**20)
    )


def column_sizes(df: DataFrame) -> DataFrame:
    """Report each column's position, data type and logical size, plus a ``(total)`` row.

    Nulls count as zero bytes.
    """
    return _with_total_row(
        materialize(df.select(explode_records(_size_aggregates(df))))
    )


def _aggregate_by_type(sizes_df: DataFrame) -> DataFrame:
    return sizes_df.groupBy("data_type").agg(
        F.count("*").alias("n_columns"), F.sum("n_bytes").alias("n_bytes")
    )


def data_type_summary(df: DataFrame) -> DataFrame:
    """Report the column count and total size in bytes for each data type."""
    return _aggregate_by_type(df.select(explode_records(_size_aggregates(df))))


def skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's sample skewness as ``column_name, n_values, skew_value``."""
    require_columns(df, columns)
    values = {name: non_finite_to_null(df, name) for name in columns}
    report = {
        name: {
            "n_values": F.count(value),
            "skew_value": aggregates.sample_skewness(value),
        }
        for name, value in values.items()
    }
    return df.select(explode_records(report))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows.

    Each scan reads only the columns of a few pairs, and shuffles one row of sums per partition.
    """
    require_columns(df, columns)
    values_df = df.select(
        [non_finite_to_null(df, name).cast("double").alias(name) for name in columns]
    )

    def aggregate_pair(pair: tuple[int, int]) -> Column:
        x, y = (col(columns[index]) for index in pair)
        indices = (
            F.lit(index).alias(name) for index, name in zip(pair, "ij", strict=True)
        )
        coefficient = aggregates.correlation(x, y).alias("r")
        return F.struct(*indices, F.regr_count(x, y).alias("n_pairs"), coefficient)

    batches = batched(
        combinations_with_replacement(range(len(columns)), 2), _PAIRS_PER_SCAN
    )
    upper_triangle_df = reduce(
        DataFrame.union,
        (
            values_df.select(F.inline(F.array(*map(aggregate_pair, pairs))))
            for pairs in batches
        ),
    )
    names = F.lit(list(columns))
    symmetric_pairs = F.explode(
        F.array_distinct(F.array(F.array("i", "j"), F.array("j", "i")))
    )
    return upper_triangle_df.withColumn("pair", symmetric_pairs).select(
        F.get(names, col("pair")[0]).alias("column_a"),
        F.get(names, col("pair")[1]).alias("column_b"),
        "n_pairs",
        F.expr("if(i = j, rint(r), r) AS correlation"),
    )


def means_by_target(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Group by ``target`` and compute ``n_rows`` and each column's mean as ``mean_<column>``."""
    require_columns(df, [target, *columns])
    return (
        df.filter(non_finite_to_null(df, target).isNotNull())
        .groupBy(col(target))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.avg(non_finite_to_null(df, name)).alias(f"mean_{name}")
                for name in columns
            ),
        )
    )


def _aggregate_column_stats(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in a single wide aggregation."""
    numeric_columns = columns_of_kind(df, "numeric")
    null_stats = dict.fromkeys(summary_aggregates(F.lit(0)), F.lit(None).cast("double"))
    stats_by_column = _size_aggregates(df)
    for name, stats in stats_by_column.items():
        value = non_finite_to_null(df, name)
        stats |= {
            "column_kind": "numeric" if name in numeric_columns else "text",
            "n_rows": F.count("*"),
            "n_present": F.count(value),
            **(summary_aggregates(value) if name in numeric_columns else null_stats),
        }
    return df.select(explode_records(stats_by_column)).withColumn(
        "n_miss", col("n_rows") - col("n_present")
    )


def _build_summary(
    stats_df: DataFrame, counts_df: DataFrame, quantiles_df: DataFrame
) -> DataFrame:
    cardinality_df = counts_df.groupBy("column_name").agg(
        F.count("*").alias("n_unique")
    )
    modes_df = (
        counts_df.filter("number IS NULL")
        .groupBy("column_name")
        .agg(F.min(F.struct(-col("n_rows"), "text", "n_rows")).alias("top"))
    )
    quartiles_df = (
        quantiles_df.groupBy("column_name")
        .pivot("pct", [25, 50, 75])
        .max("quantile_value")
    )
    for metric_df in (cardinality_df, modes_df, quartiles_df):
        stats_df = stats_df.join(F.broadcast(metric_df), "column_name", "left")
    return stats_df.selectExpr(
        "column_name",
        "column_kind",
        "n_rows",
        "n_present",
        "try_divide(n_miss, n_rows) AS missing_ratio",
        "coalesce(n_unique, 0) AS n_unique",
        "top.text AS top_value",
        "top.n_rows AS top_count",
        "mean_value",
        "std_value",
        "min_value",
        "`25` AS q1",
        "`50` AS median_value",
        "`75` AS q3",
        "max_value",
    )


def build_column_reports(
    df: DataFrame, key: str | None = None, unique_threshold: int = 20
) -> dict[str, DataFrame]:
    """Build the univariate reports from two shared scans.

    ``summary`` has counts for all columns, the mode for text columns and descriptive statistics
    for numeric columns. The values of ``key`` are not profiled because they are unique.
    """
    values_df = df.drop(key) if key else df
    stats_df, counts_df = run_concurrently(
        df.sparkSession,
        [
            lambda: materialize(_aggregate_column_stats(df)),
            lambda: materialize(frequencies.value_counts_by_column(values_df)),
        ],
    )
    quantiles_df = tabulate_quantiles(
        counts_df.withColumnRenamed("number", "value"),
        columns_of_kind(values_df, "numeric"),
        PROFILE_PERCENTS,
        weight="n_rows",
    )
    quantiles_df = materialize(quantiles_df)
    return {
        "shape": stats_df.agg(
            F.max("n_rows").alias("n_rows"),
            F.count("*").alias("n_columns"),
            F.lit(df.columns).alias("column_names"),
        ),
        "sizes": _with_total_row(stats_df),
        "types": _aggregate_by_type(stats_df),
        "missing": rank_missing_counts(stats_df, len(df.columns)),
        "cardinality": frequencies.cardinality(values_df, unique_threshold, counts_df),
        "quantiles": quantiles_df,
        "summary": _build_summary(
            stats_df.filter(~col("column_name").eqNullSafe(key)),
            counts_df,
            quantiles_df,
        ),
    }


def _build_target_reports(
    df: DataFrame, target: str, numeric_columns: Sequence[str]
) -> dict[str, DataFrame]:
    means_df = materialize(
        means_by_target(
            df, target, [name for name in numeric_columns if name != target]
        )
    )
    shares_df = frequencies.rank_shares(means_df.select(col(target), "n_rows"), target)
    return {"target_means": means_df, "target_shares": shares_df}


def _build_plot_reports(
    df: DataFrame, target: str | None, numeric_columns: list[str]
) -> dict[str, DataFrame]:
    reports = {"histograms": distributions.histogram(df, numeric_columns)}
    if target in numeric_columns:
        reports["target_histogram"] = distributions.auto_histogram(df, [target])
        reports["target_density"] = distributions.kernel_density(df, [target])
    return reports


def profile(
    df: DataFrame,
    key: str,
    target: str | None = None,
    sample_size: int = 5,
    unique_threshold: int = 20,
    with_distributions: bool = False,
) -> dict[str, DataFrame]:
    """Build all profiling reports, keyed by name. ``key`` is a unique column used to order rows.

    Target reports are included only if the ``target`` column exists, and plot data only if
    ``with_distributions`` is set.
    """
    require_columns(df, [key])
    numeric_columns = columns_of_kind(df.drop(key), "numeric")
    builders: list[Callable[[], dict[str, DataFrame]]] = [
        lambda: build_column_reports(df, key, unique_threshold),
        lambda: {"ends": head_and_tail_rows(df, key, sample_size)},
    ]
    if numeric_columns:
        builders.append(
            lambda: {"correlations": correlation_matrix(df, numeric_columns)}
        )
    if target in df.columns:
        builders.append(lambda: _build_target_reports(df, target, numeric_columns))
    if with_distributions:
        builders.append(lambda: _build_plot_reports(df, target, numeric_columns))
    sections = run_concurrently(df.sparkSession, builders)
    return {name: report for section in sections for name, report in section.items()}
