"""Drop missing values, or impute them with statistics computed from the same DataFrame.

Non-missing values never change, and a value stays missing if no fill value can be computed. To fit
fill values on one DataFrame and apply them to another, use :mod:`dialworth.features.imputers`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.aggregates import mean
from dialworth.functions.columns import all_of, col, cols, count_true
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.quantiles import column_quantiles, group_median
from dialworth.operators.shape import (
    columns_of_kind,
    normalize_missing_values,
    non_finite_to_null,
    require_columns,
)
from dialworth.session import run_concurrently

STATISTICS = ("mean", "median", "mode")

# One of STATISTICS, or an aggregate function such as ``F.max``.
FillMethod = str | Callable[[Column], Column]


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing a value in any of ``columns``; normalize other missing values to null."""
    require_columns(df, columns)
    has_values = (
        col(name).isNotNull() & non_finite_to_null(df, name).isNotNull()
        for name in columns
    )
    return normalize_missing_values(df.filter(all_of(has_values)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with the constant given for each column."""
    require_columns(df, values)
    return df.withColumns(
        {
            name: F.coalesce(non_finite_to_null(df, name), F.lit(value))
            for name, value in values.items()
        }
    )


def group_statistic(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    method: FillMethod,
    exact: bool = True,
) -> DataFrame:
    """Return the keys and ``statistic`` of each group, excluding rows with null keys.

    Ties for the mode resolve to the smallest value. ``exact=False`` uses approximate medians.
    """
    _validate_method(df, [column], method)
    require_columns(df, keys)
    values = df.select(*cols(keys), non_finite_to_null(df, column).alias("_value"))
    values = values.filter(all_of(field.isNotNull() for field in cols(values.columns)))
    if method == "median":
        medians = group_median(values, keys, "_value", exact)
        return medians.select(*cols(keys), col("median").alias("statistic"))
    if method == "mode":
        counts = values.groupBy(*cols(keys), "_value").agg(F.count("*").alias("_n"))
        mode = F.min(F.struct(-col("_n"), "_value"))["_value"]
        return counts.groupBy(*cols(keys)).agg(mode.alias("statistic"))
    aggregate = mean if method == "mean" else method
    return values.groupBy(*cols(keys)).agg(aggregate(col("_value")).alias("statistic"))


def column_statistics(
    df: DataFrame, columns: Sequence[str], method: FillMethod, exact: bool = True
) -> dict[str, object]:
    """Compute one global statistic per column, or ``None`` if all its values are missing."""
    _validate_method(df, columns, method)
    if method == "median":
        medians = column_quantiles(df, columns, [0.5], exact)
        return {name: medians.get(name, [None])[0] for name in columns}
    if method == "mode":
        mode_jobs = [group_statistic(df, [], name, method).first for name in columns]
        return dict(
            zip(
                columns,
                (row.statistic for row in run_concurrently(df.sparkSession, mode_jobs)),
            )
        )
    aggregate = mean if method == "mean" else method
    return dict(
        zip(
            columns,
            df.agg(
                *(aggregate(non_finite_to_null(df, name)) for name in columns)
            ).first(),
        )
    )


def fill_missing(
    df: DataFrame,
    columns: Sequence[str],
    method: FillMethod = "mean",
    exact: bool = True,
) -> DataFrame:
    """Impute missing values with each column's mean, median, mode or custom aggregate."""
    return fill_constant(df, column_statistics(df, columns, method, exact))


def fill_by_category(
    df: DataFrame,
    category: str,
    column: str,
    method: FillMethod = "mean",
    only: object = None,
    into: str | None = None,
    exact: bool = True,
) -> DataFrame:
    """Impute missing values with a per-category statistic, in all categories or ``only`` in one.

    The result overwrites ``column``, or is written to ``into`` if given. The statistics are
    aggregated and joined back, because a window would shuffle each category to a single task.
    """
    require_columns(df, [category])
    source = df if only is None else df.filter(col(category) == only)
    statistics = group_statistic(source, [category], column, method, exact)
    fill_lookup = LookupTable.stored(statistics.toDF(category, "_fill"))
    return (
        lookup_join(df, fill_lookup, [category])
        .withColumn(into or column, F.coalesce(non_finite_to_null(df, column), "_fill"))
        .drop("_fill")
    )


@dataclass(frozen=True)
class ImputationStep:
    """One step of :func:`apply_imputation_steps`. ``method`` may also be "drop" to remove rows."""

    column: str
    method: FillMethod = "mean"
    category: str | None = None
    only: object = None

    def check(self, df: DataFrame) -> None:
        require_columns(df, [self.column, *([self.category] if self.category else [])])
        if self.only is not None and not self.category:
            raise ValueError("A repair for only one category needs the category column")
        if self.category or self.method != "drop":
            _validate_method(df, [self.column], self.method)

    def apply(self, df: DataFrame) -> DataFrame:
        if self.category:
            return fill_by_category(
                df, self.category, self.column, self.method, self.only
            )
        if self.method == "drop":
            return drop_missing(df, [self.column])
        return fill_missing(df, [self.column], self.method)


def apply_imputation_steps(df: DataFrame, steps: Sequence[ImputationStep]) -> DataFrame:
    """Validate all steps, then apply them in order, each to the output of the previous one."""
    for step in steps:
        step.check(df)
    for step in steps:
        df = step.apply(df)
    return df


def with_fill_count(
    df: DataFrame, columns: Sequence[str], fill_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``fill_fn`` and add ``n_filled``, the number of ``columns`` imputed in each row."""
    with_missing_count = df.withColumn(
        "n_filled",
        count_true(non_finite_to_null(df, name).isNull() for name in columns),
    )
    n_still_missing = count_true(value.isNull() for value in cols(columns))
    return fill_fn(with_missing_count).withColumn(
        "n_filled", col("n_filled") - n_still_missing
    )


def _validate_method(df: DataFrame, columns: Sequence[str], method: FillMethod) -> None:
    require_columns(df, columns)
    if not callable(method) and method not in STATISTICS:
        raise ValueError(
            f"Unknown fill method {method!r}; choose from {', '.join(STATISTICS)}"
        )
    non_numeric_cols = sorted(set(columns) - set(columns_of_kind(df, "numeric")))
    if method in ("mean", "median") and non_numeric_cols:
        raise TypeError(
            f"Only numbers have a {method}, not {', '.join(non_numeric_cols)}"
        )
