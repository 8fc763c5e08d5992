"""Value frequencies and column cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.functions.sketches import merge_group_key
from dialworth.operators.ranking import with_row_number
from dialworth.operators.shape import (
    explode_records,
    columns_of_kind,
    create_column_names_df,
    non_finite_to_null,
    require_columns,
    unpivot_numeric,
    unpivot_text,
)
from dialworth.sources.scratch import materialize, materialize_with_metric

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8 percent.
_SKETCH_LOG_SIZE = 14


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its ``n_rows``, excluding missing values."""
    require_columns(df, [column])
    non_missing = df.filter(non_finite_to_null(df, column).isNotNull())
    return non_missing.groupBy(col(column)).agg(F.count("*").alias("n_rows"))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return :func:`value_counts` with each value's ``share`` and 1-based ``frequency_rank``."""
    return rank_shares(value_counts(df, column), column)


def rank_shares(counts: DataFrame, column: str) -> DataFrame:
    """Compute :func:`value_distribution` from a DataFrame of values and their ``n_rows``."""
    counts, n_distinct = materialize_with_metric(counts, F.count("*"))
    shares = counts.withColumn(
        "share", col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )
    order = [F.desc("n_rows"), col(column)]
    return with_row_number(shares, order, "frequency_rank", start=1, n_rows=n_distinct)


def text_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, value, n_rows, share, frequency_rank`` for text columns in one scan."""
    unpivoted = unpivot_text(df, columns).filter("value IS NOT NULL")
    counts, n_distinct = materialize_with_metric(
        unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n_rows")),
        F.count("*"),
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    shares = counts.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name", "value", "n_rows", "n_rows / total AS share"
    )
    order = [F.desc("n_rows"), col("value")]
    return with_row_number(
        shares, order, "frequency_rank", ["column_name"], 1, n_distinct
    )


def value_counts_by_column(df: DataFrame) -> DataFrame:
    """Return ``column_name, number, text, n_rows`` per distinct value of each column in one scan.

    ``number`` is populated for numeric columns. ``text`` is populated for non-numeric columns, and
    for bigint and decimal columns, whose values can lose precision when cast to double.
    """
    numeric_cols = columns_of_kind(df, "numeric")
    high_precision_cols = [
        name for name, dtype in df.dtypes if dtype.startswith(("bigint", "decimal"))
    ]
    double_cols = [name for name in numeric_cols if name not in high_precision_cols]

    def count_values(unpivoted: DataFrame) -> DataFrame:
        non_missing = unpivoted.filter("value IS NOT NULL")
        return non_missing.groupBy("column_name", "value").agg(
            F.count("*").alias("n_rows")
        )

    numeric_counts = count_values(unpivot_numeric(df, double_cols)).withColumnRenamed(
        "value", "number"
    )
    text_counts = count_values(
        unpivot_text(df, [name for name in df.columns if name not in double_cols])
    )
    text_counts = text_counts.withColumnRenamed("value", "text").withColumn(
        "number",
        F.when(
            col("column_name").isin(high_precision_cols), col("text").try_cast("double")
        ),
    )
    return text_counts.unionByName(numeric_counts, allowMissingColumns=True)


def cardinality(
    df: DataFrame, unique_threshold: int = 20, counts: DataFrame | None = None
) -> DataFrame:
    """Return each column's exact distinct count, plus the sorted values of low-cardinality columns.

    Pass ``counts`` to reuse a precomputed :func:`value_counts_by_column` result.
    """
    distinct_values = (
        materialize(value_counts_by_column(df)) if counts is None else counts
    )
    distinct_counts = distinct_values.groupBy("column_name").agg(
        F.count("*").alias("n_unique")
    )
    low_cardinality = distinct_counts.filter(col("n_unique") <= unique_threshold)
    value_lists = (
        distinct_values.join(F.broadcast(low_cardinality), "column_name", "left_semi")
        .groupBy("column_name")
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("text", "number")
            )
        )
    )
    n_unique = F.coalesce("n_unique", F.lit(0))
    is_low_cardinality = n_unique <= unique_threshold
    is_numeric = col("column_name").isin(columns_of_kind(df, "numeric"))
    return (
        create_column_names_df(df.sparkSession, df.columns)
        .join(F.broadcast(distinct_counts), "column_name", "left")
        .join(F.broadcast(value_lists), "column_name", "left")
        .select(
            "column_name",
            n_unique.alias("n_unique"),
            is_low_cardinality.alias("is_low"),
            F.when(
                is_low_cardinality & ~is_numeric, F.coalesce("text", F.array())
            ).alias("text_values"),
            F.when(
                is_low_cardinality & is_numeric, F.coalesce("number", F.array())
            ).alias("number_values"),
        )
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact ``n_present`` and its HyperLogLog estimate ``approx_unique``."""
    partial_aggs, estimates = [], {}
    for index, name in enumerate(df.columns):
        value = non_finite_to_null(df, name)
        # Hash the value first, because the sketch does not support doubles and skips empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_LOG_SIZE
        )
        partial_aggs += F.count(value).alias(f"n_{index}"), sketch.alias(
            f"sketch_{index}"
        )
        n_present = F.coalesce(F.sum(f"n_{index}"), F.lit(0))
        n_unique = F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}", True))
        estimates[name] = {
            "n_present": n_present,
            "approx_unique": F.least(n_unique, n_present),
        }
    return (
        df.groupBy(merge_group_key())
        .agg(*partial_aggs)
        .select(explode_records(estimates))
    )
