"""Missing value reports. Null, NaN and infinite values count as missing; empty strings do not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.operators.ranking import top_k
from dialworth.operators.shape import (
    explode_records,
    non_finite_to_null,
    require_columns,
)

_MAX_LONG = 2**63 - 1


def _missing_counts(df: DataFrame, columns: list[str]) -> Column:
    n_rows = F.count("*")
    return explode_records(
        {
            name: {
                "n_rows": n_rows,
                "n_miss": n_rows - F.count(non_finite_to_null(df, name)),
            }
            for name in columns
        }
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Return the missing count, ratio and percentage of each incomplete column, ranked by count."""
    return rank_missing_counts(
        df.select(_missing_counts(df, df.columns)), len(df.columns)
    )


def rank_missing_counts(counts: DataFrame, n_columns: int) -> DataFrame:
    """Compute :func:`missing_summary` from a DataFrame of ``column_name, n_rows, n_miss``."""
    order = [F.desc("n_miss"), F.asc("column_name")]
    # Use decimal division so that ties, such as 0.125 percent, stay exact until they are rounded.
    percent = F.expr("CAST(n_miss AS DECIMAL(19, 0)) * 100 / n_rows")
    return top_k(counts.filter("n_miss > 0"), order, n_columns, "gap_rank").select(
        "column_name",
        "n_miss",
        F.expr("n_miss / n_rows").alias("missing_ratio"),
        F.bround(percent, 2).cast("double").alias("missing_percent"),
        "gap_rank",
    )


def missing_map(df: DataFrame, key: str, n_blocks: int = 100) -> DataFrame:
    """Return each column's missing ratio per equal-width range of an integer key.

    This shows where missing values cluster.
    """
    require_columns(df, [key])
    low, high = df.agg(F.min(col(key)), F.max(col(key))).first()
    low, span = (0, 1) if low is None else (low, high - low + 1)
    exact_type = "bigint" if span * n_blocks <= _MAX_LONG else "decimal(21, 0)"
    offset = col(key).cast(exact_type) - low
    block_index = F.call_function(
        "div", offset * n_blocks, F.lit(str(span)).cast(exact_type)
    )
    return (
        df.groupBy(block_index.cast("int").alias("block_no"))
        .agg(_missing_counts(df, [name for name in df.columns if name != key]))
        .withColumn("missing_ratio", F.expr("n_miss / n_rows"))
    )
