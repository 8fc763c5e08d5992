"""Distributed row numbering and top-k, head and tail selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.sources.scratch import materialize

ROWS_PER_SORT = 1_000_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    group_by: Sequence[str] = (),
    start: int = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``. The ordering must have no ties.

    ``row_number`` would sort a whole group in one task. Instead, rows are split into range
    partitions of similar size, so a large group spans many tasks. A row's number is its position
    within the partition plus the group's row count in preceding partitions. If ``n_rows`` is
    given and is at most ``ROWS_PER_SORT``, a plain window function is used.
    """
    if n_rows is not None and n_rows <= ROWS_PER_SORT:
        row_number = F.row_number().over(
            Window.partitionBy(*cols(group_by)).orderBy(*order_by)
        )
        return df.withColumn(name, row_number.cast("bigint") + (start - 1))

    sort_keys = [*cols(group_by), *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_piece", F.struct("_slice", *cols(group_by)))

    partition_stats_df = partitioned_df.groupBy("_piece", *cols(group_by)).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    cumulative_window = Window.partitionBy(*cols(group_by)).orderBy("_first")
    offset = F.sum("_size").over(cumulative_window) - F.col("_size") - F.col("_first")
    offset_lookup = LookupTable.stored(
        partition_stats_df.select("_piece", offset.alias("_shift"))
    )

    position = F.col("_serial") + F.col("_shift") + start
    return lookup_join(partitioned_df, offset_lookup, ["_piece"]).select(
        *cols(df.columns), position.alias(name)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str) -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1 in the leading column ``rank``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest keys, numbered in ``row_pos``."""
    return top_k(df, [col(key)], n, "row_pos")


def tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the largest keys, numbered in ``row_pos`` by ascending key."""
    return head_rows(df.orderBy(col(key).desc()).limit(n), key, n)


def head_and_tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the union of the head and tail rows, labelled by ``table_end``."""
    head_df = head_rows(df, key, n).select(F.lit("head").alias("table_end"), "*")
    tail_df = tail_rows(df, key, n).select(F.lit("tail").alias("table_end"), "*")
    return head_df.unionByName(tail_df)
