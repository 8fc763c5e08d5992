"""Lookup joins that handle skew in the input and lookup tables of any size."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols
from dialworth.sources.scratch import materialize_with_metric

BROADCAST_BYTES = 64 * 2**20
_MAX_HOT_KEYS = 1000
_SALTS_PER_TASK = 4
_STREAM_SALTS = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size in bytes."""
    return F.octet_length(F.to_json(F.struct(cols(df.columns)))) + 16 * len(df.columns)


@dataclass(frozen=True)
class LookupTable:
    """A lookup DataFrame with a measured upper bound on its size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def measured(cls, rows: DataFrame) -> "LookupTable":
        """Measure ``rows`` without materializing them. Use when they are cheap to recompute."""
        return cls(rows, rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0)

    @classmethod
    def stored(cls, rows: DataFrame) -> "LookupTable":
        """Materialize ``rows`` and measure their size, computing them only once."""
        return cls(*materialize_with_metric(rows, F.sum(estimate_row_bytes(rows))))

    def part(self, condition: Column, *columns: Column | str) -> "LookupTable":
        """Filter and project the table, reusing the original size as an upper bound."""
        return LookupTable(self.rows.filter(condition).select(*columns), self.n_bytes)


def lookup_join(
    df: DataFrame,
    table: LookupTable,
    keys: Sequence[str],
    how: str = "left",
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table on ``keys``. Null join keys never match.

    ``how`` is "left", "inner", "left_semi" or "left_anti". ``defaults`` fills nulls in the added
    columns. A table of at most ``BROADCAST_BYTES`` is broadcast to avoid shuffling ``df``.
    Larger tables use a shuffle join, with the hot keys of ``df`` salted.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    if table.n_bytes <= BROADCAST_BYTES:
        joined_df = df.join(F.broadcast(table.rows), list(keys), how)
    else:
        joined_df = _salted_join(df, table.rows, keys, how)
    added_columns = [name for name in joined_df.columns if name not in df.columns]
    fill_exprs = {
        name: F.coalesce(col(name), F.lit(value)).alias(name)
        for name, value in (defaults or {}).items()
    }
    return joined_df.select(
        *cols(df.columns), *(fill_exprs.get(name, col(name)) for name in added_columns)
    )


def salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key, proportional to its frequency.

    Each bucket holds at most a quarter of an average task's rows, regardless of the task count.
    Smaller keys are not salted, so the other side of a join gains at most four key replicas per
    task in total.
    """
    key_hash = F.xxhash64(*cols(keys))
    counts_df = df.select(key_hash.alias("digest")).rollup("digest").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "digest").take(_MAX_HOT_KEYS + 1)
    )
    n_rows = top_counts.pop(None, 0)
    n_buckets = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = math.ceil(n_rows / n_buckets)
    hot_key_salts = {
        key: math.ceil(n / bucket_size)
        for key, n in top_counts.items()
        if n > bucket_size
    }
    if not hot_key_salts:
        return F.lit(1)
    salt_map = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in hot_key_salts.items())})"
    )
    return F.when(key_hash.isin(list(hot_key_salts)), salt_map[key_hash]).otherwise(1)


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a salted shuffle join that spreads skewed keys, including null, across tasks."""
    # Key frequencies are unknown for a stream, so use a fixed salt count for every key.
    n_salts = F.lit(_STREAM_SALTS) if df.isStreaming else salt_count(df, keys)
    # Equal join keys only have the same hash if their types match on both sides.
    replicated_df = table.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = replicated_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
