"""Incrementally profile the numeric columns of a streaming table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialworth.operators.profile import summary_aggregates
from dialworth.operators.shape import explode_records, non_finite_to_null
from dialworth.streaming.runner import publish_snapshots


def running_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, spread and range per column. State is one row of mergeable moments."""
    aggregates = {}
    for name in columns:
        value = non_finite_to_null(df, name)
        aggregates[name] = {
            "n_present": F.count(value),
            "n_miss": F.count_if(value.isNull()),
            **summary_aggregates(value),
        }
    return df.select(explode_records(aggregates))


def start_profiling(
    df: DataFrame,
    columns: Sequence[str],
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the published ``profile`` table without rereading rows."""
    return publish_snapshots(
        running_profile(df, columns), location, "profile", checkpoint, every
    )
