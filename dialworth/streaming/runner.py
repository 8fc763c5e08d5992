"""Helpers for starting streaming queries. Each query resumes from its checkpoint directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dialworth.sources.published import SnapshotPublisher

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, so state can exceed the heap.

    Changelog checkpointing uploads only each batch's changes. Existing session settings take
    precedence.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_table(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None,
    *partition_by: str
) -> StreamingQuery:
    """Append each row to a Parquet table exactly once. Readers must use the root ``path``."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(writer, checkpoint, every)


def publish_snapshots(
    stream_df: DataFrame, location: str, name: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Publish a streaming aggregation's complete result as table ``name`` on each micro-batch."""
    writer = stream_df.writeStream.outputMode("complete")
    return _start(
        writer.foreachBatch(SnapshotPublisher(location, name)), checkpoint, every
    )


def _start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "1 minute"), or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
