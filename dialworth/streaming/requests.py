"""Score and count streaming pricing requests with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialworth.plans.requests import count_hourly_outcomes
from dialworth.plans.scoring import ANSWER_FIELDS, answer_requests
from dialworth.plans.training import load_price_model
from dialworth.streaming.runner import (
    append_to_table,
    disk_backed_state,
    publish_snapshots,
)


def start_answering(
    log: DataFrame,
    model_location: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per new request to a table. Requires a saved model to start."""
    responses_df = answer_requests(
        log, load_price_model(log.sparkSession, model_location)
    )
    with disk_backed_state(log.sparkSession):
        return append_to_table(responses_df, path, checkpoint, every)


def read_streamed_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses committed so far by :func:`start_answering`."""
    schema = f"request_id BIGINT, sent_at TIMESTAMP, {ANSWER_FIELDS}"
    return spark.read.schema(schema).parquet(path)


def start_counting_outcomes(
    log: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish running hourly counts to ``outcomes``. Late requests update their event-time hour."""
    with disk_backed_state(log.sparkSession):
        return publish_snapshots(
            count_hourly_outcomes(log), location, "outcomes", checkpoint, every
        )
