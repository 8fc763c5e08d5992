"""Check that streaming jobs restarted between micro-batches match the equivalent batch results."""

import random

import pyarrow.parquet as pq
import pytest
from dialworth.queries.exports import PLAUSIBLE_LINES_SQL
from dialworth.queries.profiling import NUMERIC_PROFILE_SQL
from dialworth.queries.validation import HOURLY_OUTCOMES_SQL
from dialworth.schemas import NUMERIC_COLUMNS
from dialworth.sources.published import read_published
from dialworth.sources.tables import read_table, stream_table
from dialworth.streaming import requests
from dialworth.streaming.exports import (
    read_valid_listings,
    read_quarantined_lines,
    start_cleaning,
)
from dialworth.streaming.profile import start_profiling
from tests.comparison import assert_matches_sql, rows, values


@pytest.fixture
def deliver(spark, odd_folder, tmp_path):
    """Stream a randomly ordered table through a job in three batches and return the output path."""

    def run(table_name, start_query):
        source = pq.read_table(f"{odd_folder}/{table_name}.parquet")
        row_order = random.Random(0).sample(range(len(source)), len(source))
        landing_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        checkpoint_dir = tmp_path / "progress"
        landing_dir.mkdir(parents=True)
        for batch_id in range(3):
            pq.write_table(
                source.take(row_order[batch_id::3]), landing_dir / f"{batch_id}.parquet"
            )
            stream_df = stream_table(spark, str(landing_dir.parent), table_name)
            start_query(
                stream_df, str(tmp_path / "output"), str(checkpoint_dir)
            ).awaitTermination()
            if batch_id == 1:
                # Simulate a crash after the batch is written but before it is committed.
                for commit_file in ("1", ".1.crc"):
                    (checkpoint_dir / "commits" / commit_file).unlink()
        return str(tmp_path / "output")

    return run


def test_exports_are_cleaned_exactly_once(spark, odd_folder, deliver):
    output_dir = deliver("listing_lines", start_cleaning)
    valid_df = read_valid_listings(spark, output_dir)
    quarantined_df = read_quarantined_lines(spark, output_dir)
    assert_matches_sql(valid_df, PLAUSIBLE_LINES_SQL, odd_folder)
    source_df = read_table(spark, odd_folder, "listing_lines").filter(
        "line_no > 1 AND line_text > ''"
    )
    assert rows(quarantined_df.drop("reason")) == rows(
        source_df.join(valid_df, "line_id", "left_anti")
    )
    assert {"bad_quoting", "bad_number", "male_weight"} <= set(
        values(quarantined_df, "reason")
    )


def test_late_and_duplicate_requests_are_counted_once(
    spark, odd_folder, deliver, tmp_path
):
    output_dir = deliver("price_requests", requests.start_counting_outcomes)
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert_matches_sql(
        read_published(spark, output_dir, "outcomes"), HOURLY_OUTCOMES_SQL, odd_folder
    )


def test_streaming_profile_counts_each_listing_once(spark, odd_folder, deliver):
    output_dir = deliver(
        "listings", lambda df, *paths: start_profiling(df, NUMERIC_COLUMNS, *paths)
    )
    assert_matches_sql(
        read_published(spark, output_dir, "profile"), NUMERIC_PROFILE_SQL, odd_folder
    )


def test_scoring_stream_does_not_start_without_model(spark, odd_folder, tmp_path):
    requests_df = stream_table(spark, odd_folder, "price_requests")
    paths = [str(tmp_path / name) for name in ("model", "output", "progress")]
    with pytest.raises(FileNotFoundError):
        requests.start_answering(requests_df, *paths)
    assert not spark.streams.active and not list(tmp_path.iterdir())
