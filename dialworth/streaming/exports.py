"""Streaming cleanup of CSV exports. Stateless, since each line or file is independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from dialworth.functions.columns import col
from dialworth.plans.ingest import parse_export_files, parse_exports, screen
from dialworth.schemas import EXPORT_SCHEMA, TABLE_SCHEMAS
from dialworth.sources.csv_files import watch_files
from dialworth.streaming.runner import append_to_table

_LINE_SCHEMA = TABLE_SCHEMAS["listing_lines"]
_RECORD_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("record_no", "long")
    .add("record_text", "string")
    .add("missing_columns", ArrayType(StringType()))
)


def start_cleaning(
    lines: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid and quarantined lines to a table."""
    return _start(parse_exports(lines), "line_text", path, checkpoint, every)


def read_valid_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid listings committed so far by :func:`start_cleaning`."""
    valid_df = _read(spark, path, _LINE_SCHEMA, "kept")
    return valid_df.select("line_id", "file_name", *EXPORT_SCHEMA.names)


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines quarantined so far by :func:`start_cleaning`, with rejection reasons."""
    return _read(spark, path, _LINE_SCHEMA, "set_aside").select(
        *_LINE_SCHEMA.names, "reason"
    )


def start_loading(
    spark: SparkSession,
    csv_dir: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Watch ``csv_dir`` for CSV files and append their valid and quarantined records to a table."""
    parsed_df = parse_export_files(watch_files(spark, csv_dir)).drop("fields")
    return _start(parsed_df, "record_text", path, checkpoint, every)


def read_loaded_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid listings committed so far by :func:`start_loading`."""
    valid_df = _read(spark, path, _RECORD_SCHEMA, "kept")
    return valid_df.select("file_name", "record_no", *EXPORT_SCHEMA.names)


def read_quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records and files quarantined by :func:`start_loading`, with rejection reasons."""
    return _read(spark, path, _RECORD_SCHEMA, "set_aside").select(
        *_RECORD_SCHEMA.names, "reason"
    )


def _start(
    parsed_df: DataFrame, text_col: str, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Write valid and quarantined rows to partitions of one sink so they commit atomically."""
    is_quarantined = col("reason").isNotNull()
    validated_df = screen(parsed_df).withColumns(
        {
            text_col: F.when(is_quarantined, col(text_col)),
            "outcome": F.when(is_quarantined, "set_aside").otherwise("kept"),
        }
    )
    return append_to_table(validated_df, path, checkpoint, every, "outcome")


def _read(
    spark: SparkSession, path: str, source_schema: StructType, outcome: str
) -> DataFrame:
    schema = (
        StructType([*source_schema, *EXPORT_SCHEMA])
        .add("reason", "string")
        .add("outcome", "string")
    )
    return spark.read.schema(schema).parquet(path).filter(col("outcome") == outcome)
