"""Read gzipped WARC files in parallel byte-range splits, without an index."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dialworth.llm.batches import SLICE_BYTES
from dialworth.llm.warc.members import Archive, Member
from dialworth.llm.warc.records import (
    REVISIT,
    payload_digest,
    split_head,
    parse_header_int,
)
from dialworth.session import register_module_by_value
from dialworth.sources.scratch import materialize_with_metric
from dialworth.sources.task_files import open_file

register_module_by_value(__name__)

DAMAGED = "damaged"
SPLIT_BYTES = 32 * 2**20

_HEAD_BYTES = 1024
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into a DataFrame with one row per record.

    Files are divided into splits of ``split_bytes``. Each task scans its split for gzip magic
    bytes, validates each candidate by decoding it, and reads every record that starts in the
    split, even if it extends past the end. The output does not depend on ``split_bytes``.

    ``path, offset, length`` locate the compressed record, and ``headers`` holds its WARC fields
    keyed by lowercase name. ``payload`` is the content block without HTTP headers,
    ``payload_bytes`` is its size and ``payload_digest`` is its base32 SHA-1. Revisit records have
    a null payload and report their declared size and digest. A corrupt byte range produces a row
    of type ``DAMAGED``, and reading resumes after it. Empty files and directories produce no rows.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    split_starts = F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)"))
    splits, n_bytes = materialize_with_metric(
        files.where("length > 0").select("path", "length", split_starts.alias("start")),
        F.sum(F.least(F.col("length") - F.col("start"), F.lit(split_bytes))),
    )
    n_partitions = max(
        n_bytes // max(split_bytes, SPLIT_BYTES), spark.sparkContext.defaultParallelism
    )
    return (
        splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
        .repartitionByRange(n_partitions, "path", "start")
        .mapInArrow(_read_splits, from_arrow_schema(_RECORD_SCHEMA))
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            yield from _read_split(**split)


def _read_split(
    path: str, length: int, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    with open_file(path) as file:
        for member in Archive(file, length).members(start, end):
            location = {
                "path": path,
                "offset": member.start,
                "length": member.end - member.start,
            }
            rows.append(location | _member_to_row(member))
            n_bytes += len(member.block) + _HEAD_BYTES
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _member_to_row(member: Member) -> dict:
    fields = member.fields
    if fields is None:
        return {"record_type": DAMAGED}
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = split_head(member.block) if is_http else ({}, member.block)
    if fields["warc-type"] == REVISIT:
        payload = None
        n_bytes = parse_header_int(http_fields.get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        n_bytes = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "headers": fields,
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }
