"""Write pages to WARC files with payload deduplication."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.llm.batches import slice_text_batches
from dialworth.llm.corpus import select_documents, text_or_empty
from dialworth.llm.warc.records import (
    RESPONSE,
    REVISIT,
    base32,
    format_head,
    format_record,
)
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.session import register_module_by_value
from dialworth.sources import filesystem
from dialworth.sources.scratch import materialize
from dialworth.sources.task_files import locate

register_module_by_value(__name__)

# WARC extension fields holding the source row ids of a record and of the record it revisits.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 4


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to an empty directory and return ``path, n_records`` per archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and its duplicates as revisits. Each task writes to a hidden temporary
    file and then renames it, so retries leave no duplicate records or partial archives.

    Null HTML is written as an empty payload, and a null URL omits the target URI field. Payloads
    are never truncated. Null and duplicate ids are handled as described in ``corpus``, other
    columns are ignored, and an empty DataFrame produces no archives.
    """
    spark = pages.sparkSession
    if filesystem.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, output_path = filesystem.resolve_path(spark, folder)
    file_system.mkdirs(output_path)

    docs = select_documents(
        pages, key, url=col(url).cast("string"), text=text_or_empty(html)
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    docs = docs.withColumn("identity", F.unhex(F.sha2("text", 256)))
    canonical_ids = (
        docs.filter(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    )
    joined = lookup_join(
        docs, LookupTable.stored(canonical_ids.filter("n > 1").drop("n")), ["identity"]
    )
    payloads = joined.selectExpr(
        "doc_id",
        "url",
        "original",
        "unhex(sha1(text)) AS sha1",
        "CAST(text AS BINARY) AS text",
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, file_system.makeQualified(output_path).toString(), date
    )
    archives = materialize(
        payloads.mapInArrow(write_partition, "path string, n_records bigint")
    )
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return archives


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_text_batches(batches)
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    task, (file_system, root) = TaskContext.get(), locate(folder)
    file_name = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(
                gzip.compress(
                    _build_record(page, folder, date), _COMPRESSION_LEVEL, mtime=0
                )
            )
            n_records += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "n_records": [n_records]})


def _build_record(page: dict, folder: str, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{page_id}').urn}>"

    is_revisit = page["original"] not in (None, page["doc_id"])
    target_uri = page["url"] and _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": make_record_id(page["doc_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["doc_id"],
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["text"]),
    }
    http_header = format_head("HTTP/1.1 200 OK", http_fields)
    if not is_revisit:
        return format_record(fields, http_header + page["text"])
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = make_record_id(page["original"])
    fields[REFERS_TO_PAGE_ID] = page["original"]
    return format_record(fields, http_header)
