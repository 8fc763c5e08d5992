"""Reconstruct pages from WARC records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.warc.records import RESPONSE, REVISIT
from dialworth.llm.warc.writer import PAGE_ID
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.sources.scratch import ScratchTable


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for each response and revisit record from ``read_warc``.

    A revisit's payload is resolved by its ``WARC-Refers-To`` header, or by payload digest if that
    header is absent. ``html`` is null if the matching response is not in ``records``. Payloads are
    decoded as UTF-8, replacing invalid bytes with U+FFFD. Records not written by ``write_warc`` use
    a hash of their path and offset as the id. Corrupt records and other record types are dropped.

    Payloads are resolved with a lookup join, so each can have any number of revisits.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == REVISIT
    page_id = F.coalesce(
        headers[PAGE_ID.lower()].try_cast("bigint"), F.xxhash64("path", "offset")
    )
    captures = ScratchTable(
        records.filter(F.col("record_type").isin(RESPONSE, REVISIT)).select(
            page_id.alias("page_id"),
            F.col("target_uri").alias("url"),
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
            "record_type",
            F.array(headers["warc-record-id"], "payload_digest").alias("names"),
            F.coalesce(headers["warc-refers-to"], "payload_digest").alias("original"),
        )
    ).rows
    responses = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit).select("page_id", "url", "original")

    referenced_keys = LookupTable.stored(revisits.select("original").distinct())
    keyed_responses = responses.select(F.explode("names").alias("original"), "html")
    revisited = lookup_join(keyed_responses, referenced_keys, ["original"], "left_semi")
    payloads = LookupTable.stored(
        revisited.groupBy("original").agg(F.min("html").alias("html"))
    )
    restored = lookup_join(revisits, payloads, ["original"]).drop("original")
    return responses.select(restored.columns).union(restored)
