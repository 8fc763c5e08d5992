"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.corpus import (
    select_documents,
    deduplicate_by_id,
    text_or_empty,
    without,
)
from dialworth.llm.sieve import apply_bloom_filter
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.sources.scratch import materialize

PREFIX_CHARS = 256

_KEEP_AGGREGATES = {"largest": F.max, "smallest": F.min}


def find_duplicate_candidates(
    texts: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows whose ``text`` has the same length and prefix hash as another row's.

    Each pass counts a small signature using partial aggregation, then applies a map-side Bloom
    filter, so no text is shuffled. There may be a few false positives, but no false negatives.
    """
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, F.substring("text", 1, prefix_chars))
    for signature in (length, prefix_hash):
        counts = texts.groupBy(signature.alias("signature")).count()
        texts = apply_bloom_filter(
            texts, signature, counts.filter("count > 1").select("signature")
        )
    return texts


def find_exact_duplicates(
    docs: DataFrame, keep: str = "largest", key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for every document.

    Each group of identical texts keeps the document with the "largest" or "smallest" id. Only rows
    from :func:`find_duplicate_candidates` are hashed in full, with SHA-256, regardless of length.

    Null text is treated as empty. Null and duplicate ids follow the id rule in ``corpus``, other
    columns are ignored, and empty input returns no rows.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"Cannot keep the {keep!r} id; choose from {', '.join(_KEEP_AGGREGATES)}"
        )
    texts = select_documents(docs, key, text=text_or_empty(text_col))
    full_hash = F.unhex(F.sha2("text", 256)).alias("digest")
    hashed = materialize(find_duplicate_candidates(texts).select("doc_id", full_hash))
    groups = hashed.groupBy("digest").agg(
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    duplicates = lookup_join(
        hashed, LookupTable.stored(groups.filter("group_size > 1")), ["digest"], "inner"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "largest", key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs, key)
    return without(
        docs, key, find_exact_duplicates(docs, keep, key, text_col).filter("NOT kept")
    )
