"""Prefix filtering: use each set's rarest shingles to find candidate matches.

With all shingles ranked by document frequency, two sets with similarity at least ``t`` must share a
shingle among the first ``size - ceil(t * size) + 1`` of each: their *prefixes*. Most texts have
enough unique shingles to fill their entire prefix.

Counting takes two shuffles, first by shingle bucket and then by document bucket, with the postings
packed into binary values. Within a bucket, a shingle is identified by a 32-bit tag. Shingles with
colliding tags are counted as one, which may add work but cannot lose a link. The most frequent
shingles would skew the buckets, so they are ranked up front and partitioned by document instead.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.batches import (
    to_binary,
    from_binary,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
)
from dialworth.llm.jaccard.shingles import ShingleSets
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

POSTINGS_PER_BUCKET = 2**20
FREQUENT_FROM = 1000

# Maximum number of frequent shingles. Tags below this value are reserved for their ranks.
_MAX_FREQUENT = 2**20
_MIN_REPORTED_REPEATS = 4
# A shingle's rank is packed into one integer: 8 bits for frequency, 23 for bucket, 32 for tag.
_LEVEL_SHIFT = 55
_BUCKET_SHIFT = 32
_TOP_LEVEL = 255
_MAX_BUCKETS = 2**23
_SIZES_DTYPE = np.dtype([("n_shingles", np.int64), ("copies", np.int64)])


def summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, n_shingles, digest`` per text, plus ``repeats`` for :func:`find_shared_prefixes`.

    In the first row of each batch slice, ``repeats`` lists the shingles frequent in that slice.
    """
    schema = (
        "doc_id bigint, n_shingles bigint, digest binary,"
        " repeats array<struct<shingle: bigint, n: bigint>>"
    )
    return texts.mapInArrow(partial(_summarize, width), schema)


def find_shared_prefixes(
    texts: DataFrame,
    summary: DataFrame,
    sets: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return a row per set and prefix shingle that also occurs in another text, with its ``rank``.

    ``summary`` covers all ``texts``; ``sets`` has ``doc_id, n_shingles, copies`` for a subset.
    """
    n_postings = summary.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = min(n_postings // POSTINGS_PER_BUCKET + 1, _MAX_BUCKETS)
    frequent = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(summary, n_postings)
    )

    packed_schema = "bucket bigint, owners binary, values binary"
    postings = texts.mapInArrow(
        partial(_emit_postings, width, frequent, n_buckets), packed_schema
    )
    ranks = postings.groupBy("bucket").applyInArrow(
        lambda rows: _rank_shingles(rows, n_buckets), packed_schema
    )
    sizes = sets.mapInArrow(partial(_emit_set_sizes, n_buckets), packed_schema)
    return (
        ranks.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(
            lambda ranks, sizes: _select_prefixes(ranks, sizes, threshold),
            "doc_id bigint, n_shingles bigint, copies bigint, rank bigint",
        )
    )


def _find_frequent_shingles(summary: DataFrame, n_postings: int) -> np.ndarray:
    """Return the shingles with more than ``1 / _MAX_FREQUENT`` of all postings, rarest first."""
    counts = (
        summary.select(F.inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    frequent = counts.filter(
        F.col("n") > max(n_postings / _MAX_FREQUENT, FREQUENT_FROM)
    ).toArrow()
    ordered = frequent.sort_by([("n", "ascending"), ("shingle", "ascending")])
    return ordered["shingle"].to_numpy().view(np.uint64)


def _summarize(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        shingles, counts = np.unique(sets.hashes.view(np.int64), return_counts=True)
        is_frequent = counts >= _MIN_REPORTED_REPEATS
        repeats = pa.StructArray.from_arrays(
            [shingles[is_frequent], counts[is_frequent]], ["shingle", "n"]
        )
        list_offsets = [0] + [len(repeats)] * batch.num_rows
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": sets.digests(),
                "repeats": pa.ListArray.from_arrays(list_offsets, repeats),
            }
        )


def _get_document_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    hashes = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(n_buckets)


def _pack_buckets(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack document ids (``owners``) and their values into one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "owners": to_binary(owners[order], offsets),
            "values": to_binary(values[order], offsets),
        }
    )


def _emit_postings(
    width: int, frequent: Broadcast, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a (document id, tag) posting for each shingle of each text, packed by bucket."""
    frequent_shingles = pa.array(frequent.value)
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes)
        buckets = (sets.hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(
            n_buckets
        )
        tags = sets.hashes.astype(np.uint32) | np.uint32(_MAX_FREQUENT)
        ranks = (
            pc.index_in(sets.hashes, value_set=frequent_shingles)
            .fill_null(-1)
            .to_numpy()
        )
        frequent_idx = np.flatnonzero(ranks >= 0)
        tags[frequent_idx] = ranks[frequent_idx]
        buckets[frequent_idx] = _get_document_buckets(doc_ids[frequent_idx], n_buckets)
        yield _pack_buckets(buckets, doc_ids, tags)


def _emit_set_sizes(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        sizes = np.rec.fromarrays(
            [batch[name] for name in _SIZES_DTYPE.names], _SIZES_DTYPE
        )
        yield _pack_buckets(_get_document_buckets(ids, n_buckets), ids, sizes)


def _rank_shingles(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count a bucket's shingles and emit each shared shingle's rank for every document containing it."""
    tags = from_binary(postings["values"], np.uint32).astype(np.int64)
    order = np.argsort(tags)
    run_lengths = np.diff(find_run_offsets(tags[order]))
    counts = np.empty_like(tags)
    counts[order] = np.repeat(run_lengths, run_lengths)

    shared_idx = np.flatnonzero((counts > 1) | (tags < _MAX_FREQUENT))
    tags = tags[shared_idx]
    counts = counts[shared_idx]
    levels = np.minimum(16 * np.log2(counts), _TOP_LEVEL - 1).astype(np.int64)
    high_bits = levels << _LEVEL_SHIFT | postings["bucket"][0].as_py() << _BUCKET_SHIFT
    ranks = np.where(tags < _MAX_FREQUENT, _TOP_LEVEL << _LEVEL_SHIFT, high_bits) | tags
    doc_ids = from_binary(postings["owners"], np.int64)[shared_idx]
    return pa.table(
        _pack_buckets(_get_document_buckets(doc_ids, n_buckets), doc_ids, ranks)
    )


def _select_prefixes(
    postings: pa.Table, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Select each set's rarest shared shingles to fill the prefix slots left by its unique ones."""
    ids = from_binary(sets["owners"], np.int64)
    sizes = from_binary(sets["values"], _SIZES_DTYPE)
    set_idx = pc.index_in(
        from_binary(postings["owners"], np.int64), value_set=pa.array(ids)
    )
    ranks = from_binary(postings["values"], np.int64)[np.asarray(set_idx.is_valid())]
    set_idx = set_idx.drop_null().to_numpy()

    min_overlap = -(-sizes["n_shingles"] * threshold.numerator // threshold.denominator)
    n_slots = np.maximum(np.bincount(set_idx, minlength=len(ids)) - min_overlap + 1, 0)
    has_slots = n_slots[set_idx] > 0
    set_idx, ranks = set_idx[has_slots], ranks[has_slots]
    order = np.lexsort([ranks, set_idx])
    prefix_idx = order[
        concat_ranges(np.searchsorted(set_idx[order], np.arange(len(ids))), n_slots)
    ]
    set_idx = set_idx[prefix_idx]
    size_cols = {name: sizes[name][set_idx] for name in _SIZES_DTYPE.names}
    return pa.table({"doc_id": ids[set_idx], **size_cols, "rank": ranks[prefix_idx]})
