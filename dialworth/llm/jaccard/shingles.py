"""Build hashed word shingle sets from texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.batches import (
    Words,
    to_binary,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from dialworth.llm.sieve import apply_bloom_filter
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``: distinct 64-bit hashes, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts form a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad short texts to one full shingle, so that no shingle crosses into the next text.
        lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        pad_positions = np.repeat(words.offsets[1:], lengths - words.counts)
        word_hashes = np.insert(
            hash_words(words.distinct)[words.codes], pad_positions, 0
        )
        n_windows = np.maximum(lengths - width + 1, 0)
        hashes = _window_hashes(word_hashes, width)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
        ]
        return cls._distinct(hashes, lengths_to_offsets(n_windows))

    @classmethod
    def _distinct(cls, hashes: np.ndarray, offsets: np.ndarray) -> "ShingleSets":
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_duplicate = np.zeros(len(hashes) + 1, bool)
        is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
        is_duplicate[offsets] = False
        n_dropped = np.searchsorted(np.flatnonzero(is_duplicate), offsets)
        return cls(hashes[~is_duplicate[:-1]], offsets - n_dropped)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def packed(self) -> pa.Array:
        return to_binary(self.hashes, self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        bounds = pairwise(self.offsets.tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.hashes[a:b]) for a, b in bounds], pa.binary()
        )


def with_shingles(df: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add ``n_shingles`` and packed ``shingles`` computed from ``texts``, joined on ``doc_id``."""
    sets = apply_bloom_filter(texts, F.col("doc_id"), df.select("doc_id")).mapInArrow(
        partial(_shingle, width), "doc_id bigint, n_shingles bigint, shingles binary"
    )
    return sets.join(df, "doc_id")


def _shingle(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "shingles": sets.packed(),
            }
        )


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``width`` values."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + n_windows]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
