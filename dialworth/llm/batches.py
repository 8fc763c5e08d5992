"""Utilities for processing Arrow text batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from dialworth.session import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already configures a limit.

    A task holds several off-heap copies of each batch, and text data fills batches to any limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal consecutive values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges with at most ``SLICE_BYTES`` of text each, not counting the last row."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return pairwise(find_run_offsets(starts // SLICE_BYTES).tolist())


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch at the :func:`slice_bounds` of its ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)
    # The worker is reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into a binary value. Spark transfers these far faster than arrays."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by :func:`to_binary` into a flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        is_word = pc.binary_length(tokens).to_numpy() > 0
        empty_indices = np.flatnonzero(~is_word)
        encoded = (
            tokens.filter(is_word) if len(empty_indices) else tokens
        ).dictionary_encode()
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sum_per_text(self, word_vectors: np.ndarray) -> np.ndarray:
        """Sum the word vectors of each text, given a matrix with one row per distinct word."""
        sums = np.zeros((len(self.offsets) - 1, word_vectors.shape[1]))
        has_words = self.counts > 0
        for dim, values in enumerate(word_vectors.T):
            sums[has_words, dim] = np.add.reduceat(
                values[self.codes], self.offsets[:-1][has_words]
            )
        return sums
