"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let ``n[h]`` be the number of partially filled sequences holding ``h`` tokens. Each incoming chunk
is placed to minimize the sum of ``n[h] ** 2``. This keeps gaps of all sizes available, so later
chunks are likely to find an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialworth.llm.tokens import TOKEN_ID_DTYPE
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

DOCUMENTS_PER_BUCKET = 20_000

_WINDOWS_PER_BUCKET = 2**32


class LevelPacker:
    """An online bin packer that tracks the open sequences, and their count, at each fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._open = defaultdict(list)
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into {self._capacity}"
            )
        level = self._best_level(length)
        if level:
            sequence_index = self._open[level].pop()
            self._counts[level] -= 1
        else:
            sequence_index = self._n_windows
            self._n_windows += 1
        if level + length < self._capacity:
            self._open[level + length].append(sequence_index)
            self._counts[level + length] += 1
        return sequence_index, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares, or 0 for a new sequence.

        Ties are broken in favor of the highest level.
        """
        from_counts = self._counts[: self._capacity - length + 1]
        to_counts = self._counts[length:]
        cost_delta = 2 * (to_counts - from_counts) + 2
        # Empty and full sequences are excluded from the sum.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        np.putmask(cost_delta[1:], from_counts[1:] == 0, np.iinfo(cost_delta.dtype).max)
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def chunk_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split ``doc_id, ids`` rows into ``doc_id, start, length, doc_tokens, ids`` chunks.

    Only documents longer than ``capacity`` are split, into full-length chunks and a remainder.
    Documents without tokens produce no chunks.
    """
    token_bytes = TOKEN_ID_DTYPE.itemsize
    with_counts = tokens.withColumn(
        "doc_tokens", F.expr(f"octet_length(ids) DIV {token_bytes}")
    )
    start = F.explode(F.expr(f"sequence(0L, doc_tokens - 1, {capacity}L)"))
    return (
        with_counts.filter("doc_tokens > 0")
        .withColumn("start", start)
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {capacity}) AS length",
            "doc_tokens",
            f"substring(ids, start * {token_bytes} + 1, {capacity * token_bytes}) AS ids",
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int, n_documents: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of :func:`chunk_documents`.

    Chunks are hashed into about ``n_documents / DOCUMENTS_PER_BUCKET`` buckets, and each bucket is
    packed independently in hash order. This takes a single shuffle, and the result does not depend
    on partitioning or task retries. Sequence ids are unique but not consecutive.

    All rows are packed, including those with a null id; duplicates are packed independently as
    separate documents. Other columns are passed through, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_buckets = n_documents // DOCUMENTS_PER_BUCKET + 1
    chunk_hash = F.xxhash64("doc_id", "start", "length")
    bucketed = chunks.select(
        F.struct("*").alias("piece"),
        chunk_hash.alias("name"),
        F.pmod(chunk_hash, F.lit(n_buckets)).alias("lane"),
    ).repartition("lane")
    duplicate_window = Window.partitionBy("lane", "name").orderBy(F.xxhash64("piece"))
    ordered = (
        bucketed.withColumn(
            "name", F.xxhash64("name", F.row_number().over(duplicate_window))
        )
        .sortWithinPartitions("lane", "name")
        .select("piece", "lane")
    )
    schema = (
        StructType([ordered.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = ordered.mapInArrow(partial(_pack_buckets, capacity), schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build ``sequence_id, n_tokens, offsets, ids`` rows from packed chunks that include ``ids``.

    ``offsets`` holds the start of each chunk, for attention masks. Sequences are padded to
    ``capacity``, except those with a power-of-two length, which can be batched without padding.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, capacity - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex())
    tokens = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(tokens, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias(
            "ids"
        ),
    )


def _pack_buckets(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_bucket, packer = None, None
    for batch in batches:
        buckets = batch["lane"].to_pylist()
        lengths = batch["piece"].field("length").to_pylist()
        assignments = np.empty((2, batch.num_rows), np.int64)
        for row, (bucket, length) in enumerate(zip(buckets, lengths, strict=True)):
            if bucket != current_bucket:
                current_bucket = bucket
                packer = LevelPacker(capacity)
            sequence_index, offset = packer.place(length)
            assignments[:, row] = bucket * _WINDOWS_PER_BUCKET + sequence_index, offset
        yield pa.record_batch(
            [batch["piece"], *assignments], ["piece", "sequence_id", "offset"]
        )
