"""Range-partition documents into size-balanced shards using sampled splitters.

Records are sampled in proportion to their size, so the sample quantiles divide the key space into
many narrow ranges of similar size. The ranges are then measured exactly, and oversized ones are
resampled and split further. Finally, each shard is assigned a contiguous group of ranges.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialworth.functions.columns import col
from dialworth.llm.corpus import (
    select_documents,
    deduplicate_by_id,
    text_or_empty,
    uniform,
)
from dialworth.sources.scratch import materialize

ROWS_PER_RANGE = 2_000_000

_SAMPLES_PER_RANGE = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class _Range:
    number: int
    n_rows: int
    size: int
    largest: int
    has_one_key: bool


def find_range_index(value: Column, splitters: Column, n_splitters: int) -> Column:
    """Count the ascending ``splitters`` less than or equal to ``value`` using binary search."""
    strides = [2**power for power in reversed(range(n_splitters.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(splitters, index + stride - 1) <= value
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides).cast("array<int>"), F.lit(0), advance)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    sort_key: Column | None = None,
    tolerance: float = 0.01,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` per document; ``size`` is its UTF-8 byte count plus one.

    Shards and their zero-based slots are ordered by the integer ``sort_key``, then by id. The sort
    key defaults to a hash of the text so that shards are well mixed. Each shard deviates from the
    mean size by at most ``tolerance`` times the mean or the largest document size, whichever is
    greater. Rows with equal sort keys share a shard unless together they exceed that margin or
    ``ROWS_PER_RANGE``.

    Only ids, keys and sizes are materialized and shuffled. Slots are numbered per range, so neither
    a large shard nor a skewed key is processed by a single task. Null texts have size 1, and null
    keys sort first. Null and duplicate ids are handled as described in ``corpus``, other columns
    are ignored, and empty input returns no rows. With too few documents, some shards are empty.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance must be positive"
        )
    size = F.octet_length(text_or_empty(text)).cast("bigint") + 1
    sort_key = (
        F.xxhash64(text_or_empty(text)) if sort_key is None else sort_key.cast("bigint")
    )
    records = materialize(
        select_documents(
            docs, key, size=size, sort_key=F.coalesce(sort_key, F.lit(_LOWEST))
        )
    )
    with_range, ranges = _partition_by_range(records, tolerance / n_shards, seed)

    shards, slot_offsets = _assign_ranges_to_shards(ranges, n_shards)
    row_in_range = F.row_number().over(
        Window.partitionBy("range").orderBy("sort_key", "doc_id")
    )
    return with_range.select(
        "doc_id",
        "size",
        _lookup_by_range(shards, "int").alias("shard"),
        (_lookup_by_range(slot_offsets, "bigint") + row_in_range - 1).alias("slot"),
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write the documents as Parquet, partitioned by shard, with files and rows in slot order.

    ``path`` must not exist. Existing ``shard`` and ``slot`` columns in ``docs`` are replaced.
    """
    positions = assignment.select(col("doc_id").alias(key), "shard", "slot")
    sharded = deduplicate_by_id(docs, key).drop("shard", "slot").join(positions, [key])
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _partition_by_range(
    records: DataFrame, max_fraction: float, seed: int
) -> tuple[DataFrame, list[_Range]]:
    """Split ranges until none is oversized; return the records with ``range`` and per-range stats.

    Only a few samples and one row of statistics per range are collected to the driver.
    """
    splitters: list[tuple[int, int]] = []
    while True:
        json_items = ",".join(
            f'{{"sort_key":{key},"doc_id":{doc_id}}}' for key, doc_id in splitters
        )
        splitter_array = F.from_json(
            F.lit(f"[{json_items}]"), "array<struct<sort_key:bigint,doc_id:bigint>>"
        )
        range_index = find_range_index(
            F.struct("sort_key", "doc_id"), splitter_array, len(splitters)
        )
        with_range = records.withColumn("range", range_index)
        range_stats = with_range.groupBy("range").agg(
            F.count("*"),
            F.sum("size"),
            F.max("size"),
            F.min("sort_key") == F.max("sort_key"),
        )
        ranges = [_Range(*row) for row in sorted(range_stats.collect())]

        max_size = max_fraction * sum(key_range.size for key_range in ranges)
        max_key_size = max([max_size, *(key_range.largest for key_range in ranges)])
        oversized = {
            key_range.number: key_range.has_one_key
            for key_range in ranges
            if key_range.size > (max_key_size if key_range.has_one_key else max_size)
            or key_range.n_rows > ROWS_PER_RANGE
        }
        if not oversized:
            return with_range, ranges
        to_split = with_range.withColumn(
            "by_id", _lookup_by_range(oversized, "boolean")
        ).dropna(subset="by_id")
        seed += 1
        splitters = sorted({*splitters, *_sample_splitters(to_split, max_size, seed)})


def _sample_splitters(
    records: DataFrame, max_size: float, seed: int
) -> Iterator[tuple[int, int]]:
    """Yield quantiles of a size-weighted sample, spaced a quarter of a range's capacity apart.

    Splitters fall between sort keys, except that records flagged ``by_id`` can be split by id.
    """
    capacity_fraction = F.greatest(F.col("size") / max_size, F.lit(1 / ROWS_PER_RANGE))
    sample_rate = 4 * _SAMPLES_PER_RANGE * capacity_fraction
    sample = (
        records.filter(uniform("doc_id", F.lit(seed)) < sample_rate)
        .groupBy(
            "sort_key",
            F.when(F.col("by_id"), F.col("doc_id")).otherwise(_LOWEST).alias("id"),
        )
        # Records that are always sampled (rate >= 1) keep their own weight; the others count as 1.
        .agg(F.sum(F.greatest(sample_rate, F.lit(1.0))).alias("weight"))
        .toArrow()
    )
    running_weight = 0.0
    for sort_key, doc_id, weight in sorted(
        zip(*sample.to_pydict().values(), strict=True)
    ):
        if running_weight + weight > _SAMPLES_PER_RANGE:
            yield sort_key, doc_id
            running_weight = 0.0
        if weight > _SAMPLES_PER_RANGE and doc_id == _LOWEST:
            yield sort_key, _HIGHEST
        running_weight += weight


def _assign_ranges_to_shards(
    ranges: list[_Range], n_shards: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Map each range to the shard containing its midpoint and to its first slot in that shard."""
    total_size = sum(key_range.size for key_range in ranges)
    cumulative_size = 0
    shards = {}
    slot_offsets = {}
    row_counts = Counter()
    for key_range in ranges:
        shard = (2 * cumulative_size + key_range.size) * n_shards // (2 * total_size)
        shards[key_range.number], slot_offsets[key_range.number] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.n_rows
        cumulative_size += key_range.size
    return shards, slot_offsets


def _lookup_by_range(values: dict[int, int], data_type: str) -> Column:
    """Look up the value for the row's ``range`` in a constant array, or return null if missing."""
    dense_values = [values.get(index) for index in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(dense_values)), f"array<{data_type}>"), "range"
    )
