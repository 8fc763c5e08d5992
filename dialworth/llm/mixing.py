"""Mix sources to target weights by resampling whole documents with pivotal rounding.

Upsampling a source to 1.3 times its size requires 1.3 copies of each document. The pivotal method
(Deville and Tillé, 1998) pairs two documents with fractional copy counts and makes a random,
unbiased transfer between them so that one count becomes an integer. The other carries over to the
next pair. Transfers preserve the source's total size, so only the last fraction causes any error.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols, finite
from dialworth.llm.corpus import (
    select_documents,
    deduplicate_by_id,
    unique_column_name,
    uniform,
    word_count,
)
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.ranking import with_row_number
from dialworth.session import register_module_by_value
from dialworth.sources.scratch import materialize, materialize_with_metric

register_module_by_value(__name__)

FAN_IN = 4096

_ROUNDED_SCHEMA = (
    "doc_id bigint, source string, node bigint, size bigint, copies double"
)


def compute_document_sizes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Return ``doc_id, source, size`` (in words), materialized so the text is read only once."""
    columns = {"source": col(source).cast("string"), "size": word_count(text)}
    return materialize(select_documents(docs, key, **columns))


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling weights over sources in code point order, nulls last."""
    sources, n_sources = materialize_with_metric(
        sizes.select("source").distinct(), F.count("*")
    )
    ranked = with_row_number(
        sources, [F.asc_nulls_last("source")], "place", n_rows=n_sources
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("place") % len(weights)]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Allocate ``share`` of the total corpus size across sources in proportion to their weights.

    Returns ``source, n_documents, source_size, target``. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed to the other sources by weight. Null is
    treated as a regular source. Sources without a positive weight get a target of 0.
    """
    weight = F.greatest(finite(F.col("weight").cast("double")), F.lit(0.0))
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(
            weights.select("source", weight.alias("weight")), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.count("size").alias("n_documents"),
            F.sum("size").alias("source_size"),
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter("n_documents > 0")
    )
    max_target = F.col("source_size") * float(max_copies)

    # The loop terminates because the size per unit of weight only increases as sources are capped.
    size_per_weight, n_capped = 0.0, None
    while True:
        is_capped = max_target <= F.col("weight") * size_per_weight
        unallocated = F.col("source_size") * share - F.when(
            is_capped, max_target
        ).otherwise(0)
        stats = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(unallocated).alias("left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if stats.n_full == n_capped or not stats.weight:
            break
        size_per_weight = max(size_per_weight, stats.left / stats.weight)
        n_capped = stats.n_full
    return sources.withColumn(
        "target", F.least(max_target, F.col("weight") * size_per_weight)
    ).drop("weight")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute an integer copy count for each row of :func:`compute_document_sizes`.

    Returns ``doc_id, source, size, source_size, target, copies``.

    Rounding runs as a tree reduction per source. Documents are hashed into leaves of about
    ``FAN_IN`` rows. Each node passes at most one fractional count to its parent, which combines up
    to ``FAN_IN`` of them, and the root's remaining count is rounded to the nearest integer. This
    keeps nodes small and a source of any size within half a document of its target. Random draws
    depend only on the ids and the seed.

    Documents without words, including null texts, get zero copies. Null and duplicate ids are
    handled as described in ``corpus``; identical texts are not deduplicated. Empty input returns
    no rows.
    """
    targets = compute_source_targets(sizes, weights, share, max_copies)
    # Wrap the join key in a struct, which is never null, so that the null source also matches.
    join_key = F.struct("source").alias("by_source")
    lookup = LookupTable.stored(
        targets.select(join_key, "n_documents", "source_size", "target")
    )

    def with_targets(df: DataFrame) -> DataFrame:
        return lookup_join(df.select("*", join_key), lookup, ["by_source"])

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    leaf = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_documents") / FAN_IN))
    pending = with_targets(sizes).withColumns({"node": leaf, "copies": rate})

    rounded = []
    n_pending = lookup.rows.agg(F.max("n_documents")).first()[0] or 0
    while n_pending > 1:
        level = materialize(_round_level(pending, f"{seed}:{len(rounded)}"))
        rounded.append(level.filter("copies = floor(copies)"))
        parent = F.expr(f"node DIV {FAN_IN}")
        pending = level.filter("copies <> floor(copies)").withColumn("node", parent)
        n_pending = math.ceil(n_pending / FAN_IN)

    copies = F.round("copies").cast("bigint").alias("copies")
    parts = [
        part.select("doc_id", "source", "size", copies) for part in (*rounded, pending)
    ]
    return with_targets(reduce(DataFrame.union, parts)).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    copies_col = unique_column_name(docs, "copies")
    counts = plan.filter("copies > 0").select(
        F.col("doc_id").alias(key), F.col("copies").alias(copies_col)
    )
    joined = lookup_join(
        deduplicate_by_id(docs, key), LookupTable.stored(counts), [key], "inner"
    )
    replicated = joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), col(copies_col)))
    )
    return replicated.select(cols(docs.columns))


def _round_level(pending: DataFrame, salt: str) -> DataFrame:
    """Round copy counts to integers, leaving at most one fractional count per node."""
    sorted_rows = (
        pending.select("doc_id", "source", "node", "size", "copies")
        .repartition("source", "node")
        # Sort large documents first so the remaining fraction tends to belong to a small one.
        .sortWithinPartitions("source", "node", F.desc("size"), "doc_id")
        .withColumn("draw", uniform("doc_id", F.lit(salt)))
    )
    return sorted_rows.mapInArrow(_round_nodes, _ROUNDED_SCHEMA)


@dataclass
class CopyAllocation:
    """A document and its current, possibly fractional, copy count."""

    doc_id: int
    source: str | None
    node: int
    size: int
    copies: float

    @property
    def place(self) -> tuple[str | None, int]:
        return self.source, self.node

    @property
    def is_whole(self) -> bool:
        return self.copies.is_integer()

    @property
    def room(self) -> float:
        """The size gained by rounding the copy count up."""
        return (math.ceil(self.copies) - self.copies) * self.size

    @property
    def spare(self) -> float:
        """The size lost by rounding the copy count down."""
        return (self.copies - math.floor(self.copies)) * self.size


def pivot(first: CopyAllocation, second: CopyAllocation, draw: float) -> None:
    """Transfer size between two fractional allocations until one has an integer copy count.

    Both are updated in place, and their expected copy counts are preserved.
    """
    gain = min(first.room, second.spare)
    loss = min(first.spare, second.room)
    recipient, donor = (
        (first, second) if draw * (gain + loss) < loss else (second, first)
    )
    headroom, surplus = recipient.room, donor.spare
    transferred = min(headroom, surplus)
    recipient.copies = (
        math.ceil(recipient.copies) - (headroom - transferred) / recipient.size
    )
    donor.copies = math.floor(donor.copies) + (surplus - transferred) / donor.size


def _round_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round a stream of rows sorted by node, buffering only the remaining fractional allocation."""
    pending = None
    for batch in batches:
        rows, output = batch.drop_columns("draw"), []
        for row, draw in zip(rows.to_pylist(), batch["draw"].to_pylist(), strict=True):
            allocation = CopyAllocation(**row)
            if allocation.is_whole:
                output.append(allocation)
                continue
            if pending and not pending.is_whole and pending.place == allocation.place:
                pivot(pending, allocation, draw)
                if allocation.is_whole:
                    pending, allocation = allocation, pending
            if pending:
                output.append(pending)
            pending = allocation
        yield pa.RecordBatch.from_pylist(
            [vars(allocation) for allocation in output], rows.schema
        )
    if pending:
        yield pa.RecordBatch.from_pylist([vars(pending)], rows.schema)
