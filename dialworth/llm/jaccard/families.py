"""Link large groups of near duplicates without pairwise comparison.

Each large candidate group gets a *center*: the shingles present in a majority of the sets in one of
its blocks. If two sets are missing ``m1`` and ``m2`` of a center's ``c`` shingles and have ``e1``
and ``e2`` extra ones, their similarity is at least ``(c - m1 - m2) / (c + e1 + e2)``. This meets
the threshold ``t`` if their *margins*, each ``(1 - t) * c / 2 - m - t * e``, sum to 0 or more.

A single pass over the sets therefore finds a *clique* (the ``family`` column) whose links are
guaranteed. The choice of center affects only performance: every pair that is not within one clique
is still handled by the signature trees.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.batches import from_binary
from dialworth.llm.jaccard.blocks import block_number, count_blocks
from dialworth.llm.jaccard.shingles import with_shingles
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.session import register_module_by_value
from dialworth.sources.scratch import materialize

register_module_by_value(__name__)

# Up to this many blocks, traversing every block pair costs about as much as finding a clique.
LARGE_GROUP_BLOCKS = 4


def find_cliques(
    texts: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
    all_linked: bool,
) -> DataFrame:
    """Return ``doc_id, family, n_relatives`` for the ``candidates`` that belong to a clique.

    ``family`` is the clique's smallest id, and ``n_relatives`` counts the copies of its other sets.
    With ``all_linked``, every pair of members is linked. Otherwise each member only has to link to
    the member closest to the center, which admits sets with up to twice as many edits.
    """
    group_sizes = candidates.groupBy("neighborhood").agg(count_blocks())
    large_groups = LookupTable.stored(
        group_sizes.filter(F.col("n_blocks") > LARGE_GROUP_BLOCKS)
    )
    if not large_groups.n_bytes:
        return candidates.selectExpr(
            "doc_id", "doc_id AS family", "0L AS n_relatives"
        ).limit(0)

    large_group_sets = lookup_join(candidates, large_groups, ["neighborhood"], "inner")
    margins = materialize(_compute_margins(texts, large_group_sets, width, threshold))
    if all_linked:
        members = margins.filter("margin >= 0")
    else:
        max_margins = LookupTable.stored(
            margins.groupBy("center").agg(F.max("margin").alias("widest"))
        )
        members = lookup_join(margins, max_margins, ["center"]).filter(
            "margin + widest >= 0"
        )
    cliques = members.groupBy("center").agg(
        F.min("doc_id").alias("family"), F.sum("copies").alias("n_documents")
    )
    labeled_members = lookup_join(members, LookupTable.stored(cliques), ["center"])
    return labeled_members.selectExpr(
        "doc_id", "family", "n_documents - copies AS n_relatives"
    )


def _compute_margins(
    texts: DataFrame, candidates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, copies, center, margin``, with the margin scaled to an integer.

    Centers are identified by hash, so candidate groups with the same center form a single clique.
    """
    sampled_sets = candidates.filter(block_number() == 0).select(
        "doc_id", "neighborhood"
    )
    centers = LookupTable.stored(
        with_shingles(sampled_sets, texts, width)
        .groupBy("neighborhood")
        .applyInArrow(
            _compute_majority_center,
            "neighborhood bigint, center binary, n_central bigint",
        )
    )
    sets = with_shingles(
        candidates.select("doc_id", "copies", "neighborhood"), texts, width
    )
    overlaps = lookup_join(sets, centers, ["neighborhood"], "inner").withColumn(
        "overlap", F.arrow_udf(_count_overlaps, "bigint")("shingles", "center")
    )
    missing = F.expr("n_central - overlap")
    extra = F.expr("n_shingles - overlap")
    edit_budget = F.col("n_central") * (threshold.denominator - threshold.numerator)
    margin = edit_budget - 2 * (
        missing * threshold.denominator + extra * threshold.numerator
    )
    return overlaps.select(
        "doc_id", "copies", F.xxhash64("center").alias("center"), margin.alias("margin")
    )


def _compute_majority_center(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        from_binary(voters["shingles"], np.uint64), return_counts=True
    )
    center = shingles[2 * counts > len(voters)]
    center_cols = {"center": [center.tobytes()], "n_central": [len(center)]}
    return pa.table({"neighborhood": voters["neighborhood"][:1], **center_cols})


def _count_overlaps(sets: pa.Array, centers: pa.Array) -> pa.Array:
    def count_overlap(*packed_pair: bytes) -> int:
        shingles, center = (np.frombuffer(packed, np.uint64) for packed in packed_pair)
        return len(np.intersect1d(shingles, center, assume_unique=True))

    return pa.array(
        map(count_overlap, sets.to_pylist(), centers.to_pylist()), pa.int64()
    )
