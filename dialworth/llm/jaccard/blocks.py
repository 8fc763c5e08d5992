"""Partition shingle sets into bounded-size blocks and find the block pairs to compare.

A set's candidate group (``neighborhood``) is keyed by the smallest document id that shares a prefix
shingle with it, so near duplicates usually fall in the same group. Small groups share blocks. A
large group is split across dedicated blocks, regardless of its document count. So is each clique
(see ``families``), whose blocks do not need to be compared with each other.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.sources.scratch import materialize, materialize_with_metric

# A set's weight is its shingle count plus a fixed overhead, which bounds both dimensions of a
# block's bitmap matrix.
BLOCK_WEIGHT = 2**18
_SET_OVERHEAD = 256


def count_blocks() -> Column:
    """Return the ``n_blocks`` aggregate: the fractional number of blocks a group of sets fills."""
    return (F.sum(F.col("n_shingles") + _SET_OVERHEAD) / BLOCK_WEIGHT).alias("n_blocks")


def block_number() -> Column:
    """Hash a set to a zero-based block index within its group's ``n_blocks``."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil("n_blocks"))


def find_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles, copies, neighborhood, ranks`` for sets sharing a prefix shingle.

    Shingles that occur in more sets than fit in one block take precedence when choosing the group
    key. This co-locates those sets; otherwise all would be replicated to every block containing one.
    """
    shingle_stats = prefixes.groupBy("rank").agg(
        F.min("doc_id").alias("first_holder"), F.count("*").alias("n"), count_blocks()
    )
    shared = shingle_stats.filter("n > 1").selectExpr(
        "rank", "first_holder", "n_blocks > 1 AS popular"
    )
    group_key = F.expr(
        "coalesce(min(first_holder) FILTER (WHERE popular), min(first_holder))"
    )
    return materialize(
        lookup_join(prefixes, LookupTable.stored(shared), ["rank"], "inner")
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(group_key.alias("neighborhood"), F.collect_set("rank").alias("ranks"))
    )


def plan_blocks(
    candidates: DataFrame, cliques: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, copies, neighborhood, block, meets`` for the sets that need comparing.

    ``meets`` lists every block that may contain a match outside the set's clique. Two such
    matching sets always list each other's block.
    """
    members = _assign_blocks(
        candidates.join(cliques.select("doc_id", "family"), "doc_id", "left")
    )
    # A set's scope (``circle``) is its clique, or its block if it has none. Join on scopes before
    # expanding to blocks, so that a set is never joined with the many blocks of its own clique.
    scope = F.when(F.col("family").isNull(), F.col("block")).otherwise(F.col("home"))
    postings = members.withColumn("circle", scope).withColumn(
        "rank", F.explode("ranks")
    )
    block_index = postings.groupBy(
        "rank", F.col("circle").alias("other_circle"), F.col("block").alias("other")
    ).agg(F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    by_rank = Window.partitionBy("rank")
    spans_scopes = F.min("other_circle").over(by_rank) < F.max("other_circle").over(
        by_rank
    )
    block_index = LookupTable.stored(
        block_index.withColumn("spans", spans_scopes).filter("spans").drop("spans")
    )
    scope_index = LookupTable(
        block_index.rows.select("rank", "other_circle").distinct(), block_index.n_bytes
    )

    def passes_size_filter(small_col: str, large_col: str) -> Column:
        return (
            F.col(small_col) * threshold.denominator
            >= F.col(large_col) * threshold.numerator
        )

    cross_scope = lookup_join(postings, scope_index, ["rank"], "inner").filter(
        "other_circle <> circle"
    )
    cross_block = lookup_join(
        cross_scope, block_index, ["rank", "other_circle"], "inner"
    ).filter(
        passes_size_filter("n_shingles", "smallest")
        & passes_size_filter("largest", "n_shingles")
    )
    member_cols = ["doc_id", "copies", "neighborhood", "block"]
    same_block = members.filter("family IS NULL").select(*member_cols, "block")
    comparisons = cross_block.select(*member_cols, "other").union(same_block)
    return comparisons.groupBy(member_cols).agg(F.collect_set("other").alias("meets"))


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Add ``block`` and the partition key ``home``, a hash of the clique or else the candidate group."""
    in_clique = F.col("family").isNotNull()
    partition_key = F.xxhash64(F.coalesce("family", "neighborhood"), in_clique)
    members, n_blocks = materialize_with_metric(
        candidates.withColumn("home", partition_key), count_blocks()
    )
    group_sizes = members.groupBy("home", "family").agg(count_blocks())
    dedicated = LookupTable.stored(
        group_sizes.filter(in_clique | (F.col("n_blocks") > 1 / 8)).drop("family")
    )

    dedicated_block = F.when(
        F.col("n_blocks").isNotNull(), F.xxhash64("home", block_number())
    )
    shared_block = F.pmod("home", F.lit(int(n_blocks) + 1))
    return lookup_join(members, dedicated, ["home"]).withColumn(
        "block", F.coalesce(dedicated_block, shared_block)
    )
