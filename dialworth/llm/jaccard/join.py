"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.batches import configure_arrow_batch_size
from dialworth.llm.components import connected_components
from dialworth.llm.corpus import (
    select_documents,
    deduplicate_by_id,
    text_or_empty,
    without,
)
from dialworth.llm.jaccard.blocks import find_candidate_groups, plan_blocks
from dialworth.llm.jaccard.families import find_cliques
from dialworth.llm.jaccard.prefixes import find_shared_prefixes, summarize_sets
from dialworth.llm.jaccard.shingles import with_shingles
from dialworth.llm.jaccard.signature_tree import link_blocks
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.session import register_module_by_value
from dialworth.sources.scratch import ScratchTable

register_module_by_value(__name__)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per document, plus ``n_links`` if ``count_links``.

    A document's shingle set contains its distinct sequences of ``shingle_words`` words,
    ASCII-lowercased and hashed to 64 bits. A shorter text forms a single shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``, with no false
    negatives. ``component_id`` is the smallest id in the connected component, and ``n_links`` is
    the number of directly linked documents.

    Identical sets are deduplicated before comparison, so exact duplicates cost no more than other
    documents. Distinct sets are partitioned into blocks, and the signature trees of blocks that may
    contain matches are traversed together. Pairs are never shuffled. In a large group of near
    duplicates, sets close to the center are guaranteed to link and are compared only with the other
    sets; without ``count_links`` they may be up to twice as far from the center. The rest of such a
    group needs one traversal per block pair.

    Null and blank texts have empty sets and are never linked, even to each other. Texts are never
    truncated. Null and duplicate ids are handled as described in ``corpus``, other columns are
    ignored, and an empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    configure_arrow_batch_size(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_documents(docs, key, text=text_or_empty(text))

    summary = ScratchTable(summarize_sets(texts, shingle_words))
    members = ScratchTable(_with_representatives(summary.rows)).rows
    sets = members.filter("doc_id = representative AND n_shingles > 0").drop(
        "representative"
    )
    prefixes = ScratchTable(
        find_shared_prefixes(texts, summary.rows, sets, shingle_words, min_similarity)
    )
    candidates = find_candidate_groups(prefixes.rows)
    cliques = find_cliques(
        texts, candidates, shingle_words, min_similarity, all_linked=count_links
    )
    plan = ScratchTable(plan_blocks(candidates, cliques, min_similarity))
    clique_links = cliques.selectExpr(
        "doc_id", "family AS root", "n_relatives AS n_links"
    )
    links = ScratchTable(
        _find_links_by_block(texts, plan.rows, shingle_words, min_similarity).union(
            clique_links
        )
    )
    for table in (summary, prefixes, plan):
        table.discard()

    roots = connected_components(links.rows.select("doc_id", "root"))
    component_lookup = LookupTable.stored(
        links.rows.unionByName(
            roots.withColumnRenamed("node", "doc_id"), allowMissingColumns=True
        )
        .groupBy(F.col("doc_id").alias("representative"))
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("root"))
    )
    links.discard()
    components = lookup_join(
        members, component_lookup, ["representative"], defaults={"n_links": 0}
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative").alias("component_id"),
        (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each component from :func:`jaccard_components`."""
    docs = deduplicate_by_id(docs, key)
    components = jaccard_components(
        docs, shingle_words, threshold, key, text, count_links=False
    )
    return without(docs, key, components.filter("doc_id <> component_id"))


def _with_representatives(summary: DataFrame) -> DataFrame:
    """Label each document with the smallest id and the count of documents with an identical set."""
    groups = (
        summary.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    duplicates = LookupTable.stored(groups.filter("copies > 1"))
    return lookup_join(
        summary.drop("repeats"), duplicates, ["digest"], defaults={"copies": 1}
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("representative"),
        "copies",
    )


def _find_links_by_block(
    texts: DataFrame, plan: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Replicate each set to its planned block pairs and find the links within each pair."""
    return (
        with_shingles(plan, texts, width)
        .withColumn("meets", F.explode("meets"))
        .withColumns(
            {"low": F.least("block", "meets"), "high": F.greatest("block", "meets")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: link_blocks(rows, threshold),
            "doc_id bigint, root bigint, n_links bigint",
        )
    )
