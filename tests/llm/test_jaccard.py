import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialworth.llm import queries
from dialworth.llm.components import connected_components
from dialworth.llm.jaccard import blocks, join, prefixes, signature_tree
from dialworth.llm.jaccard.join import drop_near_duplicates, jaccard_components
from dialworth.llm.jaccard.shingles import ShingleSets
from tests.comparison import rows
from tests.llm.corpora import TEXT_SCHEMA, random_words, sql_rows, with_clashing_columns


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


def brute_force(docs: dict, width: int, threshold: Fraction) -> list[tuple]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in docs.items()}
    components = {doc_id: {doc_id} for doc_id in docs}
    n_links = dict.fromkeys(docs, 0)
    for a, b in combinations(docs, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            n_links[a] += 1
            n_links[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(i, len(sets[i]), min(components[i]), n_links[i]) for i in sorted(docs)]


def make_near_duplicate_corpus() -> dict:
    """Build a corpus with edit chains, exact and near duplicates, shared text and edge cases."""
    rng = random.Random(7)

    def apply_random_edit(words: list[str]) -> list[str]:
        index = rng.randrange(len(words))
        return [
            *words[:index],
            *random_words(rng, rng.randrange(3)),
            *words[index + 1 :],
        ]

    texts = []
    for _ in range(12):
        texts.append(random_words(rng, rng.randrange(30, 150)))
        texts += (apply_random_edit(texts[-1]) for _ in range(8))
    frequent_doc = random_words(rng, 100)
    shared_passage = random_words(rng, 80)
    texts += [frequent_doc] * 120 + [apply_random_edit(frequent_doc) for _ in range(90)]
    texts += [shared_passage + random_words(rng, n_extra) for n_extra in range(25)]
    texts += [random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)]
    long_doc = random_words(rng, 30_000)
    corpus = [
        " ".join(words)
        for words in (*texts, long_doc, long_doc[:29_000], long_doc[:20_000])
    ]
    corpus += [None, None, "", " \t\n", "One Two", "one\x0btwo ", "one two", "É", "é"]
    return dict(
        zip(rng.sample(range(-(10**12), 10**12), len(corpus)), corpus, strict=True)
    )


def with_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    indices = rng.sample(range(len(words)), n_edits)
    replacements = dict(zip(indices, random_words(rng, n_edits), strict=True))
    return " ".join(replacements.get(index, word) for index, word in enumerate(words))


@pytest.fixture
def plans(monkeypatch):
    """Record each join's family sizes and the number of sets it sends to tree traversals."""
    plan_stats = []

    def spy_plan_blocks(neighbors, families, threshold):
        plan = blocks.plan_blocks(neighbors, families, threshold)
        sizes = sorted(size for _, size in families.groupBy("family").count().collect())
        plan_stats.append((sizes, plan.selectExpr("explode(meets)").count()))
        return plan

    monkeypatch.setattr(join, "plan_blocks", spy_plan_blocks)
    return plan_stats


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(prefixes, "POSTINGS_PER_BUCKET", 9000)
    monkeypatch.setattr(prefixes, "FREQUENT_FROM", 20)
    monkeypatch.setattr(blocks, "BLOCK_WEIGHT", 8000)


def test_components_and_link_counts_match_brute_force(table, tiny_buckets):
    docs = make_near_duplicate_corpus()
    actual = jaccard_components(table(TEXT_SCHEMA, docs.items()), 3, 0.9)
    assert rows(actual) == brute_force(docs, 3, Fraction(9, 10))


def test_dedup_keeps_min_id_per_component_and_preserves_columns(
    table, tiny_buckets, as_if_huge
):
    docs = make_near_duplicate_corpus()
    duplicates = list(docs.items())[:5]
    df = with_clashing_columns(
        table(TEXT_SCHEMA, [*docs.items(), *duplicates, (None, "no id")])
    )
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    roots = sorted({row[2] for row in brute_force(docs, 5, Fraction(4, 5))})
    assert rows(deduplicated.select("doc_id", "text")) == [
        (doc_id, docs[doc_id]) for doc_id in roots
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_links_across_families_and_to_non_members_are_preserved(
    table, tiny_buckets, plans, count_links
):
    rng = random.Random(3)
    first = random_words(rng, 140)
    second = random_words(rng, 140)
    texts = [
        with_edits(rng, words, rng.choice([0, 1, 1, 1, 2, 2, 3, 4]))
        for words in (first, first + random_words(rng, 14), second)
        for _ in range(150)
    ]
    texts += texts[::9]
    docs = dict(zip(rng.sample(range(10**9), len(texts)), texts, strict=True))
    actual = jaccard_components(
        table(TEXT_SCHEMA, docs.items()), 3, 0.9, count_links=count_links
    )
    n_columns = 4 if count_links else 3
    assert rows(actual) == [
        row[:n_columns] for row in brute_force(docs, 3, Fraction(9, 10))
    ]
    [(family_sizes, n_traversal_sets)] = plans
    assert len(family_sizes) >= 2 and family_sizes[-1] > 40 and n_traversal_sets > 0


@pytest.mark.parametrize(("n_edits", "count_links"), [(1, True), (2, False)])
def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    table, tiny_buckets, plans, n_edits, count_links
):
    rng, n_documents = random.Random(5), 1500
    words = random_words(rng, 140)
    texts = [
        *(with_edits(rng, words, n_edits) for _ in range(n_documents - 1)),
        " ".join(words),
    ]
    actual = jaccard_components(
        table(TEXT_SCHEMA, enumerate(texts)), 3, 0.9, count_links=count_links
    )
    expected_row = (0, n_documents - 1) if count_links else (0,)
    assert rows(actual.drop("doc_id", "n_shingles")) == [expected_row] * n_documents
    assert plans == [([len(set(texts))], 0)]


def test_similar_documents_matches_reference_sql(spark, small_folder):
    actual = rows(queries.similar_documents(spark, small_folder))
    assert actual == sql_rows(queries.SIMILAR_DOCUMENTS_SQL, small_folder)
    assert any(doc_id != component for doc_id, _, component, _ in actual)


def test_empty_table_has_no_components(table):
    assert rows(jaccard_components(table(TEXT_SCHEMA, []))) == []


@given(
    st.lists(st.none() | st.text("aAbé \n", max_size=14), min_size=1), st.integers(1, 5)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashed = ShingleSets.of(pa.array(texts, pa.string()), width)
    actual = [set(part) for part in np.split(hashed.hashes, hashed.offsets[1:-1])]
    expected = [shingle_set(text, width) for text in texts]
    assert hashed.sizes.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & actual[0]) for a in actual] == [
        len(a & expected[0]) for a in expected
    ]


def test_traversal_finds_duplicates_and_visits_few_node_pairs(monkeypatch):
    n_sets = 1024
    pair_counts = []
    original_prune = signature_tree.prune

    def spy_prune(left, a, *args):
        pair_counts.append(len(a))
        return original_prune(left, a, *args)

    monkeypatch.setattr(signature_tree, "prune", spy_prune)
    bitmaps = np.repeat(
        np.eye(n_sets // 2, dtype=np.uint64) * np.uint64(255), 2, axis=0
    )
    tree = signature_tree.build_tree(bitmaps, np.full(n_sets, 8), n_sets)
    a, b = signature_tree.find_similar_pairs(tree, tree, Fraction(9, 10))
    assert sorted(zip(a, b, strict=True)) == [(n, n + 1) for n in range(0, n_sets, 2)]
    assert sum(pair_counts) < 3 * n_sets


def test_connected_components_handles_path_and_star_graphs(table):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(50)),
        (500, 500),
    ]
    expected = [(node, 0) for node in (*range(1, 50), 99)] + [
        (n, 100) for n in range(101, 140)
    ]
    assert rows(connected_components(table("a BIGINT, b BIGINT", edges))) == expected
