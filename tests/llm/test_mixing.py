import random
from collections import defaultdict

import pytest

from dialworth.llm import mixing, queries
from dialworth.llm.mixing import (
    CopyAllocation,
    apply_mix,
    pivot,
    plan_mix,
    compute_source_targets,
)
from tests.comparison import rows
from tests.llm.corpora import read_rows, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SIZE_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def assert_near_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for group in by_source.values():
        assert group[0].source_size == sum(row.size for row in group)
        sampled_size = sum(row.size * row.copies for row in group)
        assert (
            abs(sampled_size - group[0].target)
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in group
            if row.size
        )


@pytest.mark.parametrize(("first", "second"), [(0.3, 0.3), (1.9, 1.6), (2.5, 2.05)])
def test_pivot_preserves_total_size_and_expected_copies(first, second):
    outcomes = []
    for step in range(2000):
        pair = CopyAllocation(1, "s", 0, 10, first), CopyAllocation(
            2, "s", 0, 37, second
        )
        pivot(*pair, draw=(step + 0.5) / 2000)
        assert pair[0].is_whole or pair[1].is_whole
        assert 10 * pair[0].copies + 37 * pair[1].copies == pytest.approx(
            10 * first + 37 * second
        )
        outcomes.append(pair[0].copies)
    assert sum(outcomes) / 2000 == pytest.approx(first, abs=1e-3)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(table):
    sizes = table(
        SIZE_SCHEMA,
        [(1, "a", 10), (2, None, 100), (3, "c", 880), (4, "d", 0), (5, "e", 10)],
    )
    weights = table(
        WEIGHT_SCHEMA,
        [("a", 2.0), (None, 1.0), ("c", 1.0), ("d", 1.0), ("absent", 9.0)],
    )
    targets = dict(
        rows(compute_source_targets(sizes, weights).select("source", "target"))
    )
    assert targets == pytest.approx({"a": 30, None: 300, "c": 670, "d": 0, "e": 0})


def test_multilevel_tree_meets_targets_deterministically(
    table, monkeypatch, either_size
):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = random.Random(2)
    sources = rng.choices(["hot", "b", None], [10, 3, 2], k=1500)
    sizes = table(
        SIZE_SCHEMA,
        [(n, source, rng.randrange(90)) for n, source in enumerate(sources)],
    )
    weights = table(WEIGHT_SCHEMA, [("hot", 1.0), ("b", 1.0), (None, 1.0)])
    plan = plan_mix(sizes, weights)
    assert_near_targets(plan.collect())
    assert len(rows(plan)) == 1500
    assert rows(plan) == rows(plan_mix(sizes.repartition(7), weights))


def test_mixing_handles_edge_case_rows_and_preserves_columns(table):
    records = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (3, " ", "y")]
    records += [(None, "z", "z"), (4, "w " * 100_000, "Z"), (5, "d\te", None)]
    docs = with_clashing_columns(table(DOCUMENT_SCHEMA, records))
    plan = queries.mix_plan(docs)
    expected = [(1, 3, 3), (2, 0, 0), (3, 0, 0), (4, 100_000, 1), (5, 2, 3)]
    assert rows(plan.select("doc_id", "size", "copies")) == expected
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert [row[0] for row in rows(mixed)] == [1, 1, 1, 4, 5, 5, 5]


@pytest.mark.parametrize("records", [[], [(1, "alone", "s")]])
def test_empty_or_single_document_input_is_unchanged(table, records):
    assert (
        rows(
            apply_mix(
                table(DOCUMENT_SCHEMA, records),
                queries.mix_plan(table(DOCUMENT_SCHEMA, records)),
            )
        )
        == records
    )


def test_source_mix_assigns_weights_round_robin(spark, medium_folder):
    plan = queries.source_mix(spark, medium_folder).collect()
    assert_near_targets(plan)
    docs = read_rows(medium_folder, "documents")
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert {row.doc_id: row.size for row in plan} == sizes
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in plan})
    ]
    weights = [1 + index % 3 for index in range(len(targets))]
    assert targets == pytest.approx(
        [sum(sizes.values()) * w / sum(weights) for w in weights]
    )
