import pytest

from dialworth.llm import queries, sieve
from dialworth.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from tests.comparison import explain_plan, rows
from tests.llm.corpora import TEXT_SCHEMA, sql_rows, with_clashing_columns

LONG_TEXT = "x" * 500_000
DOCS = list(
    enumerate(
        [
            None,
            "",
            "ab",
            "ab",
            "aB",
            "é",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "a",
            "ab",
        ]
    )
)


def test_only_identical_texts_are_grouped(table, either_size):
    df = with_clashing_columns(table(TEXT_SCHEMA, [*DOCS, (2, "ab"), (None, "ab")]))
    keep_ids = [1, 1, 9, 9, 4, 5, 8, 7, 8, 9]
    group_sizes = [2, 2, 3, 3, 1, 1, 2, 1, 2, 3]
    assert rows(find_exact_duplicates(df)) == [
        (doc_id, keep_ids[doc_id], group_sizes[doc_id], keep_ids[doc_id] == doc_id)
        for doc_id in range(10)
    ]


def test_candidates_exclude_texts_with_unique_length_or_prefix(table):
    candidates_df = find_duplicate_candidates(
        table(TEXT_SCHEMA, [*DOCS[2:], (10, "a lone length")])
    )
    assert [row[0] for row in rows(candidates_df.select("doc_id"))] == [
        2,
        3,
        6,
        7,
        8,
        9,
    ]


def test_saturated_prefilter_does_not_change_results(table, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    df = with_clashing_columns(
        table(TEXT_SCHEMA, [(n, "y" * (n % 700)) for n in range(1000)])
    )
    deduplicated_df = drop_exact_duplicates(df.union(df), keep="smallest")
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df.select("doc_id")) == [(n,) for n in range(700)]


def test_handles_empty_input_and_rejects_unknown_keep_strategy(table):
    assert rows(find_exact_duplicates(table(TEXT_SCHEMA, []))) == []
    with pytest.raises(ValueError):
        find_exact_duplicates(table(TEXT_SCHEMA, []), keep="newest")


def test_query_matches_sql_without_python_udfs(spark, medium_folder):
    result_df = queries.identical_documents(spark, medium_folder)
    assert "Python" not in explain_plan(result_df) and "Arrow" not in explain_plan(
        result_df
    )
    assert rows(result_df) == sql_rows(queries.IDENTICAL_DOCUMENTS_SQL, medium_folder)
