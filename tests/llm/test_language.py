import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dialworth.llm import presets, queries
from dialworth.llm.corpus import read_documents, get_tokenizer_path
from dialworth.llm.language.lattice import (
    PieceTrie,
    build_lattices,
    log_likelihoods,
    read_pieces,
)
from dialworth.llm.language.model import fit_language_model
from tests.comparison import explain_plan, rows
from tests.llm.corpora import TEXT_SCHEMA, read_rows, with_clashing_columns

LABELLED_SCHEMA = "text STRING, lang STRING"
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"aba", b"bb", b" abab"]
WORDS = ["a", "abab", "bbbabab", "abababa"]
SAMPLES = [
    (
        "The weather is fine and the children are playing with their friends in the garden.",
        "en",
    ),
    (
        "Das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten.",
        "de",
    ),
    ("Погода хорошая, и дети играют со своими друзьями в саду.", "ru"),
]


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(word[len(PIECES[n]) :])
    ]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(get_tokenizer_path(presets.LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(table, pieces):
    return fit_language_model(
        table(LABELLED_SCHEMA, [*SAMPLES, (None, "xx"), ("no label", None)]), pieces
    )


def test_forward_backward_matches_brute_force_segmentation():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2)
    trie = PieceTrie.of(PIECES)
    word_counts = np.array([1.0, 2, 3, 4])
    scores = log_likelihoods(trie, probabilities, pa.array(WORDS))
    (lattice,) = build_lattices(trie, pa.array(WORDS))
    for language, piece_probs in enumerate(probabilities):
        expected = Counter()
        for word, score, n in zip(WORDS, scores[:, language], word_counts, strict=True):
            paths = [
                (path, piece_probs[path].prod())
                for path in segmentations(f" {word}".encode())
            ]
            total = sum(weight for _, weight in paths)
            assert score == pytest.approx(math.log(total))
            for path, weight in paths:
                expected.update(
                    {p: k * n * weight / total for p, k in Counter(path).items()}
                )
        counts = lattice.expected_counts(piece_probs, word_counts)
        assert counts.tolist() == pytest.approx(
            [expected[p] for p in range(len(PIECES))]
        )


def test_predict_and_filter_handle_edge_case_texts(table, model):
    cases = [
        ("THE FRIENDS are in there", "en"),
        ("die Freunde sind im Garten", "de"),
        ("дети в саду", "ru"),
        ("the " * 20_000 + "und die " * 40_000, "de"),
        ("саду" * 50_000, "ru"),
        *((text, "und") for text in (None, "", " \n", "12 + 3 = ٤ ½ 😀", "́ 1́")),
    ]
    records = [(None if n == 1 else n, *case) for n, case in enumerate(cases)]
    df = with_clashing_columns(table(f"{TEXT_SCHEMA}, wanted STRING", records * 2))
    predictions = model.predict(df.withColumn("score", F.lit("decoy"))).collect()
    assert model.languages == ["de", "en", "ru"] and len(predictions) == 2 * len(cases)
    for row in predictions:
        assert row.lang_pred == row.wanted
        assert row.score == 0 if row.wanted == "und" else 0.9 < row.score <= 1

    filtered = model.keep_identified(df, languages=["en", "ru"])
    assert filtered.columns == df.columns and "Exchange" not in explain_plan(filtered)
    assert [row[0] for row in rows(filtered)] == [0, 0, 2, 2, 4, 4]


def test_rejects_unseen_scripts_but_accepts_unseen_words(
    spark, table, medium_folder, pieces
):
    docs = read_documents(spark, medium_folder)
    model = fit_language_model(docs, pieces)
    non_latin = [
        "Погода хорошая, и дети играют со своими друзьями в саду.",
        "Ο καιρός είναι καλός και τα παιδιά παίζουν στον κήπο.",
        "天气很好，孩子们在花园里和朋友们一起玩。",
        "الطقس جميل والأطفال يلعبون في الحديقة",
    ]
    longest = max(
        (doc["text"] or "" for doc in read_rows(medium_folder, "documents")), key=len
    )
    unseen_words = "Photosynthesis converts sunlight into chemical energy that plants store as sugar."
    texts = table(
        TEXT_SCHEMA,
        [(-2, unseen_words), (-1, f"{longest} {non_latin[0]}"), *enumerate(non_latin)],
    )
    for row in model.predict(texts).filter("doc_id >= 0").collect():
        assert row.lang_pred in model.languages and 0 <= row.score < 0.01
    assert rows(model.keep_identified(texts).select("doc_id")) == [(-2,), (-1,)]
    assert model.keep_identified(docs).count() >= 0.99 * docs.count()


def test_filter_evaluates_scoring_udf_once(spark, small_folder, model):
    filtered = model.keep_identified(read_documents(spark, small_folder))
    assert explain_plan(filtered).count(") ArrowEvalPython") == 1


def test_ties_are_broken_by_language_name(table, pieces):
    tied_docs = table(
        LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")]
    ).coalesce(1)
    prediction = (
        fit_language_model(tied_docs, pieces, n_iterations=1).predict(tied_docs).first()
    )
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_empty_training_set_predicts_undetermined(table, pieces, model):
    empty_model = fit_language_model(table(LABELLED_SCHEMA, []), pieces)
    assert rows(empty_model.predict(table(TEXT_SCHEMA, [(1, "words")]))) == [
        (1, "words", "und", 0.0)
    ]
    assert rows(model.predict(table(TEXT_SCHEMA, []))) == []


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_folder, tmp_path
):
    docs = read_documents(spark, medium_folder)
    noisy_label = F.when(F.crc32(docs.doc_id.cast("string")) % 5 == 0, "xx").otherwise(
        docs.lang
    )
    docs.withColumn("lang", noisy_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    expected = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(medium_folder, "documents")
    }
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    assert "xx" not in {row.lang_pred for row in actual}
    assert (
        np.mean(
            [row.lang_pred == expected[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )
