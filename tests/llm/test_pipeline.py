from collections import Counter

import corpus_pipeline
from dialworth.llm.corpus import read_documents
from tests.llm.corpora import read_rows, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_processes_previous_stage_output(
    spark, table, small_folder, tmp_path
):
    records = [tuple(doc.values()) for doc in read_rows(small_folder, "documents")]
    words = max(
        (text for _, text, lang, *_ in records if lang == "en"), key=len
    ).split()[::-1]
    injected_docs = {
        -1: " ".join(words),
        -2: " ".join(words),
        -3: " ".join(words[3:]).upper(),
        -4: "12 345 !!!",
        -5: None,
        -6: "",
        -7: "Погода хорошая, и дети играют со своими друзьями в саду.",
        None: "the row without an id",
    }
    records += [
        (doc_id, text, None, None, None) for doc_id, text in injected_docs.items()
    ]
    docs = source = with_clashing_columns(table(DOCUMENT_SCHEMA, records + records[:3]))

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source.columns
        stage(spark, docs, small_folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        first_rows = docs.filter("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in first_rows.select("doc_id").collect()
        )

    assert set(id_counts["language_id"]) & set(injected_docs) == {-1, -2, -3, None}
    assert len(id_counts["language_id"]) >= 0.97 * len(records)
    assert set(id_counts["exact_dedup"]) & set(injected_docs) == {-1, -3}
    assert set(id_counts["near_dedup"]) & set(injected_docs) == {-3}
    assert set(id_counts["near_dedup"].values()) == {1}
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"])
    assert set(id_counts["mixing"].values()) == {1, 2, 3}
    assert id_counts["packing"] == id_counts["mixing"]


def test_pipeline_handles_empty_corpus(spark, small_folder, tmp_path):
    read_documents(spark, small_folder).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "sequence_id" in result.columns
