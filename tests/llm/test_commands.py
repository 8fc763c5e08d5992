from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from dialworth.llm.cli import main
from dialworth.llm.corpus import get_tokenizer_path
from dialworth.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import read_rows

STORY = " ".join(f"the {n} children play with their friends" for n in range(20))
# The password is a dummy test value.
DOCUMENTS = [
    (1, STORY, "en", "books"),
    (2, STORY, "en", "books"),
    (3, f"{STORY} password=hunter2hunter2", "en", "web"),
    (4, "Die Kinder spielen mit ihren Freunden", "de", "news"),
]


@pytest.fixture
def run(spark, table, tmp_path):
    """Run a CLI job, on ``DOCUMENTS`` by default, and return its output rows."""
    docs_path = str(tmp_path / "documents")
    docs_df = table("doc_id BIGINT, text STRING, lang STRING, source STRING", DOCUMENTS)
    docs_df.coalesce(1).write.parquet(docs_path)

    def run_job(job: str, *options: str, source: object = docs_path) -> list[dict]:
        main([job, str(source), str(tmp_path / job), *options])
        return pq.read_table(tmp_path / job).to_pylist()

    return run_job


def test_archive_round_trip_and_document_extraction(run, small_folder, tmp_path):
    main(["archive", f"{small_folder}/pages.parquet", str(tmp_path / "archive")])
    pages = {
        page["page_id"]: page for page in run("unarchive", source=tmp_path / "archive")
    }
    assert pages == {page["page_id"]: page for page in read_rows(small_folder, "pages")}
    docs = run("extract", source=tmp_path / "unarchive")
    assert sorted(doc["doc_id"] for doc in docs) == sorted(pages)
    assert all(doc["source"] in pages[doc["doc_id"]]["url"] for doc in docs)


@pytest.mark.parametrize(
    ("command", "ids"),
    [
        (["keep-languages", "--languages", "de"], [4]),
        (["dedup"], [2, 3, 4]),
        (["near-dedup"], [1, 4]),
        (["scan-secrets"], [3]),
        (["fingerprint"], [1, 2, 3, 4]),
        (["shard", "--shards", "2"], [1, 2, 3, 4]),
    ],
)
def test_jobs_write_expected_documents(run, command, ids):
    assert sorted(row["doc_id"] for row in run(*command)) == ids


def test_mix_applies_source_weights_from_csv(run, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\nnews,1\nweb,0\n")
    mixed_docs = run(
        "mix", "--weights", str(tmp_path / "weights.csv"), "--max-copies", "2"
    )
    assert [doc["doc_id"] for doc in mixed_docs] == [4, 4]


def test_pack_preserves_all_tokens(run):
    path = get_tokenizer_path("byte_bpe_50k.json")
    eos_id = 50256
    sequences = run(
        "pack", "--tokenizer", path, "--end-id", str(eos_id), "--length", "100"
    )
    packed = [
        np.frombuffer(row["ids"], TOKEN_ID_DTYPE)[: row["n_tokens"]]
        for row in sequences
    ]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text for _, text, *_ in DOCUMENTS]
    )
    expected = Counter(
        token for encoding in encodings for token in [*encoding.ids, eos_id]
    )
    assert Counter(np.concatenate(packed).tolist()) == expected


def test_job_fails_if_output_exists(run):
    run("fingerprint")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint")
