import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialworth.llm.fingerprints import (
    delete,
    fingerprint,
    update_fingerprint,
    dice_similarity,
    to_hex,
    with_fingerprints,
)
from tests.comparison import explain_plan, rows, values
from tests.llm.corpora import TEXT_SCHEMA

PAIR_SCHEMA = "a STRING, b STRING"


def reference_fingerprint(text: str | None) -> np.ndarray:
    vector = np.zeros(256, np.int16)
    for paragraph in re.findall(r"[^\r\n]+", text or ""):
        hash_words = np.frombuffer(hashlib.sha256(paragraph.encode()).digest(), ">u4")
        vector += (
            (2 * (hash_words[:, None] >> np.arange(32) & 1) - 1)
            .ravel()
            .astype(np.int16)
        )
    return vector


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprint_sums_paragraph_vectors_with_wraparound(table):
    texts = [None, "", "\n\r\n", "é😀", "a\nb\r\na", "long " * 100_000, "x\n" * 33_000]
    records = [*enumerate(texts), (3, "é😀"), (None, "no id")]
    df = with_fingerprints(
        table(TEXT_SCHEMA, records).withColumn("fingerprint", F.lit("decoy"))
    )
    actual = df.select("fingerprint", to_hex(F.col("fingerprint"))).collect()
    for (vector, hex_string), (_, text) in zip(actual, records, strict=True):
        assert vector == reference_fingerprint(text).tolist()
        assert hex_string == reference_fingerprint(text).astype(">i2").tobytes().hex()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(table):
    pairs_df = table(
        PAIR_SCHEMA, [("x\ny\nz", "z\n\nx\ny\n"), ("x\ny", "x\ny\ny"), ("x\ny", "xy")]
    )
    is_equal = fingerprint(F.col("a")) == fingerprint(F.col("b"))
    assert values(pairs_df, is_equal) == [True, False, False]


def test_incremental_insert_and_delete_match_full_recomputation(table):
    pairs_df = table(
        PAIR_SCHEMA,
        [("x\ny", "z\nx"), ("x", None), (None, "y"), ("y\n" * 32_767, "y\ny")],
    )
    before = fingerprint(F.col("a"))
    after = fingerprint(F.concat_ws("\n", "b", "a"))
    assert all(values(pairs_df, update_fingerprint(before, F.col("b")) == after))
    assert all(values(pairs_df, delete(after, F.col("b")) == before))


def test_dice_similarity_approximates_paragraph_overlap(table):
    shifts = [0, 10, 25, 40, 50]
    records = [
        (make_paragraphs(range(50)), make_paragraphs(range(shift, 50 + shift)))
        for shift in shifts
    ]
    pairs_df = table(PAIR_SCHEMA, [*records, ("", None), ("", "x")])
    scores = values(
        pairs_df, dice_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    )
    assert scores[:5] == pytest.approx([1 - shift / 50 for shift in shifts], abs=0.13)
    assert (scores[0], *scores[5:]) == (1, 1, 0)


def test_plan_has_no_shuffle_or_python_udfs(spark):
    df = with_fingerprints(spark.range(0).selectExpr("STRING(id) AS text"))
    assert "Exchange" not in explain_plan(df) and "Python" not in explain_plan(df)
    assert rows(df) == []
