"""All keys, tokens and passwords in these tests are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dialworth.llm import queries
from dialworth.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)
from tests.comparison import explain_plan, rows, values
from tests.llm.corpora import TEXT_SCHEMA, read_rows, with_clashing_columns

RANDOM_KEY = "q7Zp2Lx9Vb4Nw8Kd3Hs6Tj1Rm5Yc"
ASSIGNMENT = (
    r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_brute_force(table, characters):
    rng, width = random.Random(1), characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[: rng.randrange(1, 70)], k=length))
        for length in range(width, width + 90)
    ]
    actual = values(
        table("run STRING", [*runs, "abc", ""]),
        max_window_entropy(F.col("run"), characters),
    )
    expected = [
        max(entropy(run[i : i + width]) for i in range(len(run) - width + 1))
        for run in runs
    ]
    assert actual[:-2] == pytest.approx(expected, abs=1e-9) and actual[-2:] == [
        None,
        None,
    ]


def test_known_patterns_are_reported_with_code_point_offsets(table):
    rng = random.Random(4)
    parts = [
        "token",
        "API_Key",
        "paſſwd",
        "secret'",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é\n",
        "abc12",
    ]
    parts += ["AKIA", "Q7ZP2LX9", "0123456789ab"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        None,
        "",
        "token: token : abcdefg",
        "😀 " * 200_000 + "secret=abcdef " * 5000,
    ]
    df = with_clashing_columns(
        table(TEXT_SCHEMA, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    )
    actual = (
        find_secrets(df)
        .filter("kind <> 'entropy'")
        .select("doc_id", "kind", "start", "end")
    )
    expected = [
        (n, *span)
        for n, text in enumerate(texts)
        for span in reference_secret_spans(text)
    ]
    assert {span[1] for span in expected} == set(REFERENCE_PATTERNS)
    assert rows(actual) == sorted(expected)


def test_detects_high_entropy_strings_and_ignores_benign_ones(table):
    secrets = [
        RANDOM_KEY,
        "0" * 300 + RANDOM_KEY + "0" * 300,
        "9F3A7C1E5B8D2046AF91C3E7",
    ]
    benign = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/lib/python3/site-packages/quick_brown_fox",
        "3f2b8c1d-9e4a-4b7f-a6c5-0d1e2f3a4b5c",
        "31415926535897932384626433",
        f"EXAMPLE{RANDOM_KEY}",
        "ab1" * 30_000,
        "Ab" * 30_000,
        "a-" * 30_000,
    ]
    df = table(TEXT_SCHEMA, enumerate(f"é {run}." for run in (*secrets, *benign)))
    actual = find_secrets(df, shapes=()).drop("entropy")
    assert rows(actual) == [
        (0, "entropy", 2, 30, "base64"),
        (1, "entropy", 2, 630, "base64"),
        (2, "entropy", 2, 26, "hex"),
    ]
    assert 6 in values(find_secrets(df.limit(7), shapes=(), allow_list=()), "doc_id")


def test_detects_random_keys_with_high_recall(table):
    rng = random.Random(9)
    keys = [
        "".join(rng.choices(CHARACTER_CLASSES[1].alphabet[:64], k=32))
        for _ in range(200)
    ]
    keys += ["".join(rng.choices("0123456789ABCDEF", k=32)) for _ in range(200)]
    assert (
        len(set(values(find_secrets(table(TEXT_SCHEMA, enumerate(keys))), "doc_id")))
        >= 396
    )


def test_empty_table_has_no_secrets(table):
    assert rows(find_secrets(table(TEXT_SCHEMA, []))) == []


def test_secret_report_covers_all_documents_without_python_udfs(spark, medium_folder):
    report = queries.secret_report(spark, medium_folder)
    assert "Python" not in explain_plan(report) and "Arrow" not in explain_plan(report)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(medium_folder, "documents")
    }
    actual = rows(report)
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = [
            "{}:{}:{}".format(*span) for span in reference_secret_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and "entropy" not in span
        ] == expected
    assert any("entropy" in row[-1] for row in actual)
