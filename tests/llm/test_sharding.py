import random
import zlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dialworth.llm import queries, sharding
from dialworth.llm.sharding import assign_shards, write_shards
from tests.comparison import explain_plan, rows
from tests.llm.corpora import TEXT_SCHEMA, read_rows, with_clashing_columns


def assert_balanced_and_contiguous(assigned_rows, n_shards: int) -> None:
    sizes = Counter()
    for shard, group in groupby(
        sorted(assigned_rows, key=lambda row: row.shard), lambda row: row.shard
    ):
        group = list(group)
        assert sorted(row.slot for row in group) == list(range(len(group)))
        sizes[shard] = sum(row.size for row in group)
    mean = sizes.total() / n_shards
    assert set(sizes) <= set(range(n_shards))
    tolerance = max(0.01 * mean, *(row.size for row in assigned_rows))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(n_shards))


def test_splits_skewed_key_and_preserves_sort_order(table, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 25)
    rng = random.Random(6)
    records = [
        (n, "x" * int(rng.expovariate(0.02)), rng.choice([7, None, rng.randrange(99)]))
        for n in range(6000)
    ]
    df = table(f"{TEXT_SCHEMA}, priority INT", records)
    assignment = assign_shards(df, 8, sort_key=F.col("priority"))
    assigned_rows = assignment.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(assigned_rows, 8)
    sorted_records = sorted(
        records, key=lambda row: (-1 if row[2] is None else row[2], row[0])
    )
    assert [row.doc_id for row in assigned_rows] == [row[0] for row in sorted_records]
    assert rows(assignment) == rows(
        assign_shards(df.repartition(5), 8, F.col("priority"))
    )


def test_assigns_and_writes_edge_case_rows(spark, table, tmp_path):
    records = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, "é"),
        (5, "y" * 10**6),
        (None, "no id"),
    ]
    docs = with_clashing_columns(table(TEXT_SCHEMA, records))
    assignment = assign_shards(docs, 3)
    assert rows(assignment.select("doc_id", "size")) == list(
        enumerate([1, 1, 3, 3, 10**6 + 1], 1)
    )
    assert_balanced_and_contiguous(assignment.collect(), 3)

    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written.select("doc_id", "shard", "slot")) == rows(
        assignment.drop("size")
    )


def test_accepts_empty_table_and_rejects_zero_shards(table):
    assert rows(assign_shards(table(TEXT_SCHEMA, []), 4)) == []
    with pytest.raises(ValueError):
        assign_shards(table(TEXT_SCHEMA, []), 0)


def test_shard_layout_assigns_all_documents_without_python_udfs(spark, medium_folder):
    layout = queries.shard_layout(spark, medium_folder)
    assert "Python" not in explain_plan(layout) and "Arrow" not in explain_plan(layout)
    assigned_rows = layout.collect()
    assert_balanced_and_contiguous(assigned_rows, 16)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(medium_folder, "documents")
    }
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "bytes") for key, text in texts.items()
    ]
    assert sorted(row[:4] for row in assigned_rows) == sorted(expected)
    assert len({(row.text_crc32, row.shard) for row in assigned_rows}) == len(
        set(texts.values())
    )
