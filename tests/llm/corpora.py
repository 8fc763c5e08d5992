"""Synthetic documents and helpers for the corpus tests."""

import random

import duckdb
import pyarrow.parquet as pq

TEXT_SCHEMA = "doc_id BIGINT, text STRING"

# Column names used internally by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "size rank block copies digest keep_id kept shard slot range node start length kind match"
    " component_id n_shingles identity original verdict language label _word _bits"
).split()


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'decoy' AS `{name}`" for name in CLASHING_COLUMNS))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return sorted(conn.sql(sql).fetchall())
