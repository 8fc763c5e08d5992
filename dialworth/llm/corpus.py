"""Corpus readers and the document id handling shared by all operators.

**The id rule.** Operators whose output references documents by id drop rows with a null id and
deduplicate the rest by id. If rows with the same id differ, the one whose JSON serialization
sorts last is kept.

Operators read only the specified columns, so other columns may have any name.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialworth.functions.columns import col, cols
from dialworth.operators.joins import LookupTable, lookup_join
from dialworth.operators.shape import require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/documents.parquet")


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/pages.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a public vocabulary in ``directory`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(col(text_col).cast("string"), F.lit(""))


def word_count(text_col: str) -> Column:
    """Count the words in a text column, delimited by ASCII whitespace. Null counts as 0."""
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("bigint")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def deduplicate_by_id(docs: DataFrame, key: str) -> DataFrame:
    """Drop null ids and keep one row per id. Full rows are shuffled only if duplicates exist."""
    require_columns(docs, [key])
    valid_docs = docs.filter(col(key).isNotNull())
    n_rows, n_ids = valid_docs.agg(F.count("*"), F.count_distinct(col(key))).first()
    if n_rows == n_ids:
        return valid_docs
    row = F.struct(*cols(docs.columns))
    deduped = valid_docs.groupBy(col(key).alias("id")).agg(
        F.max_by(row, F.to_json(row)).alias("row")
    )
    return deduped.select("row.*")


def select_documents(docs: DataFrame, key: str, /, **columns: Column) -> DataFrame:
    """Select the integer column ``key`` as ``doc_id`` plus ``columns``, and deduplicate by id."""
    require_columns(docs, [key])
    aliased = [expr.alias(name) for name, expr in columns.items()]
    return deduplicate_by_id(
        docs.select(col(key).cast("bigint").alias("doc_id"), *aliased), "doc_id"
    )


def without(docs: DataFrame, key: str, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs``, matching ``key`` to ``doc_id``."""
    excluded_ids = LookupTable.stored(excluded_docs.select(F.col("doc_id").alias(key)))
    return lookup_join(docs, excluded_ids, [key], "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
