"""Five-stage pipeline from raw documents to the layout of packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return rows of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession

from dialworth.llm import presets
from dialworth.llm.corpus import read_documents, get_tokenizer_path
from dialworth.llm.exact_dedup import drop_exact_duplicates
from dialworth.llm.jaccard.join import drop_near_duplicates
from dialworth.llm.language.lattice import read_pieces
from dialworth.llm.language.model import fit_language_model
from dialworth.llm.mixing import apply_mix
from dialworth.llm.queries import mix_plan, packing_layout
from dialworth.operators.shape import ensure_min_partitions
from dialworth.sources.scratch import ScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels and drop documents it cannot confidently classify."""
    docs = ensure_min_partitions(docs)
    model = fit_language_model(
        docs, read_pieces(get_tokenizer_path(presets.LANGUAGE_VOCABULARY))
    )
    return model.keep_identified(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled copies keep their id."""
    return apply_mix(docs, mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token, including those of upsampled rows, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs
