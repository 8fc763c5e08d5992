"""Named queries that take ``(spark, folder)`` and apply one corpus operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialworth.llm import mixing, presets
from dialworth.llm.corpus import (
    read_documents,
    read_pages,
    text_or_empty,
    get_tokenizer_path,
)
from dialworth.llm.exact_dedup import find_exact_duplicates
from dialworth.llm.html.extract import with_main_text
from dialworth.llm.jaccard.join import jaccard_components
from dialworth.llm.language.lattice import read_pieces
from dialworth.llm.language.model import fit_language_model
from dialworth.llm.packing import chunk_documents, pack_chunks
from dialworth.llm.secret_scan import ENTROPY, SECRET_PATTERNS, find_secrets
from dialworth.llm.sharding import assign_shards
from dialworth.llm.tokens import tokenize
from dialworth.llm.warc.reader import read_warc
from dialworth.llm.warc.writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from dialworth.operators.shape import ensure_min_partitions
from dialworth.sources.scratch import create_scratch_dir


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates with Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        read_documents(spark, folder), shingle_words=3, threshold=0.9
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(ensure_min_partitions(read_pages(spark, folder)))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text digest and the largest id in its exact-duplicate group."""
    docs = read_documents(spark, folder)
    digests = docs.select(
        "doc_id", F.sha2(text_or_empty("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs, keep="largest").join(digests, "doc_id")


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    vocab_path = get_tokenizer_path(presets.TRAINING_VOCABULARY)
    tokens = tokenize(docs, vocab_path, presets.END_OF_DOCUMENT, by_word=True)
    chunks = chunk_documents(tokens, presets.SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, presets.SEQUENCE_TOKENS, docs.count())


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the record metadata."""
    warc_dir = create_scratch_dir(spark, "archives")
    write_warc(read_pages(spark, folder), warc_dir, min_revisit_bytes=0)
    headers = F.col("headers")
    return read_warc(spark, warc_dir).select(
        headers[PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of pattern findings, plus all spans."""
    docs = read_documents(spark, folder)
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    kind_order = F.array_position(F.lit([*kinds, ENTROPY]), F.col("kind"))
    span = F.struct(
        "start",
        kind_order,
        "end",
        F.concat_ws(":", "kind", "start", "end").alias("text"),
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
            format_spans(F.when(F.col("kind") != ENTROPY, span)).alias("base"),
            format_spans(span).alias("spans"),
        )
    )
    report = docs.select("doc_id").join(findings, "doc_id", "left").fillna(0).fillna("")
    count_cols = [f"n_{kind}" for kind in kinds]
    return report.select(
        "doc_id", *count_cols, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text checksum and position in shards balanced by byte size."""
    docs = read_documents(spark, folder)
    checksums = docs.select(
        "doc_id", F.crc32(text_or_empty("text")).alias("text_crc32")
    )
    sharded = assign_shards(docs, presets.N_SHARDS).join(checksums, "doc_id")
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Compute per-document copy counts that match the source weights at the same total size."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_round_robin_weights(sizes, presets.SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, share=1.0, max_copies=presets.MAX_COPIES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    return mix_plan(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = ensure_min_partitions(read_documents(spark, folder)).withColumn(
        "held_out", held_out
    )
    pieces = read_pieces(get_tokenizer_path(presets.LANGUAGE_VOCABULARY))
    model = fit_language_model(docs.filter("NOT held_out"), pieces)
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), placed AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS s
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 0)
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY 1, 2)
    JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * shared >= 90 * (p.n + q.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

IDENTICAL_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
