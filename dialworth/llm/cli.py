"""Command-line interface for the corpus jobs: ``python -m dialworth.llm JOB INPUT OUTPUT``.

Each job writes to a new directory and fails if it is already in use, so jobs can be chained and
nothing is ever overwritten.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dialworth.llm import mixing, presets
from dialworth.llm.corpus import get_tokenizer_path
from dialworth.llm.exact_dedup import drop_exact_duplicates
from dialworth.llm.fingerprints import fingerprint, to_hex
from dialworth.llm.html.extract import with_main_text
from dialworth.llm.jaccard.join import drop_near_duplicates
from dialworth.llm.language.lattice import read_pieces
from dialworth.llm.language.model import fit_language_model
from dialworth.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from dialworth.llm.secret_scan import find_secrets
from dialworth.llm.sharding import assign_shards, write_shards
from dialworth.llm.tokens import tokenize
from dialworth.llm.warc.pages import restore_pages
from dialworth.llm.warc.reader import read_warc
from dialworth.llm.warc.writer import write_warc
from dialworth.operators.shape import ensure_min_partitions
from dialworth.session import session_builder

Job = Callable[[SparkSession, argparse.Namespace], None]


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages to WARC files, deduplicating payloads."""
    write_warc(spark.read.parquet(args.input), args.output)


def _unarchive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore pages from WARC files, including revisit records."""
    restore_pages(read_warc(spark, args.input)).write.parquet(args.output)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract each page's main text as a document, using its host as the source."""
    pages = with_main_text(ensure_min_partitions(spark.read.parquet(args.input)))
    docs = pages.selectExpr(
        "page_id AS doc_id", "text", "try_parse_url(url, 'HOST') AS source"
    )
    docs.write.parquet(args.output)


def _filter_languages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a language classifier on labelled documents and filter the input by language."""
    pieces = read_pieces(
        args.vocabulary or get_tokenizer_path(presets.LANGUAGE_VOCABULARY)
    )
    model = fit_language_model(
        ensure_min_partitions(spark.read.parquet(args.labelled or args.input)), pieces
    )
    if unknown_languages := set(args.languages or ()) - set(model.languages):
        raise ValueError(
            f"No document is labelled {', '.join(sorted(unknown_languages))}"
        )
    docs = ensure_min_partitions(spark.read.parquet(args.input))
    model.keep_identified(docs, args.min_score, args.languages).write.parquet(
        args.output
    )


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop exact duplicates, keeping one document per distinct text."""
    drop_exact_duplicates(spark.read.parquet(args.input)).write.parquet(args.output)


def _near_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop near-duplicates by word shingle similarity, keeping one document per cluster."""
    docs = spark.read.parquet(args.input)
    drop_near_duplicates(docs, args.shingle_words, args.threshold).write.parquet(
        args.output
    )


def _scan_secrets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the locations of credentials in the documents."""
    find_secrets(spark.read.parquet(args.input)).write.parquet(args.output)


def _fingerprint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a fingerprint for each document, independent of paragraph order."""
    hex_fingerprint = to_hex(fingerprint(F.col("text"))).alias("fingerprint")
    spark.read.parquet(args.input).select("doc_id", hex_fingerprint).write.parquet(
        args.output
    )


def _mix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Downsample and upsample documents to match the target source weights."""
    docs = spark.read.parquet(args.input)
    weights = spark.read.csv(
        args.weights, "source STRING, weight DOUBLE", header=True, mode="FAILFAST"
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights, args.share, args.max_copies
    )
    mixing.apply_mix(docs, plan).write.parquet(args.output)


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize the documents and write padded training sequences."""
    docs = spark.read.parquet(args.input)
    chunks = chunk_documents(
        tokenize(docs, args.tokenizer, args.end_id, args.by_word), args.length
    )
    packed_chunks = pack_chunks(chunks, args.length, docs.count())
    assemble_sequences(packed_chunks, args.length, args.pad_id).write.parquet(
        args.output
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents to shards balanced by size in bytes."""
    docs = spark.read.parquet(args.input)
    write_shards(docs, assign_shards(docs, args.shards), args.output)


_CLI_OPTIONS = {
    "--labelled": {
        "help": "documents with a lang column to learn from; by default the input"
    },
    "--vocabulary": {
        "help": "a .tiktoken file of pieces; by default one in TOKENIZER_DIR"
    },
    "--languages": {
        "nargs": "+",
        "help": "the languages to keep; by default all that are learned",
    },
    "--min-score": {
        "type": float,
        "default": 0.5,
        "help": "the least posterior probability",
    },
    "--shingle-words": {"type": int, "default": 5, "help": "words per shingle"},
    "--threshold": {
        "type": float,
        "default": 0.8,
        "help": "the least similarity of a link",
    },
    "--weights": {
        "required": True,
        "help": "a CSV file with the columns source and weight",
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "the mix's words per word of the input",
    },
    "--max-copies": {
        "type": int,
        "default": presets.MAX_COPIES,
        "help": "per document",
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--by-word": {
        "action": "store_true",
        "help": "encode each word once; for BPE with word ends",
    },
    "--end-id": {"type": int, "help": "the token that follows each document"},
    "--pad-id": {"type": int, "default": 0, "help": "the token that fills a sequence"},
    "--length": {
        "type": int,
        "default": presets.SEQUENCE_TOKENS,
        "help": "tokens per sequence",
    },
    "--shards": {
        "type": int,
        "default": presets.N_SHARDS,
        "help": "the number of shards",
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "archive": (_archive, []),
    "unarchive": (_unarchive, []),
    "extract": (_extract, []),
    "keep-languages": (
        _filter_languages,
        ["--labelled", "--vocabulary", "--languages", "--min-score"],
    ),
    "dedup": (_dedup, []),
    "near-dedup": (_near_dedup, ["--shingle-words", "--threshold"]),
    "scan-secrets": (_scan_secrets, []),
    "fingerprint": (_fingerprint, []),
    "mix": (_mix, ["--weights", "--share", "--max-copies"]),
    "pack": (_pack, ["--tokenizer", "--by-word", "--end-id", "--pad-id", "--length"]),
    "shard": (_shard, ["--shards"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialworth.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("input", help="the table or the archives to read")
        command.add_argument("output", help="a new folder to write")
        for option in options:
            command.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(session_builder("dialworth-corpus").getOrCreate(), args)
