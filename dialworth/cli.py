"""Command-line interface. Run ``python -m dialworth JOB --help`` for details on each job."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dialworth import queries
from dialworth.operators.profile import profile
from dialworth.plans import scoring
from dialworth.plans.catalog import publish_catalog
from dialworth.plans.ingest import ingest_exports, load_export_folder
from dialworth.plans.study import run_study
from dialworth.plans.training import (
    load_price_model,
    train_on_found_features,
    train_price_model,
)
from dialworth.schemas import NUMERIC_COLUMNS
from dialworth.session import session_builder
from dialworth.sources.csv_exports import read_lines
from dialworth.sources.published import publish_tables
from dialworth.sources.tables import read_table, stream_table
from dialworth.streaming.exports import start_cleaning, start_loading
from dialworth.streaming.profile import start_profiling
from dialworth.streaming.requests import start_answering, start_counting_outcomes

Job = Callable[[SparkSession, argparse.Namespace], None]

_CLI_OPTIONS = {
    "name": {"help": "the query to run"},
    "--data": {"required": True, "help": "folder that holds the Parquet tables"},
    "--csv": {"required": True, "help": "folder of CSV files"},
    "--table": {"required": True, "help": "path of any Parquet table"},
    "--key": {"required": True, "help": "column that orders the rows"},
    "--target": {"help": "column to report shares and means for"},
    "--plots": {
        "action": "store_true",
        "help": "add the data for histograms and densities",
    },
    "--model": {"required": True, "help": "location of the price model"},
    "--output": {"required": True, "help": "location of the results"},
    "--checkpoint": {
        "required": True,
        "help": "folder for the stream's progress and state",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 minute"; else stop when done'
    },
}
_EXPORT_SOURCE_OPTION = "--csv or --data"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, folder)`` functions in :mod:`dialworth.queries`, by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def _read_export_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_lines(spark, args.csv)
    return read_table(spark, args.data, "listing_lines")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into a typed table and quarantine unreadable lines."""
    ingest_exports(_read_export_lines(spark, args), args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files by header name, setting unfit files and unreadable records aside."""
    load_export_folder(spark, args.csv, args.output)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile any table."""
    df = spark.read.parquet(args.table)
    reports = profile(df, args.key, args.target, with_distributions=args.plots)
    publish_tables(spark, reports, args.output)


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile CSV exports, compare five regressors, tune a booster and rank its features."""
    run_study(_read_export_lines(spark, args), args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the production price model on CSV exports and save it."""
    train_price_model(_read_export_lines(spark, args), args.model)


def _train_found(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the price model on whatever text columns the CSV files hold, and save it."""
    train_on_found_features(spark, args.csv, args.model)


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer every logged pricing request with a line of JSON."""
    scoring.publish_answers(
        read_table(spark, args.data, "price_requests"), args.model, args.output
    )


def _estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price every entry of the estimator app."""
    model = load_price_model(spark, args.model)
    estimates_df = scoring.estimate_entries(
        read_table(spark, args.data, "app_entries"), model
    )
    publish_tables(spark, {"estimates": estimates_df}, args.output)


def _submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work out what each web form submission shows its visitor."""
    model = load_price_model(spark, args.model)
    results_df = scoring.submit_forms(read_table(spark, args.data, "web_forms"), model)
    publish_tables(spark, {"form_results": results_df}, args.output)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test the saved model on the priced listings."""
    model = load_price_model(spark, args.model)
    metrics_df = scoring.evaluate_by_segment(
        read_table(spark, args.data, "listings"), model
    )
    publish_tables(spark, {"evaluation": metrics_df}, args.output)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the brand page's menu and cards."""
    cards_df = read_table(spark, args.data, "brand_catalog")
    publish_catalog(
        cards_df, read_table(spark, args.data, "brand_categories"), args.output
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named query and publish its result under that name."""
    publish_tables(
        spark, {args.name: discover_queries()[args.name](spark, args.data)}, args.output
    )


def _stream_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse and rule-check the lines of CSV exports as they arrive."""
    lines_df = stream_table(spark, args.data, "listing_lines")
    start_cleaning(
        lines_df, args.output, args.checkpoint, args.every
    ).awaitTermination()


def _stream_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse and rule-check CSV files as they land in a folder."""
    start_loading(
        spark, args.csv, args.output, args.checkpoint, args.every
    ).awaitTermination()


def _stream_answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer pricing requests as they arrive."""
    requests_df = stream_table(spark, args.data, "price_requests")
    start_answering(
        requests_df, args.model, args.output, args.checkpoint, args.every
    ).awaitTermination()


def _stream_outcomes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep hourly counts of accepted and rejected requests."""
    requests_df = stream_table(spark, args.data, "price_requests")
    start_counting_outcomes(
        requests_df, args.output, args.checkpoint, args.every
    ).awaitTermination()


def _stream_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the numeric profile of the listings current."""
    listings_df = stream_table(spark, args.data, "listings")
    query = start_profiling(
        listings_df, NUMERIC_COLUMNS, args.output, args.checkpoint, args.every
    )
    query.awaitTermination()


_STREAMING_OPTIONS = ("--output", "--checkpoint", "--every")
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {
    "ingest": (_ingest, [_EXPORT_SOURCE_OPTION, "--output"]),
    "load": (_load, ["--csv", "--output"]),
    "profile": (_profile, ["--table", "--key", "--target", "--plots", "--output"]),
    "study": (_study, [_EXPORT_SOURCE_OPTION, "--output"]),
    "train": (_train, [_EXPORT_SOURCE_OPTION, "--model"]),
    "train-found": (_train_found, ["--csv", "--model"]),
    "answer": (_answer, ["--data", "--model", "--output"]),
    "estimate": (_estimate, ["--data", "--model", "--output"]),
    "submit": (_submit, ["--data", "--model", "--output"]),
    "evaluate": (_evaluate, ["--data", "--model", "--output"]),
    "catalog": (_catalog, ["--data", "--output"]),
    "query": (_query, ["name", "--data", "--output"]),
    "stream-clean": (_stream_clean, ["--data", *_STREAMING_OPTIONS]),
    "stream-load": (_stream_load, ["--csv", *_STREAMING_OPTIONS]),
    "stream-answer": (_stream_answer, ["--data", "--model", *_STREAMING_OPTIONS]),
    "stream-outcomes": (_stream_outcomes, ["--data", *_STREAMING_OPTIONS]),
    "stream-profile": (_stream_profile, ["--data", *_STREAMING_OPTIONS]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialworth", description="Clean, study and price watches."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            if option == _EXPORT_SOURCE_OPTION:
                source_group = command.add_mutually_exclusive_group(required=True)
                source_group.add_argument(
                    "--csv", help="file, folder or pattern of CSV exports"
                )
                source_group.add_argument(
                    "--data", help="folder that holds the table listing_lines"
                )
            elif option == "name":
                names = sorted(discover_queries())
                command.add_argument(
                    option, choices=names, metavar="NAME", **_CLI_OPTIONS[option]
                )
            else:
                command.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(session_builder().getOrCreate(), args)
