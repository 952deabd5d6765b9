"""Command-line interface with one subcommand per job. Reports are printed as JSON lines."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from corate.evaluation.significance import RESAMPLES
from corate.jobs import from_csv, ingest
from corate.jobs.nightly import DECISIONS, NightlyRefresh
from corate.operators.als import AlsSettings
from corate.operators.jaccard import DEFAULT_THRESHOLD
from corate.operators.lsh import MinHash
from corate.operators.neighbours import DEFAULT_NEIGHBOURS
from corate.queries import accuracy, factors, matrix, neighbourhood, similarity, updates
from corate.session import build_session
from corate.sources.store import Store
from corate.sources.tables import save_table
from corate.streaming.files import INGESTION_AUDIT, start_file_ingest

QUERIES = {
    name: function
    for module in (matrix, similarity, neighbourhood, accuracy, factors, updates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_HELP = {
    "ratings": "rating CSV files: a file, a folder or a pattern",
    "requests": "CSV files of the user-movie pairs to hold out and predict",
    "path": "CSV files: a file, a folder or a pattern",
    "output": "the folder for the job's results",
    "data_dir": "a folder of Parquet tables",
    "store": "the folder of the stored tables",
    "folder": "the folder in which rating CSV files land",
    "night": "a label for this run, such as the date; repeat it to resume",
    "events": "Parquet files: the rating history on the first night, then the day's feed",
    "test_pairs": "Parquet files of the pairs to score the model on",
}

# Job parameters that are dataclasses, built from one CLI option per field.
_SETTINGS_CLASSES = {"lsh": MinHash, "settings": AlsSettings}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and print its report."""
    job, job_kwargs = parse_command(argv)
    result = job(build_session(f"corate {job.__name__}"), **job_kwargs)
    has_report = isinstance(result, from_csv.JobResult)
    report_df = result.report if has_report else result.agg(count("*").alias("n_rows"))
    for row in report_df.collect():
        print(json.dumps(row.asDict()))


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict[str, object]]:
    """Return the job and its keyword arguments (excluding the session), matched by option name."""
    options = _build_parser().parse_args(argv)

    def resolve_arg(name: str) -> object:
        if settings_cls := _SETTINGS_CLASSES.get(name):
            return settings_cls(
                **{
                    field.name: resolve_arg(field.name)
                    for field in fields(settings_cls)
                }
            )
        return getattr(options, name)

    _, *param_names = inspect.signature(options.job).parameters
    return options.job, {name: resolve_arg(name) for name in param_names}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query and write its rows to the result subfolder."""
    query = QUERIES[name]
    query_kwargs = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    return save_table(query(spark, data_dir, **query_kwargs), f"{output}/result")


def run_file_ingest(
    spark: SparkSession, folder: str, store: str, interval: str | None
) -> DataFrame:
    """Ingest each rating CSV file in a folder exactly once."""
    table_store = Store(spark, store)
    start_file_ingest(table_store, folder, interval).awaitTermination()
    return table_store.read(INGESTION_AUDIT)


def run_nightly(
    spark: SparkSession, store: str, night: str, events: str, test_pairs: str
) -> from_csv.JobResult:
    """Merge a day's ratings, retrain, and publish recommendations unless the model regresses."""
    table_store = Store(spark, store)
    NightlyRefresh(
        table_store, night, spark.read.parquet(events), spark.read.parquet(test_pairs)
    ).run()
    decisions_df = table_store.read(DECISIONS)
    return from_csv.JobResult(decisions_df, decisions_df.filter(col("night") == night))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "corate", description="Similar movies and collaborative filtering."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Callable, *positional_args: str) -> ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument in positional_args:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    holdout_args = ("ratings", "requests", "output")
    for lsh_parser in (
        add_command("similar-movies", from_csv.run_similar_movies, "ratings", "output"),
        add_command("item-cf-lsh", from_csv.run_item_cf_lsh, *holdout_args),
    ):
        lsh_parser.add_argument(
            "--threshold", type=float, default=DEFAULT_THRESHOLD, help="least Jaccard"
        )
        _add_settings_arguments(lsh_parser, MinHash)
    user_cf_parser = add_command("user-cf", from_csv.run_user_cf, *holdout_args)
    user_cf_parser.add_argument(
        "-k", type=int, help="neighbours per request, by default all"
    )
    item_cf_parser = add_command("item-cf", from_csv.run_item_cf, "ratings", "requests")
    item_cf_parser.add_argument(
        "output", nargs="?", help="by default a new folder in the shared folder"
    )
    item_cf_parser.add_argument(
        "-k", type=int, default=DEFAULT_NEIGHBOURS, help="neighbours per request"
    )
    _add_settings_arguments(
        add_command("als", from_csv.run_als, *holdout_args), AlsSettings
    )
    add_command("compare", from_csv.run_comparison, *holdout_args)
    add_command("significance", from_csv.run_significance, *holdout_args).add_argument(
        "--resamples", type=int, default=RESAMPLES, help="default %(default)s"
    )
    add_command("blend", from_csv.run_blend, *holdout_args)
    add_command("validate", ingest.validate_files, *holdout_args)
    for load_parser in (
        add_command("load-ratings", ingest.load_ratings, "path", "output"),
        add_command("load-requests", ingest.load_requests, "path", "output"),
    ):
        load_parser.add_argument(
            "--strict", action="store_true", help="fail on any unreadable line"
        )
    add_command("ingest", run_file_ingest, "folder", "store").add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    add_command("nightly", run_nightly, "store", "night", "events", "test_pairs")
    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    for argument in ("data_dir", "output"):
        query_parser.add_argument(argument, help=_ARGUMENT_HELP[argument])
    return parser


def _add_settings_arguments(parser: ArgumentParser, settings_cls: type) -> None:
    for field in fields(settings_cls):
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default %(default)s",
        )
