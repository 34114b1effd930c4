"""Command-line interface for running end-to-end jobs or a single query by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelwire import plans, streaming
from reelwire.operators.pages import SiteProfile
from reelwire.plans.daily import RETRY_DELAY_SECONDS, StepFailedError, run_daily
from reelwire.plans.learning.sentiment import load_scorer
from reelwire.plans.ratings.job import run_from_archives, run_from_files
from reelwire.plans.ratings.similarity import DEFAULT_TARGET, LIST_LENGTH
from reelwire.session import build_session
from reelwire.sources import archives
from reelwire.sources.delimited import LAYOUTS, RejectedLinesError, load_file
from reelwire.sources.sql_table import SqlScoreTable
from reelwire.sources.tables import write_table

log = logging.getLogger("reelwire")


class UsageError(ValueError):
    """Raised for an unknown query or an option that the selected query does not accept."""


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `plans` and `streaming` that require only `spark` and `data_dir`, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), _is_query
            ):
                if function.__module__ == module.name and not name.startswith(
                    ("_", "read_")
                ):
                    queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(options.master)
        options.run(spark, options).show(options.show, truncate=60)
    except (
        FileNotFoundError,
        FileExistsError,
        RejectedLinesError,
        StepFailedError,
        UsageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwire", description="Film-rating reports and company-news scoring."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable[..., DataFrame], summary: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in positional:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="number of result rows to print",
        )
        subparser.set_defaults(run=handler)
        return subparser

    ratings = add_command(
        "ratings",
        _ratings,
        "load the export files and write the reports",
        "input_dir",
        "output_dir",
    )
    ratings.add_argument(
        "--zipped", action="store_true", help="the input folder holds zip archives"
    )

    daily = add_command(
        "daily",
        _daily,
        "run the news job, then the ratings job",
        "data_dir",
        "export_dir",
        "output_dir",
    )
    daily.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )

    load = add_command(
        "load", _load, "load one export file into a typed table", "path", "output_dir"
    )
    load.add_argument(
        "--table", required=True, choices=[layout.table for layout in LAYOUTS]
    )
    load.add_argument("--strict", action="store_true", help="fail on any rejected line")

    unzip = add_command(
        "unzip",
        _unzip,
        "expand a folder of zip archives into a table",
        "archive_dir",
        "output_dir",
    )
    unzip.add_argument(
        "--files",
        metavar="FOLDER",
        help="also write the members as plain files; an absolute path",
    )

    query = add_command(
        "run", _query, "run one query over a folder of tables", "name", "data_dir"
    )
    query.add_argument(
        "output_dir",
        nargs="?",
        help="where outputs and state are kept; by default they are discarded",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    for subparser in (ratings, daily):
        subparser.add_argument(
            "--title", default=DEFAULT_TARGET, help="the title to find similar ones for"
        )
        subparser.add_argument(
            "--length", type=int, default=LIST_LENGTH, help="number of similar titles"
        )
    for subparser in (daily, query):
        subparser.add_argument(
            "--profiles",
            type=Path,
            help="a JSON list of site profiles to replace the built-in ones",
        )
        subparser.add_argument(
            "--model",
            help="a saved sentiment model to score with instead of the placeholder",
        )
        subparser.add_argument(
            "--database",
            type=Path,
            help="a JSON file with the url, name and properties of a score table",
        )
    return parser


def _ratings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    run_job = run_from_archives if options.zipped else run_from_files
    return run_job(
        spark,
        options.input_dir,
        options.output_dir,
        target=options.title,
        k=options.length,
    ).overview()


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    directories = options.data_dir, options.export_dir, options.output_dir
    settings = {
        "target": options.title,
        "k": options.length,
        "retry_delay": options.retry_delay,
    }
    return run_daily(
        spark, *directories, **settings, **_get_news_settings(spark, options)
    ).row_counts()


def _get_news_settings(spark: SparkSession, options: argparse.Namespace) -> dict:
    settings = {}
    if options.profiles:
        settings["profiles"] = [
            SiteProfile(**profile)
            for profile in json.loads(options.profiles.read_text())
        ]
    if options.model:
        settings["scorer"] = load_scorer(spark, options.model)
    if options.database:
        settings["table"] = SqlScoreTable(
            spark, **json.loads(options.database.read_text())
        )
    return settings


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layout = next(layout for layout in LAYOUTS if layout.table == options.table)
    return load_file(
        spark, options.path, layout, options.output_dir, options.strict
    ).rows


def _unzip(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    members_df = archives.unzip(
        archives.read_archives(spark, options.archive_dir),
        "archive",
        options.output_dir,
    )
    if options.files:
        archives.write_member_files(members_df, "archive", options.files)
    return members_df.drop("member_bytes")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = discover_queries().get(options.name)
    if query is None:
        raise UsageError(
            f"There is no query called {options.name}; see `reelwire list`."
        )
    parameters = inspect.signature(query).parameters
    query_kwargs = _get_news_settings(spark, options)
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        is_number_or_bool = name in parameters and isinstance(
            parameters[name].default, int | float
        )
        query_kwargs[name] = json.loads(raw_value) if is_number_or_bool else raw_value
    if unknown_params := query_kwargs.keys() - parameters.keys():
        raise UsageError(
            f"{options.name} does not take: {', '.join(sorted(unknown_params))}"
        )

    if "output_dir" in parameters:
        return query(spark, options.data_dir, options.output_dir, **query_kwargs)
    result_df = query(spark, options.data_dir, **query_kwargs)
    return (
        write_table(result_df, f"{options.output_dir}/{options.name}")
        if options.output_dir
        else result_df
    )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
