"""Command-line interface for running a corpus operator on a directory of tables and writing its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelwire.llm import queries
from reelwire.session import build_session
from reelwire.sources.tables import write_table

COMMANDS = (
    queries.page_texts,
    queries.archived_pages,
    queries.document_languages,
    queries.quality_verdicts,
    queries.document_likelihoods,
    queries.document_licences,
    queries.document_secrets,
    queries.benchmark_overlap,
    queries.near_duplicate_classes,
    queries.document_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    writes_files = "output_dir" in inspect.signature(options.query).parameters
    result_df = options.query(
        spark,
        options.data_dir,
        **({"output_dir": options.output_dir} if writes_files else {}),
    )
    output_path = f"{options.output_dir}/{options.query.__name__}"
    print(f"Wrote {write_table(result_df, output_path).count()} rows to {output_path}.")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reelwire.llm", description="Examine a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with the documents, pages and benchmark tables"
        )
        subparser.add_argument(
            "output_dir", help="the result is written there under the query's name"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.set_defaults(query=query)
    return parser
