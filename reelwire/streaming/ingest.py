"""Incremental ingestion of zip archives into the typed user, rating and movie tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.archives import extract_export_archives
from reelwire.sources.delimited import (
    LAYOUTS,
    is_accepted,
    is_rejected,
    lines_of,
    load_lines,
)
from reelwire.sources.keyed_table import KeyedTable
from reelwire.streaming.runner import FILES_PER_BATCH, for_each_batch, stream_table


def count_export_lines(chunks: DataFrame) -> DataFrame:
    """Count loaded and rejected lines per archive and export file, including empty files."""
    lines = chunks.filter("file_name IS NOT NULL").withColumn(
        "line_bytes", F.explode_outer("lines")
    )
    loaded, rejected = (
        F.coalesce(
            *(
                F.when(F.col("file_name") == layout.file_name, predicate(layout))
                for layout in LAYOUTS
            )
        )
        for predicate in (is_accepted, is_rejected)
    )
    return lines.groupBy("archive_sha256", "file_name").agg(
        F.count_if(loaded).alias("n_loaded"), F.count_if(rejected).alias("n_rejected")
    )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the rows of each new archive to the typed tables and return the ingestion ledger.

    The ledger is keyed by content hash, so an archive redelivered under another name is skipped. Each batch writes its
    own partition and commits to the ledger last; a replayed batch overwrites the same partition.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/archive_ingest"
    schema = (
        "archive_sha256 STRING, file_name STRING, n_loaded BIGINT, n_rejected BIGINT"
    )
    ledger = KeyedTable(
        spark,
        f"{folder}/ledger",
        schema,
        ["archive_sha256", "file_name"],
        ["archive_sha256"],
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        extracted = extract_export_archives(
            batch, "archive_id", known=partial(ledger.matching, before=batch_id)
        )
        lines = extracted.lines()
        partition = f"/batch={batch_id}"
        counts, *_ = run_concurrently(
            spark,
            partial(materialize, count_export_lines(extracted.pieces)),
            partial(
                extracted.quarantine_unreadable,
                f"{folder}/quarantine/archives{partition}",
            ),
            *(
                partial(
                    load_lines,
                    lines_of(lines, layout),
                    layout,
                    folder,
                    partition=partition,
                )
                for layout in LAYOUTS
            ),
        )
        ledger.merge(counts, batch_id)

    for_each_batch(
        stream_table(spark, data_dir, "export_archives", files_per_batch),
        f"{folder}/checkpoint",
        ingest,
    )
    return ledger.read()
