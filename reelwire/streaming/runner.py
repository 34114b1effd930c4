"""Helpers for streaming a table's new files and running a query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelwire.scratch import scratch_scope
from reelwire.sources import filesystem
from reelwire.sources.keyed_table import KeyedTable
from reelwire.sources.tables import SCHEMAS, table_path

# Maximum files per micro-batch. A larger backlog is split into batches that are committed separately.
FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's files as a stream, in arrival order. Files must be immutable once written."""
    path = table_path(data_dir, table_name)
    filesystem.require_paths(spark, path)
    # With the default maxFileAge, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source accepts a directory or a glob pattern, but not a plain path to a single file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch in which it first arrives.

    Streaming `distinct` shuffles all duplicates of a row to one task, so rows are first deduplicated map-side.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_within_batches, stream_df.schema).distinct()


def process_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available input not yet recorded in `checkpoint_dir`, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call `handler` with each new micro-batch and its ID. For aggregations, a batch contains only updated groups."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, batch_id)

    process_available(
        stream_df.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        checkpoint_dir,
    )


def add_to_totals(table: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add a batch's materialized `increments` to the running totals in `table`. Replayed batches are ignored."""
    keys = list(table.keys)
    current_totals = table.matching(increments)
    sum_exprs = (
        F.sum(name).alias(name) for name in current_totals.columns if name not in keys
    )
    table.merge(
        current_totals.unionByName(increments).groupBy(*keys).agg(*sum_exprs), batch_id
    )
