"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are reused or feed an iterative computation are materialized there as Parquet. This truncates their
lineage, lets them survive executor loss, and gives Spark accurate size statistics for choosing broadcast joins.
Each application uses its own scratch folder, which is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwire.sources.filesystem import OwnedFolder
from reelwire.sources.tables import write_table

_folders: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[str] = ContextVar("scratch_scope", default="")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to the temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path inside this application's scratch folder."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folders:
            folder = OwnedFolder(spark, get_shared_folder(spark), "reelwire")
            folder.remove_at_exit()
            _folders[app_id] = folder.path
    return _scope.get() or _folders[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in a long-running stream."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "reelwire")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a scratch path for callers that only need the job's returned DataFrame."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back. Counting the result reads only Parquet footers."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(compute(), path)


def make_iteration_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that deletes the previous iteration's output after each write."""
    folders: list[OwnedFolder] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folders.append(
            OwnedFolder(
                rows.sparkSession, _get_scratch_folder(rows.sparkSession), "pass"
            )
        )
        materialized = write_table(rows, folders[-1].path)
        if len(folders) > 1:
            folders.pop(0).remove()
        return materialized

    return materialize_iteration
