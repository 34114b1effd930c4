"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage that Spark supports."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Matches names that are not hidden and do not start with `part-`.
_NON_SPARK_FILES_GLOB = "{[^p_.]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return the entries in `folder` that match `pattern`. Glob metacharacters in `folder` are escaped."""
    fs, glob_path = _resolve_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return fs.globStatus(glob_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all `paths` exist, raising a `FileNotFoundError` that lists any missing ones."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves it to."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder` (empty if missing), fetched in bulk to avoid one JVM call per entry."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def publish(rows: DataFrame, folder: str, file_format: str, **options) -> None:
    """Write `rows` to `folder` with the given Spark file format and writer options, without deleting any data.

    Previous output stays in place until the new write completes, then moves to a sibling `_history` folder. Raises
    `FileExistsError` if `folder` contains anything but Spark output, so a mistyped path cannot replace unrelated data.
    """
    spark = rows.sparkSession
    writer = rows.write.mode("append").format(file_format).options(**options)
    if not list_names(spark, folder):
        writer.save(folder)
        return
    if is_file(spark, folder) or _glob(spark, folder, _NON_SPARK_FILES_GLOB):
        raise FileExistsError(
            f"{folder} is not the output of an earlier run and will not be replaced."
        )
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    history_path = f"{parent}/_history/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    writer.save(f"{history_path}-next")
    _rename(spark, folder, history_path)
    _rename(spark, f"{history_path}-next", folder)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of the part files in `folder` from `old` to `new` to reflect their actual format."""
    for entry in _glob(spark, folder, f"part-*{old}"):
        source = entry.getPath().toString()
        _rename(spark, source, source.removesuffix(old) + new)


class OwnedFolder:
    """A new, uniquely named folder under `parent`. Cleanup deletes only this folder, never the parent."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._system, hadoop_path = _resolve_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._location = self._system.makeQualified(hadoop_path)
        self._system.mkdirs(self._location)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
