"""Executor-side file listing and reading on any storage that Arrow supports: mounted disks, HDFS, S3 and others.

Spark's built-in file source skips empty files and names that start with `_` or `.`, and fails on files over 2 GB.
Download folders contain all of these, and every file must be either loaded or reported.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.scratch import materialize
from reelwire.sources import filesystem

# Success markers and checksum files that Hadoop and Spark write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "location": pa.string(), "is_folder": pa.bool_()}
)
_BUFFER_BYTES = 1 << 20
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class StorageError(RuntimeError):
    """An I/O failure while reading a file. It does not imply that the file is corrupt."""


def resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path. File system connections are cached."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{quote(authority, ':@')}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    fs, base_path = _filesystem_cache[root_uri]
    return fs, base_path.rstrip("/") + path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and qualified `location` of each file at or under `path`, listed breadth-first on executors."""
    filesystem.require_paths(spark, path)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = spark.range(1, numPartitions=1).select(
        F.lit(filesystem.qualify_path(spark, path))
    )
    levels = []
    while not levels or not folders.isEmpty():
        to_list = folders.repartition(n_tasks) if levels else folders
        levels.append(
            materialize(
                to_list.mapInArrow(
                    _list_entries, "path STRING, location STRING, is_folder BOOLEAN"
                )
            )
        )
        folders = levels[-1].filter("is_folder").select("location")
    # Each row represents a whole file, so Spark must not coalesce these partitions based on their size.
    return (
        reduce(DataFrame.union, levels)
        .filter("NOT is_folder")
        .drop("is_folder")
        .repartition(n_tasks, "location")
    )


def open_file(location: str) -> io.BufferedReader:
    """Open a seekable stream. Read failures raise `StorageError`, so parsers cannot mistake them for corrupt data."""
    fs, path = resolve_location(location)
    return io.BufferedReader(_StoredFile(fs.open_input_file(path)), _BUFFER_BYTES)


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location in (
        location for batch in batches for location in batch[0].to_pylist()
    ):
        fs, path = resolve_location(location)
        file_info = fs.get_file_info(path)
        entries = (
            [file_info] if file_info.is_file else fs.get_file_info(FileSelector(path))
        )
        entries = [
            entry
            for entry in entries
            if not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        columns = (
            [entry.path for entry in entries],
            [location + entry.path.removeprefix(path) for entry in entries],
            [entry.type == FileType.Directory for entry in entries],
        )
        yield pa.record_batch(list(columns), schema=_ENTRY_SCHEMA)


class _StoredFile(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Cannot seek to before the start of the file.")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        try:
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()
