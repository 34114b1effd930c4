"""Zip archive extraction on the executors.

Each archive is a row with either inline `zip_bytes` or a file `location`. Files are opened and streamed by the task
that extracts them, so there is no archive size limit. Archive bytes are never shuffled.

Extraction is atomic per archive. If an archive is empty, truncated or not a zip, or if any member is encrypted, fails
its checksum or would produce a value larger than `MAX_VALUE_BYTES`, it yields a single row with `problem` set and does
not fail the job. Storage errors do fail the task, so that Spark retries it.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwire.operators.joins import prefilter_by_bitmap
from reelwire.scratch import materialize
from reelwire.sources import filesystem
from reelwire.sources.delimited import LAYOUTS
from reelwire.sources.tables import quarantine, write_table
from reelwire.sources.task_files import (
    StorageError,
    list_files,
    resolve_location,
    open_file,
)
from reelwire.sources.text_formats import safe_name

# Large export files are split into chunks of about this size, so their lines can be processed in parallel.
CHUNK_BYTES = 1 << 18
# Each `unzip` member or export file line is a single column value. Spark cannot hold a 2 GiB value, and keeps
# several copies of each value while writing.
MAX_VALUE_BYTES = 256 << 20
_BATCH_BYTES = 16 << 20
# Rows are buffered until the whole archive is validated. Archives that exceed this limit are read twice instead.
_MAX_BUFFERED_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 256

_EXPORT_FILES = frozenset(layout.file_name for layout in LAYOUTS)

# Yields (row, size in bytes) pairs for an archive, reading every member in full to verify its checksum.
_Reader = Callable[[zipfile.ZipFile], Iterator[tuple[dict, int]]]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files in `folder`, regardless of name, as `archive` (the path) and `location`."""
    return list_files(spark, folder).withColumnRenamed("path", "archive")


def unzip(
    archives: DataFrame,
    key: str,
    output_dir: str,
    max_member_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Write one row per file member to `members/`, and record unreadable archives under `quarantine/`.

    The `key` column uniquely identifies an archive. Member names are stored as data and never used in paths, so names
    like `../x` cannot cause path traversal. Returns `key`, `member_pos`, `member`, `size_bytes` and `member_bytes`.
    """
    schema = "member_pos INT, member STRING, size_bytes BIGINT, member_bytes BINARY"
    extract = partial(
        _extract_archives,
        key=key,
        read=partial(_read_members, max_bytes=max_member_bytes),
        columns=schema,
    )
    members = write_table(
        extract(archives).where("problem IS NULL").drop("problem"),
        f"{output_dir}/members",
    )
    # Rereading the few archives that produced no members is cheaper than writing all members twice.
    unmatched = archives.select(key).join(
        members.where("member_pos = 1"), key, "left_anti"
    )
    unreadable = (
        extract(prefilter_by_bitmap(archives, unmatched, key))
        .select(key, "problem")
        .where("problem IS NOT NULL")
    )
    quarantine(unreadable, f"{output_dir}/quarantine/archives", "unreadable archives")
    return members


def write_member_files(members: DataFrame, key: str, folder: str) -> None:
    """Write the output of `unzip` as plain files at `<archive>/<member_pos>/<member>` for use by other tools.

    Member paths are preserved, except for components that would allow path traversal.
    """
    fs, root = resolve_location(filesystem.qualify_path(members.sparkSession, folder))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = [
                    part
                    for part in re.split(r"[/\\\0]", row["member"])
                    if part.strip(".")
                ]
                path = "/".join(
                    [
                        root,
                        safe_name(str(row[key])),
                        str(row["member_pos"]),
                        *(parts or ["member"]),
                    ]
                )
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(row["member_bytes"])
            yield batch.select(["member_pos"])

    members.mapInArrow(write_batches, "member_pos INT").write.format("noop").mode(
        "append"
    ).save()


class ExtractedArchives(NamedTuple):
    """Extraction results. Archives with identical content are extracted once, under their smallest key."""

    digests: DataFrame  # the key and archive_sha256 of every archive
    pieces: DataFrame  # the key, archive_sha256, and either file_name and lines or a problem

    def lines(self) -> DataFrame:
        """Return one row per export file line, with `file_name` and `line_bytes`."""
        return self.pieces.withColumn("line_bytes", F.explode("lines")).drop(
            "lines", "problem"
        )

    def quarantine_unreadable(self, path: str) -> int:
        """Quarantine every unreadable archive, including duplicates, since each must be fetched again."""
        errors = self.pieces.select("archive_sha256", "problem").dropna()
        return quarantine(
            self.digests.join(errors, "archive_sha256"), path, "unreadable archives"
        )


def extract_export_archives(
    archives: DataFrame, key: str, known: Callable[[DataFrame], DataFrame] | None = None
) -> ExtractedArchives:
    """Extract export files at any depth in the archives, skipping archives whose `archive_sha256` is already known.

    `known` takes the materialized digests and returns those to skip. Deduplication groups only the digests, so a
    heavily duplicated download does not cause skew.
    """
    digests = materialize(
        archives.select(key, _digest(archives).alias("archive_sha256"))
    )
    new_keys = digests.groupBy("archive_sha256").agg(F.min(key).alias(key))
    new_keys = materialize(
        new_keys.join(known(digests), "archive_sha256", "left_anti")
        if known
        else new_keys
    )
    columns = "archive_sha256 STRING, file_name STRING, lines ARRAY<BINARY>"
    chunks = materialize(
        _extract_archives(
            prefilter_by_bitmap(archives, new_keys, key), key, _pieces, columns
        )
    )
    # Anti-join the prefilter's few false positives instead of joining all new keys, to avoid shuffling the lines.
    extra_keys = materialize(
        chunks.select(key).distinct().join(new_keys, key, "left_anti")
    )
    return ExtractedArchives(
        digests,
        chunks if extra_keys.isEmpty() else chunks.join(extra_keys, key, "left_anti"),
    )


def _open(source: str | bytes | None) -> BinaryIO:
    return open_file(source) if isinstance(source, str) else io.BytesIO(source or b"")


def _sha256(source: str | bytes | None) -> str:
    with _open(source) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _digest(archives: DataFrame) -> Column:
    if "zip_bytes" in archives.columns:
        return F.sha2(F.coalesce("zip_bytes", F.lit(b"")), 256)
    return F.arrow_udf(
        lambda paths: pa.array(map(_sha256, paths.to_pylist()), pa.string()), "string"
    )("location")


def _extract_archives(
    archives: DataFrame, key: str, read: _Reader, columns: str
) -> DataFrame:
    sources = archives.select(
        key, "zip_bytes" if "zip_bytes" in archives.columns else "location"
    )
    schema = StructType(
        [archives.schema[key], *StructType.fromDDL(f"{columns}, problem STRING")]
    )
    return sources.mapInArrow(
        partial(_extract_batches, read=read, schema=to_arrow_schema(schema)), schema
    )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], read: _Reader, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for key, source in zip(*batch.to_pydict().values()):
            archive_fields = {schema.names[0]: key}
            if "archive_sha256" in schema.names:
                archive_fields["archive_sha256"] = _sha256(source)
            for row, size in _extract_archive(source, read):
                buffered_rows.append(archive_fields | row)
                buffered_bytes += size + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _extract_archive(
    source: str | bytes | None, read: _Reader
) -> Iterator[tuple[dict, int]]:
    with _open(source) as file:
        buffered_rows, n_bytes = [], 0
        try:
            archive = zipfile.ZipFile(file)
            for row, size in read(archive):
                n_bytes += size + _ROW_OVERHEAD_BYTES
                if n_bytes <= _MAX_BUFFERED_BYTES:
                    buffered_rows.append((row, size))
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            # Each compression codec raises its own exception types for corrupt data.
            yield {"problem": f"{type(error).__name__}: {error}"}, 0
        else:
            yield from (
                buffered_rows if n_bytes <= _MAX_BUFFERED_BYTES else read(archive)
            )


def _verify_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with archive.open(entry) as member:
        while member.read(CHUNK_BYTES):
            pass


def _read_members(
    archive: zipfile.ZipFile, max_bytes: int
) -> Iterator[tuple[dict, int]]:
    position = 0
    for entry in archive.infolist():
        name = entry.orig_filename
        if name.endswith("/"):
            _verify_member(archive, entry)
            continue
        if entry.file_size > max_bytes:
            raise ValueError(
                f"{name} has {entry.file_size} bytes, more than the {max_bytes} that one row may hold"
            )
        position, data = position + 1, archive.read(entry)
        yield {
            "member_pos": position,
            "member": name,
            "size_bytes": len(data),
            "member_bytes": data,
        }, len(data)


def _pieces(archive: zipfile.ZipFile) -> Iterator[tuple[dict, int]]:
    for entry in archive.infolist():
        file_name = entry.orig_filename.rpartition("/")[2]
        if file_name not in _EXPORT_FILES:
            _verify_member(archive, entry)
            continue
        if not entry.file_size:
            yield {"file_name": file_name, "lines": []}, 0
        with archive.open(entry) as member:
            while chunk := member.read(CHUNK_BYTES) + member.readline(MAX_VALUE_BYTES):
                if len(chunk) == CHUNK_BYTES + MAX_VALUE_BYTES:
                    raise ValueError(
                        f"{entry.orig_filename} has a line of more than {MAX_VALUE_BYTES} bytes"
                    )
                yield {
                    "file_name": file_name,
                    "lines": chunk.removesuffix(b"\n").split(b"\n"),
                }, len(chunk)
