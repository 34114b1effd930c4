"""A Parquet table with one row per key and atomic upserts.

Plain Parquet has no `MERGE`, and rewriting a large table for every small batch is wasteful. Instead, each merge writes
only the changed rows to a new folder, then creates an empty commit marker of the same name under `_commits`. Readers
only scan committed folders, so they never see a partial merge. A single writer is assumed, and nothing is ever deleted.

The cost of a batch scales with its size. Rows are sorted by hash bucket, so a lookup skips the Parquet pages of all
other buckets. When there are too many folders, the newest are compacted into one. Compaction is size-tiered: an older
folder is included only once the newer ones reach a significant fraction of its size.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwire.operators.grouping import last_per_key
from reelwire.sources import filesystem
from reelwire.sources.tables import write_table

COMPACT_AFTER = 12

# A folder is compacted with the newer ones unless it is at least this many times their combined size.
_COMPACTION_RATIO = 4
# Changing the bucket count breaks lookups in existing tables.
_N_BUCKETS = 1024


class _Commit(NamedTuple):
    """A folder with the changes from `span` versions ending at `version`. If versions tie, the larger span is used."""

    version: int
    span: int
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at `path`. Key columns must be non-null. `matching` joins on `lookup_by`, defaulting to `keys`."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    lookup_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._commits())

    def next_version(self) -> int:
        return _next_version(self._commits())

    def read(
        self, before: int | None = None, *, new_since: int | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the one preceding version `before`. Later merges do not affect the result.

        If `new_since` is set, an `is_new` column flags keys that did not exist just before that version. The result is
        then partitioned by key, so joining on the keys does not shuffle it again.
        """
        commits = self._commits(before)
        return (
            self._read(commits)
            if new_since is None
            else self._read_marking_new(commits, new_since)
        )

    def matching(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but semi-joined on the lookup columns with `lookup_keys`, which should be materialized."""
        commits = self._commits(before)
        if not commits:
            return self._read(commits)
        buckets = lookup_keys.select(self._bucket()).distinct().toArrow()[0].to_pylist()
        condition = f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        return self._read(commits, condition).join(
            lookup_keys, list(self.lookup_by or self.keys), "left_semi"
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`."""
        version = _next_version(self._commits())
        self._commit(rows, version, span=version + 1)

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows` into the table. Keys must be unique within `rows`.

        Streaming jobs pass their batch ID as `version`, so an already committed batch is skipped on replay.
        """
        commits = self._commits()
        if version is None:
            version = _next_version(commits)
        elif version < _next_version(commits):
            return
        self._commit(rows, version, span=1 if commits else version + 1)
        if len(commits := self._commits()) > COMPACT_AFTER:
            self._fold(commits)

    def replaced_paths(self) -> list[str]:
        """Return obsolete commit markers, then their data folders. These can be deleted once no reader is using them.

        They are not needed to read the current snapshot or to replay a stream's last batch.
        """
        commits = self._commits()
        retained = {
            commit.name
            for commit in commits + self._commits(before=_next_version(commits) - 1)
        }
        latest_name = commits[-1].name if commits else ""
        obsolete = [
            name
            for name in self._markers()
            if name not in retained and name < latest_name
        ]
        return [
            f"{self.path}/{prefix}{name}"
            for prefix in ("_commits/", "")
            for name in obsolete
        ]

    def _bucket(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        columns = (
            F.col(name).cast(schema[name].dataType)
            for name in self.lookup_by or self.keys
        )
        return F.pmod(F.hash(*columns), F.lit(_N_BUCKETS))

    def _markers(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.path}/_commits")

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """Return the commits that make up the snapshot, oldest first."""
        active: list[_Commit] = []
        for name in reversed(self._markers()):
            version, span = map(int, name.split("-")[:2])
            if before is None or version < before:
                active.insert(0, _Commit(version, span, name))
                before = version - span + 1
                if not before:
                    break
        return active

    def _read(self, commits: list[_Commit], condition: str = "true") -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _bucket INT")
        scans = [
            reader.parquet(f"{self.path}/{commit.name}") for commit in commits
        ] or [reader.parquet()]
        base, *deltas = (scan.filter(condition).drop("_bucket") for scan in scans)
        if len(deltas) > 1:
            numbered = (
                delta.withColumn("_order", F.lit(order))
                for order, delta in enumerate(deltas)
            )
            deltas = [
                last_per_key(
                    reduce(DataFrame.union, numbered), self.keys, ["_order"]
                ).drop("_order")
            ]
        if not deltas:
            return base
        return (
            base.join(deltas[0], list(self.keys), "left_anti")
            .select(*base.columns)
            .unionByName(deltas[0])
        )

    def _read_marking_new(self, commits: list[_Commit], since: int) -> DataFrame:
        """Read with `is_new`, scanning each folder once. Keys are unique per folder, which bounds the window size."""
        if not commits:
            return self._read(commits).withColumn("is_new", F.lit(True))
        # Compaction loses the version at which a key was inserted, so also scan the earlier snapshot's commits.
        commits_to_scan = sorted({*self._commits(since), *commits})
        scans = (
            self._read([commit]).withColumn("_version", F.lit(commit.version))
            for commit in commits_to_scan
        )
        version = F.col("_version")
        base_version = commits[0].version
        key_window = Window.partitionBy(*self.keys)
        is_latest = (version == F.max(version).over(key_window)) & (
            version >= base_version
        )
        # Match the anti-join in `_read`: base rows with a null key are never overwritten.
        is_null_key_in_base = (version == base_version) & F.array_contains(
            F.array(*map(F.isnull, self.keys)), True
        )
        flags = {
            "_current": is_latest | is_null_key_in_base,
            "is_new": F.min(version).over(key_window) >= since,
        }
        return (
            reduce(DataFrame.union, scans)
            .withColumns(flags)
            .filter("_current")
            .drop("_version", "_current")
        )

    def _fold(self, commits: list[_Commit]) -> None:
        sizes = [
            filesystem.total_bytes(self.spark, f"{self.path}/{commit.name}")
            for commit in commits
        ]
        start = len(commits) - 2
        while start and sizes[start - 1] < _COMPACTION_RATIO * sum(sizes[start:]):
            start -= 1
        version = commits[-1].version
        first_commit = commits[start]
        compacted = self._read(commits[start:]).repartition(self._bucket())
        self._commit(
            compacted, version, span=version - first_commit.version + first_commit.span
        )

    def _commit(self, rows: DataFrame, version: int, span: int) -> None:
        name = f"{version:010d}-{span:010d}-{uuid.uuid4().hex}"
        rows = rows.to(StructType.fromDDL(self.schema)).withColumn(
            "_bucket", self._bucket()
        )
        written = write_table(
            rows.sortWithinPartitions("_bucket"), f"{self.path}/{name}"
        )
        if span > version or not written.isEmpty():
            filesystem.create_marker(self.spark, f"{self.path}/_commits/{name}")


def _next_version(commits: list[_Commit]) -> int:
    return commits[-1].version + 1 if commits else 0
