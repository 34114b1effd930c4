"""Partition overlapping candidate groups into tiles: bounded work units that cover every candidate pair exactly once.

A set's primary group (`home`) is its largest. Primary groups linked by a shared group form a partition (`district`),
which is hashed into buckets of bounded size (`cell`). A tile is a pair of buckets from the same partition or from
partitions that share a group. Each set is in one bucket, so each pair is in one tile. A skewed group is spread over
many tasks, while a long chain of small groups is not merged into one oversized partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwire.scratch import materialize

# Every set counts as at least this many shingles, which bounds a bucket's set count as well as its size in bytes.
_MIN_LOAD = 500


class PartitionLayout(NamedTuple):
    residents: DataFrame  # Set-to-partition assignments: id, text_hash, n_copies, load, district, n_cells
    meetings: DataFrame  # Group-to-partition links: group, district, n_cells, core
    cell_shingles: int

    def cells(self) -> DataFrame:
        """Assign each set to a hash bucket (`cell`) within its partition."""
        bucket = F.xxhash64("district", F.pmod(F.xxhash64("id"), "n_cells"))
        return self.residents.select(
            "id", "text_hash", "n_copies", bucket.alias("cell")
        )

    def tiles(self) -> DataFrame:
        """Return the bucket pairs (`left`, `right`) to compare, skipping partition pairs with the same non-null `core`."""
        left, right = (
            self.meetings.toDF("group", side, f"n_{side}", f"core_{side}")
            for side in "ab"
        )
        pairs = (
            left.join(right, "group")
            .filter("a <= b AND (core_a = core_b) IS NOT TRUE")
            .drop("group")
            .distinct()
        )
        return _expand_cell_pairs(pairs, F.expr("sequence(if(a = b, i, 0), n_b - 1)"))

    def chain_tiles(self) -> DataFrame:
        """Return only the tiles that pair a bucket with itself or with the next bucket in its partition."""
        pairs = self.meetings.selectExpr(
            "district AS a", "district AS b", "n_cells AS n_a"
        ).distinct()
        return _expand_cell_pairs(pairs, F.expr("sequence(i, least(i + 1, n_a - 1))"))

    def larger_than(self, n_buckets: int) -> PartitionLayout:
        is_large = F.col("n_cells") > n_buckets
        return self._replace(
            residents=self.residents.filter(is_large),
            meetings=self.meetings.filter(is_large),
        )

    def with_cores(self, components: DataFrame) -> PartitionLayout:
        """Split each known connected component `(node, component)` larger than one bucket into its own partition."""
        keys = ["district", "component"]
        total_load = F.sum("load").alias("load")
        members = materialize(
            self.residents.drop("n_cells").join(
                components.toDF("id", "component"), "id", "left"
            )
        )
        large_components = materialize(
            members.dropna()
            .groupBy(*keys)
            .agg(total_load)
            .filter(F.col("load") > self.cell_shingles)
        )
        members = members.join(
            large_components.select(*keys, F.col("component").alias("core")),
            keys,
            "left",
        )
        members = members.withColumn("part", F.xxhash64("district", "core"))
        n_buckets = F.ceil(F.sum("load") / self.cell_shingles).alias("n_cells")
        subpartitions = materialize(
            members.groupBy("district", "part", "core").agg(n_buckets)
        )
        members = members.join(
            subpartitions.select("part", "n_cells"), "part"
        ).withColumn("district", F.col("part"))
        group_links = self.meetings.select("group", "district").join(
            subpartitions, "district"
        )
        group_links = group_links.selectExpr(
            "group", "part AS district", "n_cells", "core"
        )
        return self._replace(residents=members, meetings=group_links)


def assign_partitions(
    groups: DataFrame, sets: DataFrame, shingles_per_bucket: int
) -> PartitionLayout:
    """Assign the members of `groups` (group, n, id) to partitions. Every member must be in the materialized `sets`."""
    groups = materialize(
        groups.withColumn(
            "home", F.max(F.struct("n", "group")).over(Window.partitionBy("id"))
        )
    )
    group_links = groups.select("group", "home").distinct()
    sets = sets.select(
        "id",
        "text_hash",
        "n_copies",
        F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load"),
    )
    members = groups.filter("group = home.group").select("id", "home").join(sets, "id")

    links_with_largest = group_links.withColumn(
        "largest", F.max("home").over(Window.partitionBy("group"))
    )
    primary_groups = links_with_largest.groupBy("home").agg(
        F.max("largest")["group"].alias("district")
    )
    primary_groups = primary_groups.join(
        members.groupBy("home").agg(F.sum("load").alias("load")), "home"
    )
    n_buckets = F.ceil(
        F.sum("load").over(Window.partitionBy("district")) / shingles_per_bucket
    )
    primary_groups = materialize(
        primary_groups.select("home", "district", n_buckets.alias("n_cells"))
    )
    group_links = (
        group_links.join(primary_groups, "home")
        .select("group", "district", "n_cells")
        .distinct()
    )
    return PartitionLayout(
        members.join(primary_groups, "home"),
        group_links.withColumn("core", F.lit(None)),
        shingles_per_bucket,
    )


def _expand_cell_pairs(partition_pairs: DataFrame, right_indices: Column) -> DataFrame:
    """Pair each bucket `i` of partition `a` with the buckets of partition `b` listed in `right_indices`."""
    tiles = partition_pairs.selectExpr(
        "*", "explode(sequence(0, n_a - 1)) AS i"
    ).withColumn("j", F.explode(right_indices))
    return tiles.selectExpr("xxhash64(a, i) AS left", "xxhash64(b, j) AS right")
