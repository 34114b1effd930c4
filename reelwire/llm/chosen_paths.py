"""Candidate generation for the Jaccard join: the chosen-path join of Christiani, Pagh and Sivertsen (ICDE 2018).

Each set is first embedded as a MinHash signature of 128 tokens. A run starts with all sets in one bucket. A bucket is
split by sampling 1 / threshold signature positions on average and grouping the sets by their token at each position, so
a similar pair is expected to collide in at least one child bucket. Splitting stops when a bucket is small, and its full
signatures are then compared by brute force. It also stops when a bucket's mean similarity is too high for splitting to
separate its sets, as in a large cluster of near duplicates; such a bucket is emitted as one group, with a row per
member. Runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import lengths_to_offsets
from reelwire.llm.tokens import concat_text_bytes, mix64
from reelwire.operators.components import local_connected_components
from reelwire.scratch import materialize

N_TOKENS = 128
# Number of splits between bucket size counts. Each count costs a shuffle.
_SPLITS_PER_LEVEL = 4
# Split depth assumed when planning the initial runs. More runs are added if the recursion goes deeper.
_PLANNED_DEPTH = 16
# Fraction of the false-negative budget allocated to signature comparison.
_SKETCH_FALSE_NEGATIVE_SHARE = 0.05
# Number of tokens used to estimate the mean similarity within a bucket.
_DENSITY_TOKENS = 64
_HASH_MULTIPLIERS = (mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)[:, None]
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and tuning parameters for the similarity join.

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`. A pair
    exactly at the threshold is found with probability at least `recall`; more similar pairs have higher recall.
    Buckets of up to `bucket_size` sets are not split further. One task compares up to twice `cell_shingles` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 256
    cell_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not (self.width > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The width must be positive, the threshold in (0, 1] and the recall in (0, 1)."
            )

    def shared_token_odds(self) -> np.ndarray:
        """Return the binomial PMF of the shared token count (0 to `N_TOKENS`) for a pair exactly at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(N_TOKENS, n) * p**n * q ** (N_TOKENS - n)
                for n in range(N_TOKENS + 1)
            ]
        )

    def min_shared_tokens(self) -> int:
        """Return the number of tokens two sets in a small bucket must share to qualify for exact comparison."""
        return int(
            np.searchsorted(
                self.shared_token_odds().cumsum(),
                _SKETCH_FALSE_NEGATIVE_SHARE * (1 - self.recall),
                "right",
            )
        )

    def recall_after(self, depths: list[int]) -> float:
        """Return the recall for a pair exactly at the threshold, given the maximum split depth of each run."""
        match_rates = np.arange(N_TOKENS + 1) / N_TOKENS
        min_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss_by_depth = [np.zeros(N_TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            p_child_miss = 1 - match_rates * (1 - p_miss_by_depth[-1])
            p_miss_by_depth.append(
                p_child_miss**min_children
                * (1 - p_extra_child + p_extra_child * p_child_miss)
            )
        p_found = self.shared_token_odds() * (
            1 - np.prod([p_miss_by_depth[depth] for depth in depths], axis=0)
        )
        return float(p_found[self.min_shared_tokens() :].sum())


def compute_minhash_signature(shingle_set: np.ndarray) -> bytes:
    """Compute the MinHash signature (`N_TOKENS` two-byte tokens) of a non-empty set of well-mixed 64-bit hashes."""
    hashes = shingle_set.astype(np.uint32)
    batches = (
        hashes[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return (
        reduce(
            np.minimum, ((_HASH_MULTIPLIERS * batch).min(axis=1) for batch in batches)
        )
        .astype("<u2")
        .tobytes()
    )


def find_candidate_groups(
    signatures_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find candidate groups in the materialized `signatures_df` (id, tokens).

    Returns one `(group, n, id)` row per member, where `n` is the group size. A similar pair shares a group with
    probability at least `settings.recall`.
    """
    depths, leaf_dfs = [], []
    while settings.recall_after(depths) < settings.recall:
        planned_depth = max([_PLANNED_DEPTH, *depths])
        n_runs = next(
            n
            for n in count(1)
            if settings.recall_after(depths + n * [planned_depth]) >= settings.recall
        )
        level_dfs = list(
            _iter_leaf_buckets(
                signatures_df, range(len(depths), len(depths) + n_runs), settings
            )
        )
        depths += n_runs * [len(level_dfs) * _SPLITS_PER_LEVEL]
        leaf_dfs += level_dfs
    buckets_df = reduce(DataFrame.union, leaf_dfs)
    is_small = F.col("n") <= settings.bucket_size
    dense_df = buckets_df.filter(~is_small).select(
        F.col("path").alias("group"), "n", "id"
    )
    return _brute_force_buckets(
        buckets_df.filter(is_small), signatures_df, settings.min_shared_tokens()
    ).union(dense_df)


def _iter_leaf_buckets(
    signatures_df: DataFrame, run_ids: range, settings: JoinSettings
) -> Iterator[DataFrame]:
    """Yield the `(path, id, n)` rows of the leaf buckets at each level. Singleton buckets are dropped."""
    root_paths = F.array(
        *(F.xxhash64(F.lit(settings.seed), F.lit(run_id)) for run_id in run_ids)
    )
    paths_df = signatures_df.select("id", "tokens", F.explode(root_paths).alias("path"))
    is_small = F.col("n") <= settings.bucket_size
    is_dense = (
        _estimate_mean_similarity() >= settings.min_shared_tokens() / N_TOKENS
    ).alias("is_dense")
    while True:
        for _ in range(_SPLITS_PER_LEVEL):
            paths_df = _split_buckets(paths_df, settings.threshold)
        sizes_df = materialize(
            paths_df.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        )
        members_df = materialize(paths_df.select("path", "id").join(sizes_df, "path"))
        if sizes_df.filter(~is_small).isEmpty():
            break
        oversized_df = members_df.filter(~is_small).join(
            signatures_df.select("id", "tokens"), "id"
        )
        splittable_df = materialize(
            oversized_df.groupBy("path").agg(is_dense).filter("NOT is_dense")
        )
        if splittable_df.isEmpty():
            break
        yield members_df.join(splittable_df, "path", "anti")
        paths_df = oversized_df.join(splittable_df, "path", "semi").drop("n")
    yield members_df


def _estimate_mean_similarity() -> Column:
    """Build an aggregate expression that estimates a group's mean pairwise similarity from one bit per token.

    The bit always matches for two sets that share the token, and matches half the time otherwise.
    """
    sign_exprs = (
        f"if(substring(tokens, {2 * position + 1}, 1) < X'80', 1, -1)"
        for position in range(_DENSITY_TOKENS)
    )
    squared_means = F.array(
        *(F.expr(f"pow(avg({sign_expr}), 2)") for sign_expr in sign_exprs)
    )
    return (
        F.aggregate(squared_means, F.lit(0.0), lambda acc, x: acc + x) / _DENSITY_TOKENS
    )


def _split_buckets(paths_df: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets. The bucket's path seeds the sample, so all its sets use the same positions."""
    n_children = F.floor(
        1 / threshold + F.pmod("path", F.lit(1 << 20)) / (1 << 20)
    ).cast("int")
    token = F.substring(
        "tokens",
        2 * F.pmod(F.xxhash64("path", "child"), F.lit(N_TOKENS)).cast("int") + 1,
        2,
    )
    children_df = paths_df.withColumn(
        "child", F.explode(F.lit(list(range(math.ceil(1 / threshold)))))
    )
    children_df = children_df.filter(F.col("child") < n_children)
    return children_df.withColumn("path", F.xxhash64("child", "path", token)).drop(
        "child"
    )


def _brute_force_buckets(
    buckets_df: DataFrame, signatures_df: DataFrame, min_shared: int
) -> DataFrame:
    """Find connected components within each small bucket, linking sets that share at least `min_shared` tokens."""

    def explode_distinct_groups(id_lists_df: DataFrame) -> DataFrame:
        groups_df = (
            id_lists_df.select("ids")
            .distinct()
            .select("ids", F.xxhash64("ids").alias("group"))
        )
        return groups_df.select(
            "group", F.size("ids").cast("long").alias("n"), F.explode("ids").alias("id")
        )

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = batch["sets"].flatten().flatten()
            ids, tokens = ids.to_numpy(), np.frombuffer(
                concat_text_bytes(tokens)[0], "<u2"
            ).reshape(-1, N_TOKENS)
            offsets = lengths_to_offsets(batch["sets"].value_lengths().to_numpy())
            groups = []
            for bucket in map(slice, offsets[:-1], offsets[1:]):
                n_shared = (tokens[bucket, None] == tokens[bucket]).sum(
                    axis=2, dtype=np.uint8
                )
                roots = local_connected_components(
                    *np.nonzero(n_shared >= min_shared), len(n_shared)
                )
                groups += [
                    ids[bucket][roots == root]
                    for root in np.flatnonzero(np.bincount(roots) > 1)
                ]
            yield pa.record_batch({"ids": pa.array(groups, pa.list_(pa.int64()))})

    # Different runs often produce the same bucket, so deduplicate to process each one only once.
    distinct_df = explode_distinct_groups(
        buckets_df.groupBy("path").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    grouped_df = (
        distinct_df.join(signatures_df, "id")
        .groupBy("group")
        .agg(F.collect_list(F.struct("id", "tokens")).alias("sets"))
    )
    return explode_distinct_groups(
        grouped_df.select(F.sort_array("sets").alias("sets")).mapInArrow(
            find_components, "ids ARRAY<BIGINT>"
        )
    )
