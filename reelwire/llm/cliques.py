"""Find cliques of sets that are close enough to a common centroid to guarantee that every pair is similar.

If two sets are missing `m1` and `m2` of a centroid's `c` values and have `e1` and `e2` extra values, their Jaccard
similarity is at least (c - m1 - m2) / (c + e1 + e2). This bound lies between the two per-set bounds (c - 2m) / (c + 2e),
so one check per set covers all pairs, and a cluster of near duplicates is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from reelwire.llm.blocks import lengths_to_offsets, segment_sum


def find_central_clique(
    hash_sets: Sequence[np.ndarray], threshold: float
) -> tuple[int, np.ndarray]:
    """Return a hash of the centroid of non-empty hash sets, and a mask of the sets close enough to that centroid.

    The centroid contains the values present in a majority of the sets. Random partitions of a cluster tend to have the
    same centroid, so independent tasks derive the same clique id. If they differ, the result is several valid cliques.
    """
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    codes, unique_hashes = pd.factorize(np.concatenate(hash_sets))
    in_centroid = 2 * np.bincount(codes) > len(hash_sets)
    centroid = unique_hashes[in_centroid]
    n_shared = segment_sum(in_centroid[codes], lengths_to_offsets(sizes))
    n_missing = len(centroid) - n_shared
    n_extra = sizes - n_shared
    in_clique = (len(centroid) - 2 * n_missing) / (
        len(centroid) + 2 * n_extra
    ) >= threshold
    return int(centroid.view(np.int64).sum()), in_clique
