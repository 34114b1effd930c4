"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

Texts are lower-cased (ASCII only) and punctuation is ignored. A text shorter than the shingle width forms a single
shingle. A text that is null or has no words matches nothing.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. `chosen_paths` finds candidate groups of sets that are likely to be similar.
3. `tiles` splits the groups into tiles of bounded size, within which a task computes every similarity exactly.
   Each pair belongs to only one tile, so degrees and components are computed without materializing the edge list.
4. In large groups of near duplicates, `cliques` first finds sets that are guaranteed to be pairwise similar. Their
   pairs need no tile.

Ids are integers. Rows with a null id are ignored. Rows that share an id count as one document, using the text with the
smallest hash. A pair with a similarity at or above the threshold forms an edge (a link). Other columns are ignored.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    iter_text_blocks,
    sanitize_text,
    unique_column_name,
    with_block_columns,
)
from reelwire.llm.chosen_paths import (
    JoinSettings,
    find_candidate_groups,
    compute_minhash_signature,
)
from reelwire.llm.cliques import find_central_clique
from reelwire.llm.tiles import PartitionLayout, assign_partitions
from reelwire.llm.tokens import Tokens, mix64, hash_shingles
from reelwire.operators.components import (
    connected_components,
    local_connected_components,
)
from reelwire.operators.grouping import with_totals
from reelwire.operators.joins import broadcast_if_small
from reelwire.scratch import materialize_and_clean_up, materialize

# Below this many cells, comparing all pairs in a partition is cheaper than pruning them first.
_SKEW_THRESHOLD_CELLS = 8
_COLUMN_BATCH_SIZE = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `class_id` and `n_links`. Empty input gives an empty result.

    `n_links` is the number of other documents that are similar to it, including exact duplicates. `class_id` is the
    smallest id in its connected component.
    """

    def compute_clusters() -> DataFrame:
        join = _SimilarityJoin(docs, settings, id_column, text_column)
        summary_df = join.counted_links()
        degrees_df = summary_df.groupBy(F.col("a").alias("node")).agg(
            F.sum("n").alias("n")
        )
        clusters_df = join.classes(
            degrees_df.join(connected_components(summary_df), "node")
        )
        return clusters_df.select(
            F.col("id").alias(id_column),
            "class_id",
            F.expr("n_copies - 1 + nvl(n, 0) AS n_links"),
        )

    return materialize_and_clean_up(docs.sparkSession, compute_clusters)


def find_similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return similar pairs as `(id_a, id_b, jaccard)`, with the smaller id first.

    Documents with identical shingle sets are represented by the smallest id. The others pair only with it, at 1.0.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right, similarity = _find_tile_edges(tile, settings)
        ids = np.sort(tile["id"].to_numpy()[[left, right]], axis=0)
        return pa.table({"id_a": ids[0], "id_b": ids[1], "jaccard": similarity})

    def compute_pairs() -> DataFrame:
        join = _SimilarityJoin(docs, settings, id_column, text_column)
        duplicates_df = (
            join.members().where("first != id").select("first", "id", F.lit(1.0))
        )
        tiles = join.tile_texts(join.districts, join.districts.tiles())
        return tiles.applyInArrow(
            find_tile_pairs, "id_a BIGINT, id_b BIGINT, jaccard DOUBLE"
        ).union(duplicates_df)

    return materialize_and_clean_up(docs.sparkSession, compute_pairs)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each cluster and preserving all columns.

    Rows with a null id are always kept. Only cluster membership is needed, not every edge, so in large groups of near
    duplicates, texts that are already known to be connected are not compared.
    """
    join_key, keep_column, hash_column = (
        unique_column_name(docs, stem) for stem in ("id", "stays", "hash")
    )

    def find_duplicates() -> DataFrame:
        join = _SimilarityJoin(docs, settings, id_column, text_column)
        clusters_df = join.classes(connected_components(join.connecting_edges())).where(
            "id != class_id OR n_rows > 1"
        )
        return clusters_df.select(
            "id", F.col("id") == F.col("class_id"), "text_hash"
        ).toDF(join_key, keep_column, hash_column)

    duplicates_df = materialize_and_clean_up(docs.sparkSession, find_duplicates)
    id_matches = F.col(id_column) == F.col(join_key)
    unique_df = docs.join(
        broadcast_if_small(duplicates_df.select(join_key)), id_matches, "anti"
    )
    if duplicates_df.where(keep_column).isEmpty():
        return unique_df
    is_canonical = id_matches & (
        F.xxhash64(sanitize_text(text_column)) == F.col(hash_column)
    )
    return unique_df.union(
        docs.join(
            broadcast_if_small(duplicates_df.where(keep_column)), is_canonical, "semi"
        ).dropDuplicates([id_column])
    )


class _SimilarityJoin:
    """Materialized sketches and candidate groups for a corpus, and the join stages that use them."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, id_column: str, text_column: str
    ):
        def compute_sketches(texts: pa.Array) -> dict:
            shingle_sets = _build_shingle_sets(texts, settings.width)
            return {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    np.array(
                        [shingles.sum(), (shingles * shingles >> 7).sum()]
                    ).tobytes()
                    for shingles in shingle_sets
                ],
                "tokens": [
                    compute_minhash_signature(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
            }

        texts_df = docs.select(
            F.col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
        self.settings = settings
        self.texts = texts_df.dropna(subset="id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        schema = "n_shingles BIGINT, set_key BINARY, tokens BINARY"
        sketches_df = with_block_columns(
            self.texts, compute_sketches, schema, F.col("text")
        )
        self.documents = _first_row_per_key(
            sketches_df,
            "id",
            ["text_hash", "n_shingles", "set_key", "tokens"],
            "n_rows",
        )
        non_empty_df = self.documents.where("n_shingles > 0")
        self.sets = _first_row_per_key(
            non_empty_df,
            "set_key",
            ["id", "text_hash", "n_shingles", "tokens"],
            "n_copies",
        )
        self.districts = assign_partitions(
            find_candidate_groups(self.sets, settings),
            self.sets,
            settings.cell_shingles,
        )

    def members(self) -> DataFrame:
        """Return each document with the smallest id (`first`) and document count (`n_copies`) of its shingle set."""
        canonical_df = self.sets.where("n_copies > 1").select(
            "set_key", F.col("id").alias("first"), "n_copies"
        )
        members_df = self.documents.select("id", "text_hash", "n_rows", "set_key").join(
            canonical_df, "set_key", "left"
        )
        return members_df.withColumns(
            {"first": F.nvl("first", "id"), "n_copies": F.nvl("n_copies", F.lit(1))}
        )

    def classes(self, components_df: DataFrame) -> DataFrame:
        """Left-join the members to `components_df`, keeping its columns, and add the cluster id as `class_id`."""
        members_df = self.members().join(
            materialize(components_df), F.col("first") == F.col("node"), "left"
        )
        return members_df.withColumn("class_id", F.nvl("component", "first"))

    def counted_links(self) -> DataFrame:
        """Count all edges, in the format of `summarise`. Edge counts within a clique are derived from its size."""
        skewed_layout = self.districts.larger_than(_SKEW_THRESHOLD_CELLS)
        if skewed_layout.meetings.isEmpty():
            return self.summarise(self.districts, self.districts.tiles())
        pruned_layout = self.districts.with_cores(self.cliques(skewed_layout))
        members_df = materialize(
            pruned_layout.residents.select("core", "id", "n_copies").dropna()
        )
        members_df = with_totals(
            members_df,
            ["core"],
            F.min("id").alias("b"),
            F.sum("n_copies").alias("n_documents"),
        )
        clique_edges_df = materialize(
            members_df.selectExpr("id AS a", "b", "n_documents - n_copies AS n")
        )
        return clique_edges_df.union(
            self.summarise(pruned_layout, pruned_layout.tiles())
        )

    def cliques(self, layout: PartitionLayout) -> DataFrame:
        """Return `(id, centre)` for each set near its cell's centre. Sets that share a centre are pairwise similar."""
        settings = self.settings

        def find_cell_clique(cell: pa.Table) -> pa.Table:
            centre, in_clique = find_central_clique(
                _shingle_rows(cell, settings.width), settings.threshold
            )
            return pa.table(
                {"id": cell["id"], "centre": pa.repeat(centre, len(cell))}
            ).filter(in_clique)

        return (
            self.cell_texts(layout)
            .groupBy("cell")
            .applyInArrow(find_cell_clique, "id BIGINT, centre BIGINT")
        )

    def connecting_edges(self) -> DataFrame:
        """Return edges with the same components as the full graph. A few tiles often suffice to prune most others."""
        skewed_layout = self.districts.larger_than(_SKEW_THRESHOLD_CELLS)
        if skewed_layout.meetings.isEmpty():
            return self.summarise(self.districts, self.districts.tiles())
        chain_edges_df = self.summarise(skewed_layout, skewed_layout.chain_tiles())
        pruned_layout = self.districts.with_cores(connected_components(chain_edges_df))
        return chain_edges_df.union(
            self.summarise(pruned_layout, pruned_layout.tiles())
        )

    def summarise(self, layout: PartitionLayout, tiles_df: DataFrame) -> DataFrame:
        """Return one row per tile and matched set `a`, with its degree `n` and component root `b` within that tile."""
        settings = self.settings

        def summarise_tile(tile: pa.Table) -> pa.Table:
            left, right, _ = _find_tile_edges(tile, settings)
            ids = tile["id"].to_numpy()
            n_copies = tile["n_copies"].to_numpy()
            degrees = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
                right, n_copies[left], len(ids)
            )
            roots = local_connected_components(left, right, len(ids))
            return pa.table(
                {"a": ids, "b": ids[roots], "n": degrees.astype(np.int64)}
            ).filter(degrees > 0)

        return materialize(
            self.tile_texts(layout, tiles_df).applyInArrow(
                summarise_tile, "a BIGINT, b BIGINT, n BIGINT"
            )
        )

    def tile_texts(self, layout: PartitionLayout, tiles_df: DataFrame) -> GroupedData:
        """Return the texts of each tile's two cells, grouped by tile."""
        tile_cells_df = materialize(
            tiles_df.withColumn(
                "cell", F.explode(F.array_distinct(F.array("left", "right")))
            )
        )
        return (
            self.cell_texts(layout).join(tile_cells_df, "cell").groupBy("left", "right")
        )

    def cell_texts(self, layout: PartitionLayout) -> DataFrame:
        """Return the `text` and `cell` of each set in the layout."""
        texts_df = self.texts.join(
            broadcast_if_small(materialize(layout.cells())), ["id", "text_hash"]
        )
        return texts_df.dropDuplicates(["id"]).drop("text_hash")


def _first_row_per_key(
    df: DataFrame, key: str, columns: list[str], count_column: str
) -> DataFrame:
    """Materialize the first row for each key, ordered by `columns`, along with the key's row count."""
    first_rows_df = df.groupBy(key).agg(
        F.min(F.struct(*columns)).alias("least"), F.count("*").alias(count_column)
    )
    return materialize(first_rows_df.select(key, "least.*", count_column))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes."""
    hashes, _, counts = hash_shingles(Tokens(texts), width)
    hashes, shingle_sets = mix64(hashes), []
    for start, end in pairwise([0, *counts.cumsum().tolist()]):
        shingles = np.sort(hashes[start:end])
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            shingles[np.append(True, ~is_duplicate)] if is_duplicate.any() else shingles
        )
    return shingle_sets


def _shingle_rows(table: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles
        for (block,) in iter_text_blocks(table["text"].combine_chunks())
        for shingles in _build_shingle_sets(block, width)
    ]


def _find_tile_edges(
    tile: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row index, right row index and similarity of each edge between a tile's cells."""
    cell_ids = tile["cell"].to_numpy()
    left, right = (
        np.flatnonzero(cell_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    shingle_sets = _shingle_rows(tile, settings.width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _count_intersections(
        np.concatenate(shingle_sets),
        np.repeat(np.arange(len(shingle_sets)), sizes),
        left,
        right,
    )
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_edge = similarity >= settings.threshold
    rows, columns = np.nonzero(
        np.triu(is_edge, 1) if len(left) == len(cell_ids) else is_edge
    )
    return left[rows], right[columns], similarity[rows, columns]


def _count_intersections(
    values: np.ndarray, set_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each `left` set with each `right` set using matrix products.

    Values that occur in exactly the same sets, such as the shingles of a shared passage, are merged into one column
    weighted by their count. Values that occur in only one set are skipped.
    """
    codes, unique_values = pd.factorize(values)
    membership_hashes = np.zeros(len(unique_values), np.uint64)
    np.add.at(
        membership_hashes,
        codes,
        mix64(np.arange(1, set_ids[-1] + 2, dtype=np.uint64))[set_ids],
    )
    shared_codes = np.flatnonzero(np.bincount(codes) > 1)
    _, first_indices, weights = np.unique(
        membership_hashes[shared_codes], return_index=True, return_counts=True
    )
    columns = np.full(len(unique_values), -1)
    columns[shared_codes[first_indices]] = np.arange(len(first_indices))
    columns = columns[codes]

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((set_ids[-1] + 1, len(batch_weights)))
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[left] * batch_weights) @ incidence[right].T
    return intersections
