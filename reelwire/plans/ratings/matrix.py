"""The user-title rating matrix, the title correlation matrix and its principal components."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.operators.correlation import RatingMatrix, deviation, pack_matrix
from reelwire.operators.correlation_tiles import (
    Tile,
    map_tiles,
    pearson_matrix,
    choose_tile_size,
)
from reelwire.operators.eigen import leading_eigenvectors
from reelwire.operators.partitioning import repartition_if_large
from reelwire.operators.reshape import pivot_matrix
from reelwire.operators.sequences import with_positions
from reelwire.plans.ratings.facts import aggregate_per_known_user, drop_null_ratings
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.tables import RatingTables, read_rating_tables, write_table

log = logging.getLogger(__name__)

# Spark is slow to plan tables much wider than this, so the wide matrix is exported in blocks of columns.
TITLES_PER_BLOCK = 5_000
TASTE_DIMENSIONS = 5


class SparseMatrix(NamedTuple):
    """Sparse rating matrix for export. Columns are the rated titles, indexed from 0 in code point order."""

    rows: DataFrame  # user_id, n_titles, positions, cell_values
    titles: DataFrame  # position, title
    n_titles: int


def title_key(title: Column) -> Column:
    """Hash a title to an 8-byte surrogate key for grouping and shuffling ratings."""
    return F.when(title.isNotNull(), F.xxhash64(title))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Replace `title_key` with `title`, failing on a hash collision rather than merging distinct titles."""
    unique_title = F.when(F.min("title") == F.max("title"), F.min("title")).otherwise(
        F.raise_error("Title keys clash.")
    )
    titles_by_key = movies.dropna(subset=["title"]).groupBy(
        title_key(F.col("title")).alias("title_key")
    )
    joined = df.join(titles_by_key.agg(unique_title.alias("title")), "title_key")
    return joined.select(
        *("title" if name == "title_key" else name for name in df.columns)
    )


def compute_mean_cells(tables: RatingTables, film_key: str) -> DataFrame:
    """Compute the mean rating (`value`) per known user and `film_key`."""
    return aggregate_per_known_user(
        drop_null_ratings(tables), [film_key], F.avg("rating").alias("value")
    )


def with_title_keys(tables: RatingTables) -> RatingTables:
    return tables._replace(
        movies=tables.movies.select(
            "item_id", title_key(F.col("title")).alias("title_key")
        )
    )


def compute_title_cells(tables: RatingTables) -> DataFrame:
    """Compute the matrix cells by `title_key`. Films with identical titles share one matrix column."""
    return compute_mean_cells(with_title_keys(tables), "title_key")


def build_rating_matrix(tables: RatingTables) -> RatingMatrix:
    """Build the packed matrix used by computations over all titles. The ratings are scanned once."""
    catalog, n_positions = with_positions(
        tables.movies.select("title").dropna().distinct(), ["title"]
    )
    # Materialize this join; otherwise Spark overestimates its size and shuffles all ratings by film.
    film_positions = materialize(
        tables.movies.join(catalog, "title").select("item_id", "position")
    )
    return pack_matrix(
        compute_mean_cells(tables._replace(movies=film_positions), "position"),
        catalog,
        n_positions,
    )


def read_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return build_rating_matrix(read_rating_tables(spark, data_dir))


def build_sparse_matrix(tables: RatingTables) -> SparseMatrix:
    """Build one sparse row per user, with the ascending `positions` and the `cell_values` of its non-zero cells."""
    cells = materialize(compute_title_cells(tables))
    rated_titles = with_titles(
        cells.selectExpr("title_key", "title_key AS key").distinct(), tables.movies
    )
    titles, n_titles = with_positions(
        rated_titles.withColumnRenamed("key", "title_key"), ["title"]
    )
    nonzero = F.sort_array(
        F.collect_list(F.when(F.col("value") != 0, F.struct("position", "value")))
    )
    user_vectors = (
        repartition_if_large(
            cells.join(titles, "title_key"), ["user_id"], cells.count()
        )
        .groupBy("user_id")
        .agg(
            F.lit(n_titles).alias("n_titles"),
            nonzero["position"].alias("positions"),
            nonzero["value"].alias("cell_values"),
        )
    )
    return SparseMatrix(user_vectors, titles.select("position", "title"), n_titles)


def build_wide_matrix(matrix: SparseMatrix, positions: range) -> DataFrame:
    """Pivot the matrix to one row per user and one column per title at the given positions.

    Column names are case-insensitive, so a title that collides with an earlier name gets a ` #<position>` suffix.
    """
    titles = matrix.titles.filter(
        F.col("position").between(positions.start, positions.stop - 1)
    )
    column_names, used_names = [], {"user_id"}
    for position, name in sorted(titles.collect()):
        while not name or name.upper().casefold() in used_names:
            name = f"{name} #{position}"
        used_names.add(name.upper().casefold())
        column_names.append(name)
    return pivot_matrix(
        matrix.rows,
        "user_id",
        "positions",
        "cell_values",
        column_names,
        positions.start,
    )


def compute_principal_components(
    matrix: RatingMatrix, k: int = TASTE_DIMENSIONS
) -> DataFrame:
    """Compute the `k` leading eigenvectors of the title correlation matrix, excluding zero-variance titles."""
    titles = matrix.titles.filter(
        deviation(matrix.n_users, F.col("total"), F.col("squares")).isNotNull()
    )
    filtered_matrix = matrix._replace(titles=titles, n_titles=titles.count())
    if not filtered_matrix.n_titles:
        return titles.selectExpr(
            "title", "0 AS component", "0D AS eigenvalue", "0D AS loading"
        )
    tiles = map_tiles(
        filtered_matrix,
        _mirror_tile,
        "block BIGINT, column_block BIGINT, height BIGINT, entries BINARY",
    )
    loadings = leading_eigenvectors(
        materialize(tiles.filter("length(entries) > 0")),
        min(k, filtered_matrix.n_titles),
    )
    block = F.expr(f"position DIV {choose_tile_size(filtered_matrix)}")
    offset = F.row_number().over(Window.partitionBy(block).orderBy("position")) - 1
    title_loadings = loadings.join(
        titles.withColumns({"block": block, "offset": offset}), ["block", "offset"]
    )
    return title_loadings.select("title", "component", "eigenvalue", "loading")


def user_title_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating matrix as one sparse row per user, along with a position-to-title lookup table."""
    matrix = build_sparse_matrix(read_rating_tables(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    vectors, _ = run_concurrently(
        spark,
        partial(write_table, matrix.rows, f"{folder}/user_title_vectors"),
        partial(write_table, matrix.titles, f"{folder}/title_positions"),
    )
    return vectors


def user_title_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    titles_per_block: int = TITLES_PER_BLOCK,
    block: int | None = None,
) -> DataFrame:
    """Export the rating matrix with one named column per title, for tools that expect a flat table.

    Titles are split into column blocks, each a table containing every `user_id`. All blocks are written, along with a
    title-to-block lookup table. Writing is skipped only when there is a single block and no `output_dir`.

    Return the block at index `block`. By default, return the first block if `output_dir` is set. Otherwise the files
    are temporary and last only until the application exits, so the default is the whole matrix as one table.
    """
    matrix = build_sparse_matrix(read_rating_tables(spark, data_dir))
    blocks = [
        range(start, start + titles_per_block)
        for start in range(0, max(matrix.n_titles, 1), titles_per_block)
    ]
    if len(blocks) == 1 and not output_dir:
        return build_wide_matrix(matrix, blocks[block or 0])
    matrix = matrix._replace(rows=materialize(matrix.rows))
    folder = f"{resolve_output_folder(spark, output_dir)}/user_title_matrix_wide"
    written = [
        write_table(build_wide_matrix(matrix, positions), f"{folder}/block-{index}")
        for index, positions in enumerate(blocks)
    ]
    write_table(
        matrix.titles.withColumn("block", F.expr(f"position DIV {titles_per_block:d}")),
        f"{folder}/titles",
    )
    log.info("Wrote %d titles in %d blocks to %s", matrix.n_titles, len(blocks), folder)
    if block is None and not output_dir:
        return build_wide_matrix(matrix, range(matrix.n_titles))
    return written[block or 0]


def title_correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Pearson correlation and shared rater count for every pair of titles."""
    path = f"{resolve_output_folder(spark, output_dir)}/title_correlation_matrix"
    return write_table(pearson_matrix(read_matrix(spark, data_dir)), path)


def title_principal_components(
    spark: SparkSession, data_dir: str, *, k: int = TASTE_DIMENSIONS
) -> DataFrame:
    """Return each title's loadings on the top `k` principal components of the correlation matrix."""
    return compute_principal_components(read_matrix(spark, data_dir), k)


def _mirror_tile(tile: Tile) -> pa.Table:
    submatrices = [(tile.block_a, tile.block_b, tile.correlation)]
    if tile.block_a == tile.block_b:
        np.fill_diagonal(tile.correlation, 1)
    else:
        submatrices.append((tile.block_b, tile.block_a, tile.correlation.T))
    return pa.Table.from_pylist(
        [
            {
                "block": a,
                "column_block": b,
                "height": len(entries),
                "entries": entries.tobytes(),
            }
            for a, b, entries in submatrices
        ]
    )
