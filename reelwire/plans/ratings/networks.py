"""Iterative algorithms on the bipartite user-film graph.

All share one partitioning strategy. Ratings are reduced to one row per user and film, partitioned by user and cached.
Each iteration joins in the small table of per-film values, sums per user without a shuffle, and shuffles only partial
sums per film. Skew is bounded: no user has more rows than there are films, and a hot film is spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.operators.partitioning import repartition_if_large
from reelwire.plans.ratings.facts import VOTE_KEY
from reelwire.plans.ratings.matrix import compute_title_cells, title_key, with_titles
from reelwire.plans.ratings.rankings import SUPPORT
from reelwire.plans.ratings.similarity import DEFAULT_TARGET
from reelwire.scratch import make_iteration_materializer
from reelwire.sources.tables import RatingTables, read_rating_tables, read_table

CORE_FILMS_PER_USER = 3
WALK_STEPS = 10
WALK_RESTART_PROBABILITY = 0.15
BIAS_ITERATIONS = 10
# Regularization: shrinks each bias toward zero, equivalent to adding this many ratings with zero residual.
BIAS_DAMPING = 10


class FilmBiases(NamedTuple):
    mean: float
    films: DataFrame  # item_id, n_ratings, avg_rating, film_bias


def find_rating_core(
    ratings: DataFrame,
    support: int = SUPPORT,
    films_per_user: int = CORE_FILMS_PER_USER,
) -> DataFrame:
    """Return the films in the bipartite core of the rating graph.

    The core is the largest subgraph with more than `support` users per film and at least `films_per_user` films per user.
    """
    materialize_iteration = make_iteration_materializer()
    n_ratings = ratings.count()
    with _cache_by_user(
        repartition_if_large(ratings.select(*VOTE_KEY), VOTE_KEY, n_ratings).distinct(),
        n_ratings,
    ) as pairs:
        rater_counts = pairs.groupBy("item_id").agg(F.count("*").alias("n_raters"))
        films = materialize_iteration(rater_counts.filter(F.col("n_raters") > support))
        prev_n_films, n_films = None, films.count()
        # The remaining films determine the remaining users, so an unchanged film count means convergence.
        while n_films != prev_n_films:
            remaining_pairs = pairs.join(films.select("item_id", "n_raters"), "item_id")
            active_pairs = remaining_pairs.withColumn(
                "n_films", _user_sum(F.lit(1))
            ).filter(F.col("n_films") >= films_per_user)
            core_counts = active_pairs.groupBy("item_id", "n_raters").agg(
                F.count("*").alias("n_core_raters")
            )
            films = materialize_iteration(
                core_counts.filter(F.col("n_core_raters") > support)
            )
            prev_n_films, n_films = n_films, films.count()
    return films.select("item_id", "n_core_raters", "n_raters")


def compute_random_walk_weights(
    tables: RatingTables,
    target: str,
    steps: int = WALK_STEPS,
    restart_probability: float = WALK_RESTART_PROBABILITY,
) -> DataFrame:
    """Compute each title's probability after `steps` steps of a random walk with restart from `target`.

    Each step moves from a title to one of its raters, then to one of that user's titles.
    """
    materialize_iteration = make_iteration_materializer()
    with _cache_by_user(
        compute_title_cells(tables).drop("value"), tables.ratings.count()
    ) as edges:
        title_degrees = edges.groupBy("title_key").agg(F.count("*").alias("n_users"))
        initial_weight = (F.col("title_key") == title_key(F.lit(target))).cast("double")
        weights = materialize_iteration(
            title_degrees.select(
                "title_key",
                "n_users",
                initial_weight.alias("start"),
                initial_weight.alias("weight"),
            )
        )
        contribution = _user_sum(F.col("weight") / F.col("n_users")) / _user_sum(
            F.lit(1)
        )
        next_weight = (
            (1 - restart_probability) * F.sum("received")
            + restart_probability * F.max("start")
        ).alias("weight")
        for _ in range(steps):
            by_title = (
                edges.join(weights, "title_key")
                .withColumn("received", contribution)
                .groupBy("title_key")
            )
            weights = materialize_iteration(
                by_title.agg(
                    F.count("*").alias("n_users"),
                    F.max("start").alias("start"),
                    next_weight,
                )
            )
    target_is_rated = weights.agg(F.max("start")).scalar() > 0
    return with_titles(
        weights.filter(target_is_rated).select("title_key", "weight"), tables.movies
    )


def fit_film_biases(
    ratings: DataFrame, passes: int = BIAS_ITERATIONS, damping: float = BIAS_DAMPING
) -> FilmBiases:
    """Estimate each film's bias relative to the global mean, controlling for user bias.

    Film and user biases are updated alternately, starting with the films, which are updated `passes` times.
    """
    materialize_iteration = make_iteration_materializer()
    n_ratings = ratings.count()
    grouped_votes = repartition_if_large(
        ratings.filter("rating IS NOT NULL"), VOTE_KEY, n_ratings
    ).groupBy(*VOTE_KEY)
    with _cache_by_user(
        grouped_votes.agg(F.count("*").alias("n"), F.sum("rating").alias("total")),
        n_ratings,
    ) as pairs:
        global_mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
        n = F.col("n")
        residual = F.col("total") - F.col("n") * global_mean
        user_bias = _user_sum(residual - n * F.col("film_bias")) / (
            _user_sum(n) + damping
        )
        film_aggregates = (
            F.sum(n).alias("n_ratings"),
            (F.sum("total") / F.sum(n)).alias("avg_rating"),
            (F.sum(residual - n * F.col("user_bias")) / (F.sum(n) + damping)).alias(
                "film_bias"
            ),
        )
        films = materialize_iteration(
            pairs.withColumn("user_bias", F.lit(0.0))
            .groupBy("item_id")
            .agg(*film_aggregates)
        )
        for _ in range(passes - 1):
            with_biases = pairs.join(films, "item_id").withColumn(
                "user_bias", user_bias
            )
            films = materialize_iteration(
                with_biases.groupBy("item_id").agg(*film_aggregates)
            )
    return FilmBiases(global_mean, films)


def supported_core(
    spark: SparkSession,
    data_dir: str,
    *,
    support: int = SUPPORT,
    films_per_user: int = CORE_FILMS_PER_USER,
) -> DataFrame:
    """Return the films that still exceed the support threshold after iteratively pruning low-activity users."""
    return find_rating_core(
        read_table(spark, data_dir, "ratings"), support, films_per_user
    )


def title_walk_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    steps: int = WALK_STEPS,
) -> DataFrame:
    """Weight each title by personalized PageRank from the target, via shared raters. The weights sum to 1."""
    return compute_random_walk_weights(
        read_rating_tables(spark, data_dir), target, steps
    )


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, *, passes: int = BIAS_ITERATIONS
) -> DataFrame:
    """Return each film's mean rating, adjusted for user bias and shrunk toward the global mean when support is low."""
    global_mean, films = fit_film_biases(read_table(spark, data_dir, "ratings"), passes)
    adjusted_rating = (F.col("film_bias") + global_mean).alias("adjusted_rating")
    films_with_titles = films.join(
        read_table(spark, data_dir, "movies"), "item_id", "left"
    )
    return films_with_titles.select(
        "item_id", "title", "n_ratings", "avg_rating", adjusted_rating
    )


@contextmanager
def _cache_by_user(pairs: DataFrame, n_ratings: int) -> Iterator[DataFrame]:
    # Partition small tables by user too. Spark collapses consecutive repartitions and runs only the last.
    cached = (
        repartition_if_large(pairs.repartition("user_id"), ["user_id"], n_ratings)
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _user_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("user_id"))
