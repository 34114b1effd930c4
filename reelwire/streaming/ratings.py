"""Streaming jobs that incrementally update the rating reports.

Each job maintains running totals in a keyed table and publishes its report from them after every micro-batch. Earlier
input is never reprocessed. Users and movies are static dimension tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.times import epoch_to_date
from reelwire.operators.correlation import correlate_sums, target_sums
from reelwire.operators.partitioning import repartition_if_large
from reelwire.plans.ratings.audience import SEGMENT, genre_counts, most_rated_genre
from reelwire.plans.ratings.facts import (
    explode_film_genres,
    aggregate_per_known_user,
    drop_null_ratings,
)
from reelwire.plans.ratings.matrix import title_key, with_title_keys, with_titles
from reelwire.plans.ratings.rankings import SUPPORT, TOP_FILMS, rank_films, with_support
from reelwire.plans.ratings.similarity import (
    DEFAULT_TARGET,
    LIST_LENGTH,
    closest_to_target,
    similarity_report_name,
)
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.keyed_table import KeyedTable
from reelwire.sources.tables import RatingTables, quarantine, read_table
from reelwire.streaming.runner import (
    FILES_PER_BATCH,
    add_to_totals,
    deduplicate_stream,
    for_each_batch,
    stream_table,
)


def stream_top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    support: int = SUPPORT,
    k: int = TOP_FILMS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ranking of top-rated movies, with exact distinct rater counts."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/top_rated_movies_live"
    movies = read_table(spark, data_dir, "movies")
    stats = KeyedTable(
        spark,
        f"{job_dir}/stats",
        "item_id BIGINT, avg_rating DOUBLE, n_raters BIGINT",
        ["item_id"],
    )
    schema = (
        "item_id BIGINT, place INT, title STRING, avg_rating DOUBLE, n_raters BIGINT"
    )
    report = KeyedTable(spark, f"{job_dir}/report", schema, ["item_id"])

    # Deduplication state is keyed by user and movie, so a popular movie's raters are spread across all partitions.
    ratings = stream_table(spark, data_dir, "ratings", files_per_batch)
    new_raters = deduplicate_stream(ratings.select("item_id", "user_id"))
    events = ratings.select("item_id", "rating").unionByName(
        new_raters, allowMissingColumns=True
    )
    movie_stats = events.groupBy("item_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("user_id").alias("n_raters")
    )

    def process_batch(updated_stats: DataFrame, _: int) -> None:
        stats.merge(updated_stats)
        report.replace(rank_films(with_support(stats.read(), support), movies, k))

    for_each_batch(movie_stats, f"{job_dir}/checkpoint", process_batch)
    return report.read()


def stream_top_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the most frequently rated genre for each age group and occupation."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/top_genres_live"
    dimensions = _read_users_and_movies(spark, data_dir)
    schema = "age_group STRING, occupation STRING, genre STRING, n_ratings BIGINT"
    counts = KeyedTable(spark, f"{job_dir}/counts", schema, [*SEGMENT, "genre"])
    report = KeyedTable(spark, f"{job_dir}/report", schema, SEGMENT)

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        add_to_totals(
            counts,
            materialize(genre_counts(RatingTables(ratings, *dimensions)).dropna()),
            batch_id,
        )
        report.replace(most_rated_genre(counts.read()))

    for_each_batch(
        stream_table(spark, data_dir, "ratings", files_per_batch),
        f"{job_dir}/checkpoint",
        process_batch,
    )
    return report.read()


def stream_similar_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    k: int = LIST_LENGTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the ranking of the titles most correlated with `target`.

    The correlation sums are additive across users, so each batch subtracts its users' previous contributions and adds
    their updated ones. Users outside the batch are not recomputed.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/{similarity_report_name(target)}_live"
    users, movies = _read_users_and_movies(spark, data_dir)
    key_cols = ["user_id", "title_key"]
    target_key = title_key(F.lit(target))
    schema = "user_id BIGINT, title_key BIGINT, n BIGINT, stars BIGINT"
    rating_totals = KeyedTable(
        spark, f"{job_dir}/votes", schema, key_cols, lookup_by=["user_id"]
    )
    measures_ddl = "n_raters BIGINT, n_shared BIGINT, n_users BIGINT, total DOUBLE, squares DOUBLE, dot DOUBLE"
    correlation_sums = KeyedTable(
        spark, f"{job_dir}/sums", f"title_key BIGINT, {measures_ddl}", ["title_key"]
    )
    report = KeyedTable(
        spark,
        f"{job_dir}/report",
        "title STRING, place INT, correlation DOUBLE",
        ["title"],
    )

    def compute_contribution(user_totals: DataFrame, sign: int) -> DataFrame:
        avg_ratings = repartition_if_large(user_totals, ["user_id"]).withColumn(
            "value", F.col("stars") / F.col("n")
        )
        partial_sums = target_sums(avg_ratings, target_key)
        return partial_sums.select(
            "title_key",
            *((sign * F.col(name)).alias(name) for name in partial_sums.columns[1:]),
        )

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        tables = with_title_keys(
            drop_null_ratings(RatingTables(ratings, users, movies))
        )
        batch_totals = aggregate_per_known_user(
            tables,
            ["title_key"],
            F.count("*").alias("n"),
            F.sum("rating").alias("stars"),
        )
        batch_users = materialize(ratings.select("user_id").distinct())
        old_totals = materialize(rating_totals.matching(batch_users, before=batch_id))
        sum_exprs = F.sum("n").alias("n"), F.sum("stars").alias("stars")
        combined = repartition_if_large(
            old_totals.unionByName(batch_totals),
            ["user_id"],
            old_totals.count() + ratings.count(),
        )
        new_totals = materialize(combined.groupBy(*key_cols).agg(*sum_exprs))
        deltas = compute_contribution(new_totals, 1).union(
            compute_contribution(old_totals, -1)
        )
        run_concurrently(
            spark,
            partial(
                rating_totals.merge,
                repartition_if_large(new_totals, ["user_id"]),
                batch_id,
            ),
            lambda: add_to_totals(correlation_sums, materialize(deltas), batch_id),
        )
        report.replace(
            closest_to_target(
                with_titles(
                    correlate_sums(correlation_sums.read(), target_key), movies
                ),
                target,
                k,
            )
        )

    for_each_batch(
        stream_table(spark, data_dir, "ratings", files_per_batch),
        f"{job_dir}/checkpoint",
        process_batch,
    )
    return report.read()


def stream_daily_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the rating count and average per genre and day. Late-arriving rows count toward their event date."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_genre_ratings"
    genres = explode_film_genres(read_table(spark, data_dir, "movies"))
    schema = "rated_date DATE, genre STRING, n_ratings BIGINT, n_starred BIGINT, stars BIGINT"
    daily_totals = KeyedTable(
        spark, f"{job_dir}/table", schema, ["rated_date", "genre"]
    )

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        dated_ratings = ratings.withColumn(
            "rated_date", epoch_to_date(F.col("rated_epoch"))
        )
        increments = (
            dated_ratings.filter("rated_date IS NOT NULL")
            .join(genres, "item_id")
            .groupBy(*daily_totals.keys)
            .agg(
                F.count("*").alias("n_ratings"),
                F.count("rating").alias("n_starred"),
                F.sum("rating").alias("stars"),
            )
        )
        invalid_ratings = dated_ratings.filter("rated_date IS NULL").drop("rated_date")
        run_concurrently(
            spark,
            lambda: add_to_totals(daily_totals, materialize(increments), batch_id),
            lambda: quarantine(
                invalid_ratings,
                f"{job_dir}/quarantine/batch={batch_id}",
                "ratings without a usable time",
            ),
        )

    for_each_batch(
        stream_table(spark, data_dir, "ratings", files_per_batch),
        f"{job_dir}/checkpoint",
        process_batch,
    )
    return daily_totals.read().select(
        *daily_totals.keys,
        "n_ratings",
        F.try_divide("stars", "n_starred").alias("avg_rating"),
    )


def _read_users_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "users"), read_table(spark, data_dir, "movies")
