"""Audience segmentation by clustering the genres users rate, as an alternative to age group and occupation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.genres import GENRE_FLAGS
from reelwire.plans.ratings.facts import aggregate_per_known_user
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.sources.tables import RatingTables, read_rating_tables, write_table

N_SEGMENTS = 8


def build_genre_profiles(tables: RatingTables) -> DataFrame:
    """Return each user's count of (rating, genre) pairs as `n_genre_votes`, and each genre's share of that count."""
    genre_counts = (F.expr(f"count_if({flag} = 1) AS {flag}") for flag in GENRE_FLAGS)
    # Aggregate the total separately: a filter on the sum of 19 columns below a join takes Spark minutes to plan.
    n_genres = F.expr(" + ".join(f"if({flag} = 1, 1, 0)" for flag in GENRE_FLAGS))
    user_counts = aggregate_per_known_user(
        tables, [], F.sum(n_genres).alias("n_genre_votes"), *genre_counts
    ).filter("n_genre_votes > 0")
    return user_counts.selectExpr(
        "user_id",
        "n_genre_votes",
        *(f"{flag} / n_genre_votes AS {flag}" for flag in GENRE_FLAGS),
    )


def assign_segments(
    profiles: DataFrame, k: int = N_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Add each profile's k-means `segment`, from 0 to `k - 1`."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*GENRE_FLAGS)))
    return (
        KMeans(k=k, seed=seed, predictionCol="segment")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def audience_taste_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Return each user's segment and squared distance to its centroid, and write the segment sizes and centroids."""
    users = materialize(
        assign_segments(build_genre_profiles(read_rating_tables(spark, data_dir)), k)
    )
    means = (F.expr(f"avg({flag}) AS mean_{flag}") for flag in GENRE_FLAGS)
    segments = users.groupBy("segment").agg(F.count("*").alias("n_users"), *means)
    segments = write_table(
        segments, f"{resolve_output_folder(spark, output_dir)}/taste_segments"
    )
    distance_expr = " + ".join(f"pow({flag} - mean_{flag}, 2)" for flag in GENRE_FLAGS)
    return users.join(segments, "segment").selectExpr(
        "user_id", "n_genre_votes", "segment", f"{distance_expr} AS distance"
    )
