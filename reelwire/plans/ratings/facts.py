"""The ratings fact table: user and film dimension joins, integrity audits, exports and upserts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.bands import age_group
from reelwire.functions.genres import GENRE_FLAGS, build_genre_array
from reelwire.functions.times import epoch_to_timestamp
from reelwire.operators.grouping import last_per_key
from reelwire.operators.partitioning import repartition_if_large
from reelwire.operators.reshape import unpivot_flags
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.keyed_table import KeyedTable
from reelwire.sources.tables import (
    SCHEMAS,
    RatingTables,
    read_rating_tables,
    read_table,
    write_table,
)
from reelwire.sources.text_formats import read_json, write_json

log = logging.getLogger(__name__)

VOTE_KEY = ["user_id", "item_id"]
VOTE_ORDER = ["rated_epoch", "rating"]
LOWEST_RATING, HIGHEST_RATING = 1, 5

# 2024-01-01 UTC. Votes at or after this cutoff form the incremental batch that `merge_current_ratings` upserts.
DELIVERY_EPOCH = 1_704_067_200


def join_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Join ratings to users, dropping ratings from unknown users."""
    return ratings.join(users, "user_id")


def join_dimensions(tables: RatingTables) -> DataFrame:
    """Join ratings to users and films, dropping ratings with an unknown user or film."""
    return join_users(tables.ratings, tables.users).join(tables.movies, "item_id")


def aggregate_per_known_user(
    tables: RatingTables, film_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ratings of known films by user and `film_keys`, then filter to known users.

    Users are joined last to limit skew: `film_keys` spreads a high-volume user across tasks, and the aggregation
    reduces that user to a few rows before the join. Both steps scale their partition count with the input size, and a
    large result is partitioned by user. Map-side aggregation is avoided because few votes share a group, so each task
    would hold its entire input in memory.
    """
    keys = ["user_id", *film_keys]
    users = tables.users.select("user_id")
    n_rows = tables.ratings.select("user_id").union(users).count()
    film_ratings = tables.ratings.join(tables.movies, "item_id").dropna(subset=keys)
    aggregated = (
        repartition_if_large(film_ratings, keys, n_rows).groupBy(*keys).agg(*aggregates)
    )
    # Avoid a semi-join: Spark would push it below the shuffle and choose the partition sizes itself.
    known_users = repartition_if_large(users, ["user_id"], n_rows).distinct()
    return repartition_if_large(aggregated, ["user_id"], n_rows).join(
        known_users, "user_id"
    )


def drop_null_ratings(tables: RatingTables) -> RatingTables:
    """Return the tables with null ratings filtered out."""
    return tables._replace(ratings=tables.ratings.filter("rating IS NOT NULL"))


def explode_film_genres(movies: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per film and genre, with `item_id`, any `extra_columns` and `genre`."""
    return movies.select(
        "item_id", *extra_columns, F.explode(build_genre_array()).alias("genre")
    )


def write_enriched_ratings(tables: RatingTables, path: str) -> tuple[DataFrame, int]:
    """Write ratings enriched with user, age group, film and genres; return the table and the dropped row count."""
    users = tables.users.select("*", age_group())
    films = tables.movies.select(
        "item_id", "title", build_genre_array().alias("genres")
    )
    enriched = join_dimensions(RatingTables(tables.ratings, users, films)).select(
        *("user_id", "item_id", "rating"),
        epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
        *("age", "age_group", "gender", "occupation", "zip_code", "title", "genres"),
    )
    written, n_ratings = run_concurrently(
        enriched.sparkSession,
        partial(write_table, enriched, path),
        tables.ratings.count,
    )
    n_dropped = n_ratings - written.count()
    log.info("Dropped %d ratings of an unknown user or film", n_dropped)
    return written, n_dropped


def round_trip_json(tables: RatingTables, folder: str) -> RatingTables:
    """Write the three tables as JSON Lines, overwriting existing output, and read them back."""
    spark = tables.ratings.sparkSession
    named_tables = tables._asdict().items()
    run_concurrently(
        spark,
        *(partial(write_json, df, f"{folder}/{name}") for name, df in named_tables),
    )
    return RatingTables(
        *(read_json(spark, f"{folder}/{name}", df.schema) for name, df in named_tables)
    )


def audit_ratings(tables: RatingTables) -> DataFrame:
    """Count the ratings, users and films flagged by each of nine data quality checks."""
    is_out_of_range = ~F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    vote_counts = tables.ratings.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"),
        F.count("rating").alias("n_rated"),
        F.count_if(is_out_of_range).alias("n_off_scale"),
    )
    users = tables.users.select(
        "user_id", F.lit(True).alias("known_user"), age_group(), "occupation"
    )
    shared_titles = tables.movies.groupBy("title").agg(
        (F.count("*") > 1).alias("shared_title")
    )
    films = tables.movies.join(shared_titles, "title", "left").select(
        "item_id",
        F.lit(True).alias("known_film"),
        F.size(build_genre_array()).alias("n_genres"),
        "shared_title",
    )
    count_exprs = {
        "unknown_user": "if(known_user, 0, n)",
        "unknown_item": "if(known_film, 0, n)",
        "null_rating": "n - n_rated",
        "off_scale_rating": "n_off_scale",
        "repeated_vote": "if(n > 1, n, 0)",
        "no_age_group": "if(known_user AND age_group IS NULL, n, 0)",
        "no_occupation": "if(known_user AND occupation IS NULL, n, 0)",
        "no_genre": "if(n_genres = 0, n, 0)",
        "shared_title": "if(shared_title, n, 0)",
    }
    joined = vote_counts.join(users, "user_id", "left").join(
        materialize(films), "item_id", "left"
    )
    stack_args = ", ".join(
        f"'{finding}', {count_expr}" for finding, count_expr in count_exprs.items()
    )
    findings = joined.selectExpr(
        "user_id",
        "item_id",
        f"stack({len(count_exprs)}, {stack_args}) AS (finding, n_rows)",
    )
    # Add a placeholder row per finding so that findings with no occurrences still appear in the result.
    placeholders = vote_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(count_exprs))).alias("finding")
    )
    all_findings = findings.filter("n_rows > 0").unionByName(
        placeholders.withColumn("n_rows", F.lit(0)), allowMissingColumns=True
    )
    return all_findings.groupBy("finding").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


def open_vote_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table holding the latest vote per user and film, with ties broken by the highest rating."""
    return KeyedTable(spark, path, SCHEMAS["ratings"], VOTE_KEY)


def get_latest_votes(ratings: DataFrame) -> DataFrame:
    return last_per_key(ratings, VOTE_KEY, VOTE_ORDER)


def merge_votes(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert a batch of votes and read the table back with each vote's `outcome`.

    `updates` must be the materialized output of `get_latest_votes`. An incoming vote replaces an existing one only if
    it is newer, so the merge is idempotent and safe for late-arriving batches.
    """
    existing = table.matching(updates).select(
        *VOTE_KEY, F.struct(*VOTE_ORDER).alias("stored")
    )
    joined = updates.join(existing, VOTE_KEY, "left")
    version = table.next_version()
    table.merge(
        joined.filter(F.isnull("stored") | (F.struct(*VOTE_ORDER) > F.col("stored")))
    )
    update_keys = updates.select(*VOTE_KEY, F.lit(True).alias("delivered"))
    votes = table.read(new_since=version).join(update_keys, VOTE_KEY, "left")
    outcome = (
        F.when(F.isnull("delivered"), "kept")
        .when(F.col("is_new"), "inserted")
        .otherwise("updated")
    )
    return votes.withColumn("outcome", outcome).drop("is_new", "delivered")


def enriched_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized fact table so that analysts do not have to repeat its joins."""
    path = f"{resolve_output_folder(spark, output_dir)}/enriched_ratings"
    return write_enriched_ratings(read_rating_tables(spark, data_dir), path)[0]


def json_table_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the rating tables as JSON, read them back, and return every rating left-joined to its user and film."""
    json_tables = round_trip_json(
        read_rating_tables(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/json",
    )
    joined = json_tables.ratings.join(json_tables.users, "user_id", "left").join(
        json_tables.movies, "item_id", "left"
    )
    return joined.select(
        *("user_id", "item_id", "rating"),
        epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"),
        *(
            "age",
            "occupation",
            "zip_code",
            "title",
            "release_date",
            "video_release_date",
        ),
    )


def movie_genres_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each film's 19 genre flags into rows. `flagged` is true only when the flag is exactly 1."""
    flags = unpivot_flags(
        read_table(spark, data_dir, "movies"),
        ["item_id", "title"],
        GENRE_FLAGS,
        "genre",
        "is_genre",
    )
    return flags.select(
        "item_id",
        "genre",
        "title",
        "is_genre",
        F.col("is_genre").eqNullSafe(1).alias("flagged"),
    )


def ratings_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that the reports silently drop, merge or double-count."""
    return audit_ratings(read_rating_tables(spark, data_dir))


def merge_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_epoch: int = DELIVERY_EPOCH,
) -> DataFrame:
    """Create the vote table from the older ratings, upsert the newer ones, and report each vote's merge outcome."""
    ratings = read_table(spark, data_dir, "ratings")
    is_incremental = (F.col("rated_epoch") >= delivery_epoch).eqNullSafe(True)
    table = open_vote_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_ratings"
    )
    _, updates = run_concurrently(
        spark,
        lambda: table.create(get_latest_votes(ratings.filter(~is_incremental))),
        lambda: materialize(get_latest_votes(ratings.filter(is_incremental))),
    )
    return merge_votes(table, updates)
