"""Approximate distinct rater counts using HyperLogLog sketches, which avoid shuffling user IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.times import epoch_to_date
from reelwire.plans.ratings.facts import explode_film_genres
from reelwire.scratch import resolve_output_folder
from reelwire.sources.tables import read_table, write_table

# 2^13 registers: at most 8 KB per sketch and a standard error of 1.2%. Counts of a few hundred are nearly exact.
SKETCH_BITS = 13

# Estimates outside this range determine whether a film has more than 35 raters; those inside need an exact count.
BORDERLINE_RATER_RANGE = (30, 42)


def classify_support(
    ratings: DataFrame, borderline_range: tuple[int, int] = BORDERLINE_RATER_RANGE
) -> DataFrame:
    approx_raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    films = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_rows"), approx_raters.alias("approx_raters")
    )
    verdict = F.when(films.approx_raters < borderline_range[0], "out").when(
        films.approx_raters > borderline_range[1], "in"
    )
    return films.withColumn("verdict", verdict.otherwise("check"))


def build_monthly_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n_ratings` and an HLL sketch of `users` per genre and `month` (truncated to its first day)."""
    with_month = ratings.withColumn(
        "month", F.trunc(epoch_to_date(F.col("rated_epoch")), "month")
    )
    by_genre_month = (
        with_month.filter("month IS NOT NULL")
        .join(explode_film_genres(movies), "item_id")
        .groupBy("genre", "month")
    )
    return by_genre_month.agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches by month, year and `all`. A month may have several sketches, one per delivery."""
    year = F.year("month").cast("string")
    periods = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    return (
        sketches.withColumn("span", F.explode(periods))
        .groupBy("genre", "span")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each film's rater count and label it `in` or `out` of the rankings, or as needing an exact `check`."""
    return classify_support(read_table(spark, data_dir, "ratings"))


def approx_genre_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly rater sketches per genre, then estimate monthly, yearly and total reach from the sketches alone."""
    sketches = build_monthly_sketches(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    return estimate_reach_from_sketches(
        write_table(
            sketches, f"{resolve_output_folder(spark, output_dir)}/genre_month_sketches"
        )
    )
