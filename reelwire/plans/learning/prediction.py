"""Predict users' film ratings with biased matrix factorization.

A prediction is the sum of the global mean, the film and user biases, and the dot product of the user and film latent
factors. The factors are fitted by alternating least squares (ALS) on the residuals left after removing the biases.
Missing terms, such as for a cold-start user or film, default to 0.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.operators.factors import factorize
from reelwire.plans.learning.holdout import HOLD_OUT_FROM, split_by_time
from reelwire.plans.ratings.facts import HIGHEST_RATING, LOWEST_RATING
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.tables import read_table, write_table
from reelwire.sources.text_formats import write_report

log = logging.getLogger(__name__)

BIAS_DAMPING = 3
N_FACTORS = 8
FACTOR_ITERATIONS = 4
REGULARIZATION = 0.15


class RatingModel(NamedTuple):
    """The model's parameter tables, saved under a common directory."""

    overall: DataFrame  # mean
    films: DataFrame  # item_id, film_mean, film_bias
    users: DataFrame  # user_id, user_bias, taste
    traits: DataFrame  # item_id, traits

    def save(self, path: str) -> RatingModel:
        """Write the model to `path`, overwriting any existing one, and return the saved copy."""
        writes = (
            partial(write_table, df, f"{path}/{name}")
            for name, df in self._asdict().items()
        )
        return RatingModel(*run_concurrently(self.films.sparkSession, *writes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` and `baseline_rating` (the film's mean rating) to user-film pairs."""
        features = pairs.join(self.films, "item_id", "left").join(
            self.traits, "item_id", "left"
        )
        features = features.join(self.users, "user_id", "left")
        mean = F.lit(self.overall.first()["mean"])
        interaction = F.expr(
            "aggregate(zip_with(taste, traits, (x, y) -> x * y), 0D, (total, x) -> total + x)"
        )
        rating = sum(
            (
                F.coalesce(term, F.lit(0.0))
                for term in ("film_bias", "user_bias", interaction)
            ),
            mean,
        )
        return features.select(
            *pairs.columns,
            F.greatest(
                F.least(rating, F.lit(HIGHEST_RATING)), F.lit(LOWEST_RATING)
            ).alias("predicted_rating"),
            F.coalesce("film_mean", mean).alias("baseline_rating"),
        )


def train_rating_model(ratings: DataFrame, seed: int = 42) -> RatingModel:
    spark = ratings.sparkSession
    n = F.col("n")
    total = F.col("total")
    pair_totals = ratings.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    pairs = materialize(pair_totals)
    mean = (
        pairs.agg(F.sum(total) / F.sum(n)).first()[0]
        or (LOWEST_RATING + HIGHEST_RATING) / 2
    )

    films = materialize(
        pairs.groupBy("item_id").agg(
            (F.sum(total) / F.sum(n)).alias("film_mean"),
            (F.sum(total - n * mean) / (F.sum(n) + BIAS_DAMPING)).alias("film_bias"),
        )
    )
    pairs = pairs.join(films, "item_id").withColumn(
        "excess", total / n - mean - F.col("film_bias")
    )
    user_bias = (F.sum(n * F.col("excess")) / (F.sum(n) + BIAS_DAMPING)).alias(
        "user_bias"
    )
    users = materialize(pairs.groupBy("user_id").agg(user_bias))
    residuals = pairs.join(users, "user_id").selectExpr(
        "user_id", "item_id", "excess - user_bias AS value"
    )
    user_factors, item_factors = factorize(
        materialize(residuals), N_FACTORS, FACTOR_ITERATIONS, REGULARIZATION, seed
    )
    mean_df = spark.range(1, numPartitions=1).select(F.lit(mean).alias("mean"))
    return RatingModel(
        mean_df, films, users.join(user_factors, "user_id"), item_factors
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and the baseline, computed over all individual ratings."""

    def compute_rmse(prediction_col: str) -> Column:
        squared_error = F.col("n_votes") * (
            F.pow(F.col(prediction_col) - F.col("actual_rating"), 2) + F.col("variance")
        )
        return F.sqrt(F.sum(squared_error) / F.sum("n_votes"))

    return predictions.agg(
        compute_rmse("predicted_rating").alias("rmse"),
        compute_rmse("baseline_rating").alias("baseline_rmse"),
    )


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hold_out_from: int = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on ratings before `hold_out_from`, save the model, score the holdout set and report the RMSE."""
    folder = resolve_output_folder(spark, output_dir)
    train_df, holdout_df = split_by_time(
        read_table(spark, data_dir, "ratings"), hold_out_from
    )
    model = train_rating_model(train_df).save(f"{folder}/rating_model")
    actual = holdout_df.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n_votes"),
        F.avg("rating").alias("actual_rating"),
        F.var_pop("rating").alias("variance"),
    )
    predictions = materialize(model.predict(actual))
    errors = write_report(
        compute_prediction_errors(predictions), f"{folder}/rating_errors"
    )
    log.info("Held-out ratings: %s", errors.first().asDict())
    return predictions.drop("variance", "baseline_rating")
