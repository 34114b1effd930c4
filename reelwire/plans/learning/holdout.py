"""Time-based train/test split of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.plans.ratings.facts import HIGHEST_RATING, LOWEST_RATING

# 2024-07-01 UTC.
HOLD_OUT_FROM = 1_719_792_000


def split_by_time(
    ratings: DataFrame, hold_out_from: int = HOLD_OUT_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and holdout sets, dropping rows with a null timestamp or an out-of-range rating."""
    valid_df = ratings.filter(F.col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    return valid_df.filter(F.col("rated_epoch") < hold_out_from), valid_df.filter(
        F.col("rated_epoch") >= hold_out_from
    )
