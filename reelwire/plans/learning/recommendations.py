"""Item-based top-N collaborative filtering for film recommendations (Deshpande and Karypis, TOIS 2004).

For each film, the model stores the most frequently co-rated films and their conditional probabilities. Candidates are
limited to the neighbours of the films a user has rated, so users are never scored against the whole catalog. Incomplete
recommendation lists are padded with the most popular films.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.operators.candidates import score_candidates
from reelwire.operators.pair_sums import PackedRows, pack_rows, pair_sums
from reelwire.operators.partitioning import repartition_if_large
from reelwire.operators.ranking import top_k_per_group
from reelwire.operators.sequences import with_positions
from reelwire.plans.learning.holdout import HOLD_OUT_FROM, split_by_time
from reelwire.plans.ratings.facts import VOTE_KEY
from reelwire.plans.ratings.similarity import LIST_LENGTH
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.tables import read_table, write_table

N_NEIGHBOURS = 10
# Added to a film's rater count when computing probabilities, to shrink the weights of rarely rated films.
SHRINKAGE = 5


class Recommender(NamedTuple):
    """The model tables. Films are indexed by `position`, zero-based in descending order of rater count."""

    films: DataFrame  # item_id, n_raters, position
    neighbours: DataFrame  # position, neighbour, weight

    def save(self, path: str) -> Recommender:
        """Overwrite the model at `path` and return the saved copy."""
        writes = (
            partial(write_table, df, f"{path}/{name}")
            for name, df in self._asdict().items()
        )
        return Recommender(*run_concurrently(self.films.sparkSession, *writes))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def recommend(self, interactions: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Recommend `k` unseen films per user. `interactions` must hold distinct (`user_id`, `item_id`) pairs."""
        user_rows = _pack_user_rows(interactions, self.films, self.films.count())
        scores = score_candidates(user_rows, self.neighbours, k)
        top_k = top_k_per_group(scores, ["user_id"], [F.desc("score"), "position"], k)
        top_k = materialize(
            top_k.withColumn(
                "is_short", F.count("*").over(Window.partitionBy("user_id")) < k
            )
        )
        # Most users already have k recommendations, so exclude their interactions from the fallback joins.
        complete_users = top_k.filter(F.col("place") == k).selectExpr("user_id AS row")
        incomplete_users = user_rows._replace(
            segments=materialize(
                user_rows.segments.join(complete_users, "row", "left_anti")
            )
        )
        fallback = self._fill(
            incomplete_users.cells().withColumnRenamed("row", "user_id"),
            top_k.filter("is_short"),
            k,
        )
        recommendations = top_k.drop("is_short").unionByName(fallback)
        return recommendations.join(self.films, "position").select(
            "user_id", "place", "item_id", "score"
        )

    def _fill(self, cells: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
        """Return popular films to pad incomplete lists. For a user who has seen n films, the top n + k suffice."""
        excluded = cells.unionByName(top_k, allowMissingColumns=True)
        user_counts = excluded.groupBy("user_id").agg(
            F.count("value").alias("n_seen"), F.count("place").alias("n_listed")
        )
        incomplete_users = user_counts.filter(F.col("n_listed") < k)
        popular = incomplete_users.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.col("n_seen") + (k - 1)))
        )
        candidates = popular.join(self.films, "position", "left_semi").join(
            excluded, ["user_id", "position"], "left_anti"
        )
        ranked = top_k_per_group(candidates, ["user_id"], ["position"], k)
        return ranked.selectExpr(
            "user_id", "position", "0D AS score", "int(place + n_listed) AS place"
        ).filter(F.col("place") <= k)


def train_recommender(
    interactions: DataFrame, n_neighbours: int = N_NEIGHBOURS
) -> Recommender:
    """Train a recommender on materialized, distinct (`user_id`, `item_id`) pairs."""
    rater_counts = interactions.groupBy("item_id").agg(F.count("*").alias("n_raters"))
    films, n_films = with_positions(rater_counts, [F.desc("n_raters"), "item_id"])
    cooccurrences = pair_sums(_pack_user_rows(interactions, films, n_films))
    directed_pairs = cooccurrences.selectExpr(
        "stack(2, a, b, b, a) AS (position, neighbour)", "n_shared"
    )
    neighbours = top_k_per_group(
        directed_pairs, ["position"], [F.desc("n_shared"), "neighbour"], n_neighbours
    )
    weight = (F.col("n_shared") / (F.col("n_raters") + SHRINKAGE)).alias("weight")
    return Recommender(
        films,
        neighbours.join(films, "position").select("position", "neighbour", weight),
    )


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = LIST_LENGTH,
    n_neighbours: int = N_NEIGHBOURS,
    hold_out_from: int = HOLD_OUT_FROM,
) -> DataFrame:
    """Fit and save a model on the training split, then write recommendations for every user in that split."""
    folder = resolve_output_folder(spark, output_dir)
    training, _ = split_by_time(read_table(spark, data_dir, "ratings"), hold_out_from)
    interactions = materialize(
        repartition_if_large(training.select(*VOTE_KEY), VOTE_KEY).distinct()
    )
    model = train_recommender(interactions, n_neighbours).save(f"{folder}/recommender")
    return write_table(model.recommend(interactions, k), f"{folder}/recommendations")


def _pack_user_rows(
    interactions: DataFrame, films: DataFrame, n_films: int
) -> PackedRows:
    cells = interactions.join(films, "item_id").selectExpr(
        "user_id AS row", "position", "1D AS value"
    )
    return pack_rows(
        repartition_if_large(cells, ["row"], interactions.count()), n_films
    )
