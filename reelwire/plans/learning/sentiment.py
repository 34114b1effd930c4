"""A sentiment scorer trained on reader-provided labels, to replace the placeholder score.

The model is naive Bayes over the distinct words of an article, treating a negation such as "not promising" as a single
token. Training is a single aggregation. Feature hashing caps the model at 8 MB regardless of vocabulary size, and the
loaded model is a standard `Scorer` that every news job accepts.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.scoring import Scorer
from reelwire.plans.news.articles import deduplicate_articles
from reelwire.plans.news.job import news_sentiment_run
from reelwire.plans.news.scores import ScoreTable, with_content, with_score
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.sources.tables import read_table, write_table
from reelwire.sources.text_formats import write_report

log = logging.getLogger(__name__)

# Articles collected before this date are used for training; the rest are held out for scoring.
TRAIN_BEFORE = "2024-09-01"
N_WORD_FEATURES = 1 << 20

_WORD_PATTERN = r"(?:(?:not|no|never) )?[\p{L}\p{M}]+"
# Extra feature index emitted once per article, so its counts give the size of each class.
_ARTICLE_COUNT_INDEX = N_WORD_FEATURES
_MODEL_SCHEMA = "slot INT, n_favourable BIGINT, n_unfavourable BIGINT"


def train_scorer(articles: DataFrame, model_path: str) -> None:
    """Train on the `content` of articles whose `tone_label` is 0 or 1, and save the model."""
    feature_indices = F.explode(
        F.array_append(_hash_words(F.col("content")), _ARTICLE_COUNT_INDEX)
    ).alias("slot")
    label = F.col("tone_label")
    counts = (
        articles.filter(label.isin(0, 1))
        .select(feature_indices, label)
        .groupBy("slot")
        .agg(
            F.count_if(label == 1).alias("n_favourable"),
            F.count_if(label == 0).alias("n_unfavourable"),
        )
    )
    write_table(counts, model_path)


def load_scorer(spark: SparkSession, model_path: str) -> Scorer:
    """Load a saved model as a scorer that returns the probability of positive sentiment.

    Words are far from independent, so summing their log-odds would saturate the probability for long texts. The sum is
    therefore divided by the square root of the number of words with a nonzero weight.
    """
    weights = spark.sparkContext.broadcast(
        _log_odds(spark.read.schema(_MODEL_SCHEMA).parquet(model_path).toArrow())
    )

    @F.arrow_udf("double")
    def predict_probability(feature_indices: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(feature_indices)), feature_indices.value_lengths().to_numpy()
        )
        word_weights = weights.value[feature_indices.flatten().to_numpy()]
        log_odds = (
            np.bincount(row_indices, word_weights, len(feature_indices))
            + weights.value[_ARTICLE_COUNT_INDEX]
        )
        n_nonzero = np.maximum(
            np.bincount(row_indices, word_weights != 0, len(feature_indices)), 1
        )
        return pa.array((1 + np.tanh(log_odds / np.sqrt(n_nonzero) / 2)) / 2)

    return lambda text: predict_probability(_hash_words(text))


def compute_label_accuracy(scored: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled articles and the prediction accuracy on them."""
    is_correct = (F.col("predicted_label") == F.col("tone_label")).cast("int")
    return scored.filter("tone_label IN (0, 1)").agg(
        F.count("*").alias("n_labelled"), F.avg(is_correct).alias("accuracy")
    )


def learned_sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Train on labelled articles collected before `train_before`, score the holdout set, and report accuracy."""
    folder = resolve_output_folder(spark, output_dir)
    articles = read_table(spark, data_dir, "articles")
    is_training = F.col("collected_at") < F.lit(train_before).cast("timestamp_ntz")
    holdout = with_content(deduplicate_articles(articles.filter(~is_training)))

    train_scorer(
        _select_training_articles(articles.filter(is_training)),
        f"{folder}/sentiment_model",
    )
    scored = with_score(holdout, load_scorer(spark, f"{folder}/sentiment_model"))
    scored = materialize(scored.select("article_id", "title", "score", "tone_label"))
    scored = scored.withColumn("predicted_label", (F.col("score") >= 0.5).cast("int"))

    accuracy = write_report(
        compute_label_accuracy(scored), f"{folder}/sentiment_accuracy"
    )
    log.info("Held-out sentiment labels: %s", accuracy.first().asDict())
    return scored.drop("tone_label")


def learned_news_sentiment_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
) -> DataFrame:
    """Train on all labelled articles and run the news job with that model, so that stored scores reflect the text."""
    folder = resolve_output_folder(spark, output_dir)
    train_scorer(
        _select_training_articles(read_table(spark, data_dir, "articles")),
        f"{folder}/sentiment_model",
    )
    scorer = load_scorer(spark, f"{folder}/sentiment_model")
    return news_sentiment_run(spark, data_dir, folder, table=table, scorer=scorer)


def _select_training_articles(articles: DataFrame) -> DataFrame:
    """Return deduplicated labelled articles. The unlabelled majority is filtered out before the shuffle."""
    return with_content(deduplicate_articles(articles.filter("tone_label IN (0, 1)")))


def _hash_words(text: Column) -> Column:
    words = F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
    )
    return F.transform(words, lambda word: F.pmod(F.hash(word), N_WORD_FEATURES))


def _log_odds(model: pa.Table) -> np.ndarray:
    """Return each feature's log-odds of positive sentiment, with add-one smoothing. Unseen features get zero."""
    indices, n_positive, n_negative = (
        model[name].to_numpy() for name in ("slot", "n_favourable", "n_unfavourable")
    )
    weights = np.zeros(N_WORD_FEATURES + 1)
    is_word = indices != _ARTICLE_COUNT_INDEX
    weights[indices] = np.log((n_positive + 1) / (n_negative + 1))
    if is_word.any():
        weights[indices[is_word]] -= np.log(
            (n_positive[is_word] + 1).sum() / (n_negative[is_word] + 1).sum()
        )
    return weights
