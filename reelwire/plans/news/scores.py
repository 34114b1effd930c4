"""Article scoring and upserts into the score table, which holds one score per title.

The raw title is the primary key. It is never normalized, and the empty string is a valid key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.scoring import Scorer, placeholder_score, word_list_scorer
from reelwire.functions.text import clean_body_text
from reelwire.operators.grouping import group_count_distinct, last_per_key
from reelwire.operators.sequences import collapse_runs
from reelwire.plans.news.articles import deduplicate_articles
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources import filesystem
from reelwire.sources.keyed_table import KeyedTable
from reelwire.sources.sql_table import TITLE_TYPE, SqlScoreTable
from reelwire.sources.tables import (
    SCHEMAS,
    quarantine,
    read_table,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

ARTICLE_ORDER = ["collected_at", "article_id"]
UPDATE_ORDER = ["scored_at", "update_id"]

ScoreTable = KeyedTable | SqlScoreTable


def with_score(articles: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Add a `score` column by applying `scorer` to `content`, or a placeholder score if no scorer is given."""
    score = (
        scorer(F.col("content"))
        if scorer
        else placeholder_score(F.concat_ws("\n", "title", "content"))
    )
    return articles.withColumn("score", score.cast("double"))


def with_content(articles: DataFrame) -> DataFrame:
    """Replace the `body` column of collected articles with cleaned `content`."""
    return articles.withColumn("content", clean_body_text("body")).drop("body")


def get_latest_per_title(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each title. Rows with a null title have no key and are dropped."""
    return last_per_key(rows.filter("title IS NOT NULL"), ["title"], order_by)


def quarantine_untitled(rows: DataFrame, path: str) -> int:
    return quarantine(rows.filter("title IS NULL"), path, "rows without a title")


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SCHEMAS["sentiment_scores"], ["title"])


def read_initial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pre-existing scores from `data_dir`, or return an empty DataFrame if the table does not exist."""
    if filesystem.exists(spark, table_path(data_dir, "sentiment_scores")):
        return read_table(spark, data_dir, "sentiment_scores")
    return spark.createDataFrame([], SCHEMAS["sentiment_scores"])


def open_score_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: ScoreTable | str | None = None,
) -> ScoreTable:
    """Open `table`, given as an instance or a path, defaulting to the table under `output_dir`.

    On first use, the table is seeded with the initial scores.
    """
    if not isinstance(table, ScoreTable):
        table = score_table(spark, table or f"{output_dir}/sentiment_scores")
    table.create(read_initial_scores(spark, data_dir))
    return table


def read_scores(
    spark: SparkSession, data_dir: str, table: ScoreTable | str | None = None
) -> DataFrame:
    """Read the committed scores from `table` (an instance or a path), or the initial scores if it is None."""
    if table is None:
        return read_initial_scores(spark, data_dir)
    if isinstance(table, str):
        filesystem.require_paths(spark, f"{table}/_commits")
        table = score_table(spark, table)
    return table.read()


def merge_with_outcomes(table: ScoreTable, scores: DataFrame) -> DataFrame:
    """Upsert materialized `scores` and return the table with an `outcome` per title: inserted, updated or kept.

    Any extra columns in `scores` are appended after `outcome` and are null for kept titles.
    """
    existing_titles = (table.read() if table.exists() else scores.limit(0)).select(
        "title", F.lit("updated").alias("outcome")
    )
    if isinstance(table, SqlScoreTable):
        # JDBC reads are lazy, so snapshot the existing titles before the merge changes them.
        existing_titles = materialize(existing_titles)
    table.merge(scores)
    extra_cols = [name for name in scores.columns if name not in ("title", "score")]
    outcomes = (
        scores.join(existing_titles, "title", "left")
        .select("title", "outcome", *extra_cols)
        .fillna("inserted", ["outcome"])
    )
    return table.read().join(outcomes, "title", "left").fillna("kept", ["outcome"])


def get_latest_articles(articles: DataFrame) -> DataFrame:
    """Return the most recently collected article for each title."""
    return get_latest_per_title(
        articles.select("title", *ARTICLE_ORDER, "body"), ARTICLE_ORDER
    )


def score_titles(articles: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Score the latest article for each title. Superseded articles are never scored."""
    counts = group_count_distinct(articles, ["title"], "article_id", "n_articles")
    scored = with_score(with_content(get_latest_articles(articles)), scorer).join(
        counts, "title"
    )
    return scored.select("title", "article_id", "n_articles", "content", "score")


def backfill(
    table: ScoreTable, articles: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Score and upsert the titles that have no score, and return the table with each title's outcome."""
    unscored = get_latest_articles(articles).join(
        table.read().filter("score IS NOT NULL"), "title", "left_anti"
    )
    scores = materialize(
        with_score(with_content(unscored), scorer).select(
            "title", "score", "article_id"
        )
    )
    return merge_with_outcomes(table, scores).replace("updated", "filled", ["outcome"])


def build_score_versions(initial_scores: DataFrame, updates: DataFrame) -> DataFrame:
    # Initial scores have a null timestamp, so they sort before all updates to the same title.
    changes = (
        updates.filter("title IS NOT NULL")
        .select("title", "score", *UPDATE_ORDER)
        .distinct()
    )
    all_scores = changes.unionByName(initial_scores, allowMissingColumns=True)
    return collapse_runs(all_scores, ["title"], UPDATE_ORDER, ["score"]).selectExpr(
        "title",
        "int(run_no) AS version_no",
        "score",
        "update_id",
        "scored_at AS valid_from",
        "next_run.scored_at AS valid_to",
    )


def score_articles(
    spark: SparkSession, data_dir: str, *, scorer: Scorer | None = None
) -> DataFrame:
    """Return one score per title, computed from the most recently collected article with that title."""
    articles = read_table(spark, data_dir, "articles")
    log.info(
        "Left out %d articles without a title",
        deduplicate_articles(articles.filter("title IS NULL")).count(),
    )
    return score_titles(articles, scorer)


def score_with_own_scorer(
    spark: SparkSession, data_dir: str, *, scorer: Scorer | None = None
) -> DataFrame:
    """Score every collected article with a custom `scorer`, defaulting to the word-list scorer."""
    articles = with_content(
        deduplicate_articles(read_table(spark, data_dir, "articles"))
    )
    return with_score(articles, scorer or word_list_scorer()).select(
        "article_id", "ticker", "title", "score"
    )


def upsert_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
) -> DataFrame:
    """Upsert pending score updates into the score table, and return it with each title's outcome."""
    folder = resolve_output_folder(spark, output_dir)
    updates = read_table(spark, data_dir, "score_updates")
    table, latest_updates, _ = run_concurrently(
        spark,
        partial(open_score_table, spark, data_dir, folder, table),
        partial(
            materialize,
            get_latest_per_title(updates, UPDATE_ORDER).select("title", "score"),
        ),
        partial(
            quarantine_untitled, updates, f"{folder}/quarantine/updates_without_title"
        ),
    )
    return merge_with_outcomes(table, latest_updates)


def upsert_scores_sql_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str = "",
    table_name: str = "sentiment_scores",
    properties: Mapping[str, str] | None = None,
    title_type: str = TITLE_TYPE,
) -> DataFrame:
    """Upsert pending score updates into a database table at the JDBC `url`, and read it back.

    In local mode, `url` is optional and defaults to an embedded Derby database in the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    updates = read_table(spark, data_dir, "score_updates")
    table = SqlScoreTable(
        spark,
        url or embedded_database(spark, folder),
        table_name,
        properties or {},
        title_type,
    )
    table.create(read_initial_scores(spark, data_dir))
    quarantine_untitled(updates, f"{folder}/quarantine/updates_without_title")
    table.merge(get_latest_per_title(updates, UPDATE_ORDER))
    return table.read()


def backfill_missing_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score only the collected titles that have no score yet, leaving every existing score untouched."""
    articles = read_table(spark, data_dir, "articles")
    return backfill(
        open_score_table(
            spark, data_dir, resolve_output_folder(spark, output_dir), table
        ),
        articles,
        scorer,
    )


def score_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each title's score history with validity intervals (SCD Type 2), since upserts keep only the latest."""
    history = build_score_versions(
        read_initial_scores(spark, data_dir),
        read_table(spark, data_dir, "score_updates"),
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/score_change_history"
    )


def embedded_database(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of an embedded Derby database in `folder`, for trying out the jobs in local mode."""
    location = urlsplit(folder)
    if spark.sparkContext.master.split("[")[0] != "local" or location.scheme not in (
        "",
        "file",
    ):
        raise ValueError(
            "An embedded database is visible to one process only; pass the JDBC url of a shared one."
        )
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{location.path}/database;create=true"
