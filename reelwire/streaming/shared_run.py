"""Run the news job and both score streams sequentially on a shared score table, writing a company report after each."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.scoring import Scorer, word_list_scorer
from reelwire.operators.pages import SITE_PROFILES, Profiles
from reelwire.plans.news.coverage import select_daily_titles, compute_sentiment_trend
from reelwire.plans.news.job import run_from_folder
from reelwire.plans.news.scores import ScoreTable, open_score_table
from reelwire.scratch import resolve_output_folder
from reelwire.sources import filesystem
from reelwire.sources.tables import read_table, table_path, write_table
from reelwire.streaming.news import stream_score_upserts, stream_sentiment_scores
from reelwire.streaming.runner import FILES_PER_BATCH

_INPUTS = ("search_pages", "article_pages", "score_updates", "articles")


def shared_score_table_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
    profiles: Profiles = SITE_PROFILES,
    scorer: Scorer | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert scores from the news job, page stream and update stream into `table`, reporting after each `stage`.

    The default scorer counts word list matches. Each output directory holds one run: restarting with the same directory
    resumes after the last completed stage, so an earlier stage never overwrites the scores of a later one.
    """
    filesystem.require_paths(spark, *(table_path(data_dir, name) for name in _INPUTS))
    output_root = resolve_output_folder(spark, output_dir)
    scoring_kwargs = {"profiles": profiles, "scorer": scorer or word_list_scorer()}
    scores = open_score_table(spark, data_dir, output_root, table)
    reports_dir = f"{output_root}/company_reports"

    def run_news_job() -> None:
        job_articles = run_from_folder(
            spark, data_dir, output_root, scores, **scoring_kwargs
        ).articles
        daily_titles = select_daily_titles(
            read_table(spark, data_dir, "articles")
        ).union(select_daily_titles(job_articles, "searched_at"))
        write_table(daily_titles.distinct(), f"{reports_dir}/entries")

    stream_kwargs = {
        "output_dir": output_root,
        "table": scores,
        "files_per_batch": files_per_batch,
    }
    stages = {
        1: run_news_job,
        2: partial(
            stream_sentiment_scores, spark, data_dir, **stream_kwargs, **scoring_kwargs
        ),
        3: partial(stream_score_upserts, spark, data_dir, **stream_kwargs),
    }
    for stage, run_stage in stages.items():
        if not filesystem.exists(spark, f"{reports_dir}/_finished/{stage}"):
            run_stage()
            trend = compute_sentiment_trend(
                spark.read.parquet(f"{reports_dir}/entries"), scores.read()
            )
            write_table(
                trend.select(F.lit(stage).alias("stage"), "*"),
                f"{reports_dir}/stage-{stage}",
            )
            filesystem.create_marker(spark, f"{reports_dir}/_finished/{stage}")
    return reduce(
        DataFrame.union,
        (spark.read.parquet(f"{reports_dir}/stage-{stage}") for stage in stages),
    )
