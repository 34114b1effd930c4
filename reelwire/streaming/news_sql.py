"""DuckDB reference queries for the output of the news streams after all input is processed."""

from reelwire.plans.news.coverage_sql import DAILY_ENTRIES
from reelwire.plans.news.scores_sql import LAST_UPDATES

STREAM_SCORE_UPSERTS = f"""
SELECT title, CASE WHEN update_id IS NULL THEN stored.score ELSE latest.score END AS score, update_id
FROM sentiment_scores stored FULL JOIN {LAST_UPDATES} latest USING (title)
"""

STREAM_TICKER_SENTIMENT = f"""
SELECT ticker, news_date, count(*) AS n_titles, count(score) AS n_scored, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM {DAILY_ENTRIES} GROUP BY ALL
"""
