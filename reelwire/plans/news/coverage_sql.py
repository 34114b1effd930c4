"""Company coverage and sentiment metrics in DuckDB SQL."""

from reelwire.plans.news.articles_sql import CLEANED_ARTICLES

DAILY_ENTRIES = """(
    SELECT DISTINCT ticker, collected_at::DATE AS news_date, title,
                    CASE WHEN score BETWEEN 0 AND 1 THEN score END AS score
    FROM articles LEFT JOIN sentiment_scores USING (title) WHERE title IS NOT NULL
)"""

TICKER_SENTIMENT_DAILY = f"""
WITH entries AS {DAILY_ENTRIES}
SELECT ticker, news_date, count(*) AS n_titles, count(score) AS n_scored, avg(score) AS avg_score,
       (SELECT avg(score) FROM entries week
        WHERE week.ticker = today.ticker AND today.news_date - week.news_date BETWEEN 0 AND 6) AS avg_score_7d
FROM entries today GROUP BY ticker, news_date
"""

TICKER_CO_COVERAGE = """
WITH coverage AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS size
    FROM (SELECT DISTINCT ticker, title FROM articles WHERE title IS NOT NULL)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_shared,
       count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM coverage a JOIN coverage b ON a.title = b.title AND a.ticker < b.ticker GROUP BY ALL
"""

TITLE_COLLISIONS = f"""
SELECT title, count(*) AS n_articles, count(DISTINCT content) AS n_contents, count(DISTINCT site) AS n_sites, winner_id,
       count(*) FILTER (content <> winner_content) AS n_overwritten
FROM (
    SELECT *, first(article_id) OVER newest AS winner_id, first(content) OVER newest AS winner_content
    FROM {CLEANED_ARTICLES} WHERE title IS NOT NULL
    WINDOW newest AS (PARTITION BY title ORDER BY collected_at DESC, article_id DESC)
) GROUP BY ALL HAVING n_contents > 1
"""
