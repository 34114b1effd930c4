"""Article scoring and score upserts in DuckDB SQL."""

from reelwire.plans.news.articles_sql import CLEANED_ARTICLES

LAST_UPDATES = """(
    SELECT * FROM score_updates WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY scored_at DESC, update_id DESC) = 1
)"""

SCORE_ARTICLES = f"""
SELECT title, article_id, count(*) OVER (PARTITION BY title) AS n_articles, content,
       ('0x' || md5('42:' || title || chr(10) || content)[:8])::BIGINT / 4294967296 AS score
FROM {CLEANED_ARTICLES} WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY collected_at DESC, article_id DESC) = 1
"""

SCORE_WITH_OWN_SCORER = f"""
SELECT article_id, ticker, title, (good + 1) / (good + bad + 2) AS score
FROM (
    SELECT *, list_transform(regexp_extract_all(content, '[A-Za-z]+'), lambda w: lower(w)) AS words,
           len(list_filter(words, lambda w: w IN ('rose', 'surged', 'grew', 'strong', 'promising', 'healthy'))) AS good,
           len(list_filter(words, lambda w: w IN ('fell', 'slumped', 'shrank', 'weak', 'worrying', 'bleak'))) AS bad
    FROM {CLEANED_ARTICLES}
)
"""

UPSERT_SCORES = f"""
SELECT title, CASE WHEN update_id IS NULL THEN stored.score ELSE latest.score END AS score,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN stored.title IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM sentiment_scores stored FULL JOIN {LAST_UPDATES} latest USING (title)
"""

UPSERT_SCORES_SQL_TABLE = f"SELECT title, score FROM ({UPSERT_SCORES})"

BACKFILL_MISSING_SCORES = f"""
SELECT title, coalesce(stored.score, fresh.score) AS score,
       CASE WHEN article_id IS NULL THEN 'kept' WHEN stored.title IS NULL THEN 'inserted' ELSE 'filled' END AS outcome,
       article_id
FROM sentiment_scores stored FULL JOIN (
    SELECT * FROM ({SCORE_ARTICLES}) WHERE title NOT IN (SELECT title FROM sentiment_scores WHERE score IS NOT NULL)
) fresh USING (title)
"""

SCORE_CHANGE_HISTORY = """
WITH entries AS (
    SELECT DISTINCT title, score, update_id, scored_at FROM score_updates WHERE title IS NOT NULL
    UNION ALL BY NAME SELECT * FROM sentiment_scores
), starts AS (
    SELECT * FROM entries WINDOW history AS (PARTITION BY title ORDER BY scored_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER history = 1 OR score IS DISTINCT FROM lag(score) OVER history
)
SELECT title, row_number() OVER history::INT AS version_no, score, update_id, scored_at AS valid_from,
       lead(scored_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY title ORDER BY scored_at NULLS FIRST, update_id)
"""
