"""The iterative graph algorithms in DuckDB SQL, as recursive CTEs."""

from reelwire.plans.ratings.matrix_sql import CELLS
from reelwire.plans.ratings.similarity_sql import TARGET

SUPPORTED_CORE = """
WITH RECURSIVE peeled (user_id, item_id, settled) AS (
    SELECT DISTINCT user_id, item_id, false FROM ratings
    UNION ALL
    SELECT user_id, item_id, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY item_id) > 35 AND count(*) OVER (PARTITION BY user_id) >= 3 AS stays
        FROM peeled WHERE NOT settled
    ) QUALIFY stays
)
SELECT item_id, count(*) AS n_core_raters, n_raters
FROM peeled JOIN (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM ratings GROUP BY ALL) USING (item_id)
WHERE settled GROUP BY ALL
"""

TITLE_WALK_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, title, count(*) OVER (PARTITION BY title) AS n_users,
           count(*) OVER (PARTITION BY user_id) AS n_titles
    FROM ({CELLS})
), walk (step, title, weight) AS (
    SELECT DISTINCT 0, title, (title = {TARGET})::DOUBLE FROM links WHERE {TARGET} IN (SELECT title FROM links)
    UNION ALL
    SELECT step + 1, title, 0.85 * sum(received / n_titles) + 0.15 * (title = {TARGET})::DOUBLE
    FROM (SELECT step, user_id, sum(weight / n_users) AS received FROM walk JOIN links USING (title) GROUP BY ALL)
    JOIN links USING (user_id) WHERE step < 10 GROUP BY step, title
)
SELECT title, weight FROM walk WHERE step = 10
"""

BIAS_ADJUSTED_RATINGS = """
WITH RECURSIVE votes AS MATERIALIZED (
    SELECT user_id, item_id, rating, avg(rating) OVER () AS mean FROM ratings WHERE rating IS NOT NULL
), films (pass, item_id, film_bias) AS (
    SELECT 1, item_id, sum(rating - mean) / (count(*) + 10) FROM votes GROUP BY item_id
    UNION ALL
    SELECT pass + 1, item_id, sum(rating - mean - user_bias) / (count(*) + 10)
    FROM (
        SELECT pass, user_id, sum(rating - mean - film_bias) / (count(*) + 10) AS user_bias
        FROM votes JOIN films USING (item_id) GROUP BY ALL
    ) JOIN votes USING (user_id) WHERE pass < 10 GROUP BY pass, item_id
)
SELECT item_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating, max(mean + film_bias) AS adjusted_rating
FROM votes JOIN films USING (item_id) LEFT JOIN movies USING (item_id) WHERE pass = 10 GROUP BY ALL
"""
