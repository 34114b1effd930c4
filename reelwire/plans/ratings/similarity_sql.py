"""Similarity queries in DuckDB SQL. Single-target queries zero-fill missing ratings and use the built-in `corr`."""

from reelwire.plans.ratings.facts_sql import AGE_GROUP
from reelwire.plans.ratings.matrix_sql import CELLS, TITLE_CORRELATION_MATRIX
from reelwire.plans.ratings.similarity import DEFAULT_TARGET

TARGET = f"'{DEFAULT_TARGET}'"

_CORRELATION_DESC = "round(correlation, 9) DESC NULLS LAST"

_COHORT_CORRELATIONS = f"""
WITH cells AS (SELECT * FROM ({CELLS}) JOIN (SELECT DISTINCT user_id, {{cohort}} AS cohort FROM users) USING (user_id))
SELECT cohort, title, nullif(corr(coalesce(x.value, 0), coalesce(y.value, 0)), 'NaN'::DOUBLE) AS correlation,
       count(x.value) AS n_raters, count(x.value + y.value) AS n_shared
FROM (SELECT DISTINCT cohort, user_id FROM cells) JOIN (SELECT DISTINCT cohort, title FROM cells) USING (cohort)
LEFT JOIN cells x USING (cohort, user_id, title)
LEFT JOIN (SELECT user_id, value FROM cells WHERE title = {TARGET}) y USING (user_id)
GROUP BY cohort, title HAVING count(y.value) > 0
"""

TARGET_TITLE_CORRELATIONS = (
    f"SELECT * EXCLUDE (cohort) FROM ({_COHORT_CORRELATIONS.format(cohort=1)})"
)

SIMILAR_MOVIES = f"""
SELECT title, row_number() OVER (ORDER BY {_CORRELATION_DESC}, title)::INT AS place, correlation
FROM ({TARGET_TITLE_CORRELATIONS}) WHERE title <> {TARGET} QUALIFY place <= 10
"""

SIMILAR_MOVIES_BY_AGE_GROUP = f"""
SELECT cohort AS age_group, row_number() OVER (PARTITION BY cohort ORDER BY {_CORRELATION_DESC}, title)::INT AS place,
       title, correlation
FROM ({_COHORT_CORRELATIONS.format(cohort=AGE_GROUP)}) WHERE title <> {TARGET} QUALIFY place <= 10
"""

_SYMMETRIC_PAIRS = f"""(
    SELECT unnest([title_a, title_b]) AS title, unnest([title_b, title_a]) AS similar_title, correlation
    FROM ({TITLE_CORRELATION_MATRIX})
)"""

SIMILAR_MOVIES_ALL_TITLES = f"""
SELECT title, row_number() OVER (PARTITION BY title ORDER BY {_CORRELATION_DESC}, similar_title)::INT AS place,
       similar_title, correlation
FROM {_SYMMETRIC_PAIRS} QUALIFY place <= 10
"""

RECOMMEND_FROM_SIMILAR_TITLES = f"""
WITH cells AS ({CELLS}), candidates AS (
    SELECT user_id, similar_title AS title, sum(value * correlation) AS score
    FROM cells JOIN ({SIMILAR_MOVIES_ALL_TITLES}) USING (title) WHERE round(correlation, 9) > 0 GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, title)::INT AS place, title,
       score
FROM candidates ANTI JOIN cells USING (user_id, title) QUALIFY place <= 10
"""

SIMILAR_TITLE_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT title, similar_title FROM {_SYMMETRIC_PAIRS} WHERE round(correlation, 9) >= 0.2
), reached (origin, title) AS (
    SELECT DISTINCT title, title FROM ({CELLS})
    UNION
    SELECT origin, similar_title FROM reached JOIN links USING (title) WHERE origin < similar_title
)
SELECT title, min(origin) AS cluster_title, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY title
"""
