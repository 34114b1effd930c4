"""The audience reports in DuckDB SQL."""

from reelwire.functions.genres import GENRE_FLAGS
from reelwire.plans.ratings.facts_sql import AGE_GROUP, FILM_GENRES

MEAN_AGE_BY_OCCUPATION = "SELECT occupation, avg(age) AS mean_age FROM users WHERE occupation IS NOT NULL GROUP BY ALL"

SEGMENT_GENRE_COUNTS = f"""
WITH votes AS (
    SELECT {AGE_GROUP} AS age_group, occupation, genre, item_id
    FROM ratings JOIN users USING (user_id) JOIN {FILM_GENRES} USING (item_id)
), segments AS (
    SELECT unnest(['20-25', '25-35', '35-45', '45 and older']) AS age_group, occupation
    FROM (SELECT DISTINCT occupation FROM votes WHERE occupation IS NOT NULL)
), combinations AS (
    SELECT *, unnest((SELECT list(DISTINCT genre) FROM votes)) AS genre FROM segments
)
SELECT age_group, occupation, genre, count(item_id) AS n_ratings
FROM combinations LEFT JOIN votes USING (age_group, occupation, genre) GROUP BY ALL
"""

TOP_GENRES = f"""
SELECT * FROM ({SEGMENT_GENRE_COUNTS})
QUALIFY row_number() OVER (PARTITION BY age_group, occupation ORDER BY n_ratings DESC, genre) = 1
"""

_SUMMARY_AGGREGATES = "count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating"

AUDIENCE_SUMMARY = f"""
WITH votes AS (
    SELECT {AGE_GROUP} AS age_group, occupation, user_id, item_id, rating
    FROM ratings JOIN users USING (user_id) WHERE age >= 20 AND occupation IS NOT NULL
)
SELECT age_group, occupation, genre, {_SUMMARY_AGGREGATES}
FROM votes JOIN {FILM_GENRES} USING (item_id) GROUP BY genre, CUBE (age_group, occupation)
UNION ALL
SELECT age_group, occupation, NULL, {_SUMMARY_AGGREGATES}
FROM votes SEMI JOIN {FILM_GENRES} USING (item_id) GROUP BY CUBE (age_group, occupation) HAVING count(*) > 0
"""

USER_GENRE_MATRIX = f"""
SELECT user_id, {", ".join(f"coalesce(avg(rating) FILTER ({flag} = 1), 0) AS {flag}" for flag in GENRE_FLAGS)}
FROM ratings JOIN users USING (user_id) JOIN movies USING (item_id) WHERE rating IS NOT NULL GROUP BY user_id
"""
