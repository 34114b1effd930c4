"""The film rankings in DuckDB SQL."""

from reelwire.plans.ratings.facts_sql import AGE_GROUP, FILM_GENRES, RATED_AT

_STATS = "avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_raters"
_ORDER_BY_RATING_DESC = "ORDER BY avg_rating DESC NULLS LAST, item_id"

TOP_RATED_FILMS = f"""(
    SELECT *, row_number() OVER ({_ORDER_BY_RATING_DESC})::INT AS place
    FROM (SELECT item_id, {_STATS} FROM ratings WHERE item_id IS NOT NULL GROUP BY ALL)
    WHERE n_raters > 35 QUALIFY place <= 20
)"""

TOP_RATED_MOVIES = f"""
SELECT item_id, place, avg_rating, movies.* EXCLUDE (item_id) FROM {TOP_RATED_FILMS} JOIN movies USING (item_id)
"""

TOP_RATED_BY_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre {_ORDER_BY_RATING_DESC})::INT AS place, item_id, title, avg_rating, n_raters
FROM (SELECT genre, item_id, {_STATS} FROM ratings JOIN {FILM_GENRES} USING (item_id) GROUP BY ALL)
JOIN movies USING (item_id)
WHERE n_raters > 35 QUALIFY place <= 20
"""

TOP_RATED_BY_AGE_GROUP = f"""
SELECT age_group, row_number() OVER (PARTITION BY age_group {_ORDER_BY_RATING_DESC})::INT AS place, item_id, title, avg_rating,
       n_raters
FROM (SELECT {AGE_GROUP} AS age_group, item_id, {_STATS} FROM ratings JOIN users USING (user_id) GROUP BY ALL)
JOIN movies USING (item_id)
WHERE n_raters > 35 AND age_group IS NOT NULL QUALIFY place <= 20
"""

TOP_RATED_BY_YEAR = f"""
WITH placed AS (
    SELECT rated_year, row_number() OVER (PARTITION BY rated_year {_ORDER_BY_RATING_DESC})::INT AS place, item_id, title,
           avg_rating
    FROM (SELECT year({RATED_AT})::INT AS rated_year, item_id, {_STATS} FROM ratings GROUP BY ALL)
    JOIN movies USING (item_id)
    WHERE n_raters > 35 AND rated_year IS NOT NULL
)
SELECT placed.*, earlier.place AS previous_place
FROM placed LEFT JOIN placed earlier ON earlier.item_id = placed.item_id AND earlier.rated_year = placed.rated_year - 1
WHERE placed.place <= 20
"""

MOVIE_RATING_STATS = """
SELECT item_id, nullif(title, '') AS title, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters,
       avg(rating) AS avg_rating
FROM ratings LEFT JOIN movies USING (item_id) GROUP BY ALL
"""

WELL_SUPPORTED_RATINGS = """
SELECT *, count(DISTINCT user_id) OVER (PARTITION BY item_id) AS n_raters FROM ratings QUALIFY n_raters > 35
"""
