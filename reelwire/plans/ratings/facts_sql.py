"""The fact-table queries in DuckDB SQL, and SQL fragments shared by the other rating queries."""

from reelwire.functions.genres import GENRE_FLAGS

AGE_GROUP = """CASE WHEN age >= 45 THEN '45 and older' WHEN age >= 35 THEN '35-45'
                    WHEN age >= 25 THEN '25-35' WHEN age >= 20 THEN '20-25' END"""

RATED_AT = "CASE WHEN rated_epoch BETWEEN 0 AND 253402300799 THEN make_timestamp(rated_epoch * 1000000) END"

MOVIE_GENRES_LONG = "\nUNION ALL ".join(
    f"SELECT item_id, '{genre}' AS genre, title, {flag} AS is_genre, coalesce({flag} = 1, false) AS flagged FROM movies"
    for flag, genre in GENRE_FLAGS.items()
)

FILM_GENRES = f"(SELECT item_id, genre FROM ({MOVIE_GENRES_LONG}) WHERE flagged)"

ENRICHED_RATINGS = f"""
SELECT user_id, item_id, rating, {RATED_AT} AS rated_at, age, {AGE_GROUP} AS age_group, gender, occupation, zip_code,
       title, coalesce(genres, []) AS genres
FROM ratings JOIN users USING (user_id) JOIN movies USING (item_id)
LEFT JOIN (SELECT item_id, list(genre ORDER BY genre) AS genres FROM {FILM_GENRES} GROUP BY ALL) USING (item_id)
"""

JSON_TABLE_HANDOFF = f"""
SELECT user_id, item_id, rating, {RATED_AT} AS rated_at, age, occupation, zip_code, title, release_date,
       video_release_date
FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN movies USING (item_id)
"""

RATINGS_INTEGRITY_AUDIT = f"""
WITH checked AS (
    SELECT user_id, item_id,
           user_id NOT IN (SELECT user_id FROM users) AS unknown_user,
           item_id NOT IN (SELECT item_id FROM movies) AS unknown_item,
           rating IS NULL AS null_rating,
           rating NOT BETWEEN 1 AND 5 AS off_scale_rating,
           count(*) OVER (PARTITION BY user_id, item_id) > 1 AS repeated_vote,
           user_id IN (SELECT user_id FROM users WHERE age IS NULL OR age < 20) AS no_age_group,
           user_id IN (SELECT user_id FROM users WHERE occupation IS NULL) AS no_occupation,
           item_id IN (SELECT item_id FROM movies EXCEPT SELECT item_id FROM {FILM_GENRES}) AS no_genre,
           item_id IN (SELECT a.item_id FROM movies a JOIN movies b USING (title) WHERE a.item_id <> b.item_id)
               AS shared_title
    FROM ratings
)
SELECT finding, count(*) FILTER (found) AS n_rows, count(DISTINCT user_id) FILTER (found) AS n_users,
       count(DISTINCT item_id) FILTER (found) AS n_items
FROM (SELECT 1 AS always) LEFT JOIN checked ON true
UNPIVOT INCLUDE NULLS (found FOR finding IN (COLUMNS(* EXCLUDE (always, user_id, item_id))))
GROUP BY finding
"""

MERGE_CURRENT_RATINGS = """
SELECT user_id, item_id, rating, rated_epoch,
       CASE WHEN bool_and(delivered) OVER vote THEN 'inserted' WHEN bool_or(delivered) OVER vote THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT *, coalesce(rated_epoch >= 1704067200, false) AS delivered FROM ratings)
WINDOW vote AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (vote ORDER BY rated_epoch DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""
