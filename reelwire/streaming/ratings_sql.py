"""DuckDB reference queries for the output of the rating streams after all input is processed."""

from reelwire.plans.ratings.audience_sql import TOP_GENRES
from reelwire.plans.ratings.facts_sql import FILM_GENRES, RATED_AT
from reelwire.plans.ratings.rankings_sql import TOP_RATED_FILMS

STREAM_TOP_RATED_MOVIES = f"""
SELECT item_id, place, title, avg_rating, n_raters FROM {TOP_RATED_FILMS} JOIN movies USING (item_id)
"""

STREAM_TOP_GENRES = f"SELECT * FROM ({TOP_GENRES}) WHERE n_ratings > 0"

STREAM_DAILY_GENRE_RATINGS = f"""
SELECT ({RATED_AT})::DATE AS rated_date, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN {FILM_GENRES} USING (item_id) WHERE rated_date IS NOT NULL GROUP BY ALL
"""
