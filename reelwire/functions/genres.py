"""The 19 genre flags of the film catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre names, in the order of the flag columns in the film file.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Childrens",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# Flag column -> genre name.
GENRE_FLAGS = {f"genre_{genre.lower().replace('-', '_')}": genre for genre in GENRES}


def build_genre_array() -> Column:
    """Build an array of a film's genres, sorted by code point. A flag is treated as set only if it is exactly 1."""
    sorted_flags = sorted(GENRE_FLAGS, key=GENRE_FLAGS.get)
    genre_exprs = ", ".join(
        f"if({flag} = 1, '{GENRE_FLAGS[flag]}', NULL)" for flag in sorted_flags
    )
    return F.expr(f"array_compact(array({genre_exprs}))")
