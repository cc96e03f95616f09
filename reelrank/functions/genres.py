"""Genre string handling: splitting, cleaning and dense vector layout.

The catalogue stores genres as one pipe-separated string. Cleaning keeps only
tokens that match the allowed vocabulary exactly (case-sensitive, untrimmed),
in their original order and with repeats, so a repeated genre counts twice in
the term frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 genres a cleaned genre list may contain, in the order used for the
# positions of dense genre vectors.
ALLOWED_GENRES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX",
    "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)


def split_genres(genres: Column) -> Column:
    """Split a raw genre string on the literal pipe, without trimming.

    A null string stays null; an empty string gives one empty token.
    """
    return F.split(genres, r"\|")


def clean_genres(genres: Column, allowed: tuple[str, ...] = ALLOWED_GENRES) -> Column:
    """Cleaned genre list: allowed tokens only, order and repeats kept.

    Null or empty input, ``(no genres listed)`` and strings without any
    allowed token all give an empty array, never null.
    """
    allowed_arr = F.array(*[F.lit(g) for g in allowed])
    tokens = F.coalesce(split_genres(genres), F.array().cast("array<string>"))
    return F.filter(tokens, lambda g: F.array_contains(allowed_arr, g))


def genre_signature(cleaned: Column) -> Column:
    """Order-free key of a cleaned genre list (its sorted multiset).

    Two movies with the same signature have the same TF-IDF vector, so
    content scoring can work on signatures instead of movies.
    """
    return F.array_join(F.array_sort(cleaned), "|")


def dense_vector(weights_map: Column, allowed: tuple[str, ...] = ALLOWED_GENRES) -> Column:
    """Dense ``array<double>`` over ``allowed`` from a ``genre -> weight`` map.

    Missing genres are 0.0; a null map gives the zero vector.
    """
    return F.array(*[F.coalesce(F.element_at(weights_map, F.lit(g)), F.lit(0.0)) for g in allowed])
