"""Content features: genre term counts, TF-IDF and unit-length vectors.

Everything per movie is computed inside the movie's own row with array
functions, so the only shuffles are two tiny global aggregates (the
catalogue size and the per-genre document frequency, at most one row per
allowed genre). Both are inlined into the per-movie projection as scalar
subqueries, which Spark runs once and broadcasts as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import ALLOWED_GENRES, clean_genres, dense_vector, genre_signature


def clean_catalogue(movies: DataFrame, allowed: tuple[str, ...] = ALLOWED_GENRES) -> DataFrame:
    """``movieId, title, genres array<string>`` with only allowed genres kept."""
    return movies.select("movieId", "title", clean_genres(F.col("genres"), allowed).alias("genres"))


def raw_genre_tokens(movies: DataFrame) -> DataFrame:
    """Distinct raw tokens of the genre strings, before any cleaning."""
    tokens = movies.where(F.col("genres").isNotNull()).select(F.explode(F.split("genres", r"\|")).alias("genre"))
    return tokens.distinct()


def _term_structs(genres: Column) -> Column:
    """``array<struct<genre, tf>>``: each distinct genre with its count."""
    return F.transform(
        F.array_distinct(genres),
        lambda g: F.struct(g.alias("genre"), F.size(F.filter(genres, lambda x: x == g)).cast("long").alias("tf")),
    )


def term_counts(clean: DataFrame) -> DataFrame:
    """``movieId, genre, tf``: one row per movie and genre it contains."""
    return clean.select("movieId", F.inline(_term_structs(F.col("genres"))))


def genre_idf(clean: DataFrame) -> DataFrame:
    """``genre, df, idf`` with ``idf = ln((N + 1) / (df + 1))``.

    ``N`` counts every catalogue row, including movies without genres.
    """
    n_movies = clean.select(F.count(F.lit(1))).scalar()
    df = clean.select(F.explode(F.array_distinct("genres")).alias("genre")).groupBy("genre").agg(
        F.count(F.lit(1)).alias("df")
    )
    return df.select("genre", "df", F.log((n_movies + 1) / (F.col("df") + 1)).alias("idf"))


def idf_map(clean: DataFrame) -> Column:
    """Constant ``map<genre, idf>`` column (at most one entry per allowed genre)."""
    idf = genre_idf(clean)
    return idf.select(F.map_from_entries(F.collect_list(F.struct("genre", "idf")))).scalar()


def _weighted(genres: Column, idf: Column) -> Column:
    return F.transform(
        _term_structs(genres),
        lambda t: F.struct(t["genre"].alias("genre"), (t["tf"] * F.element_at(idf, t["genre"])).alias("weight")),
    )


def _unit(weighted: Column) -> Column:
    norm = F.sqrt(F.aggregate(weighted, F.lit(0.0), lambda acc, t: acc + t["weight"] * t["weight"]))
    kept = F.transform(weighted, lambda t: F.struct(t["genre"].alias("genre"), F.try_divide(t["weight"], norm).alias("weight")))
    # A movie whose weights are all zero has no unit vector at all.
    return F.when(norm > 0, kept).otherwise(F.array().cast("array<struct<genre:string,weight:double>>"))


def _with_idf(clean: DataFrame) -> DataFrame:
    # The constant map sits in its own column: subqueries may not appear
    # inside the lambda functions that use it.
    return clean.withColumn("_idf", idf_map(clean))


def tfidf_weights(clean: DataFrame) -> DataFrame:
    """``movieId, genre, weight`` with ``weight = tf * idf``."""
    return _with_idf(clean).select("movieId", F.inline(_weighted(F.col("genres"), F.col("_idf"))))


def genre_vectors(tagged: DataFrame, clean: DataFrame) -> DataFrame:
    """``tagged`` with ``vec``, the dense unit vector of its ``genres`` weighted as in the catalogue ``clean``.

    Names other than allowed genres are dropped; a genre that no movie has
    counts as the rarest possible.
    """
    counted = clean.select(F.count(F.lit(1))).scalar()
    idf = F.map_zip_with(
        F.map_from_arrays(F.array(*map(F.lit, ALLOWED_GENRES)), F.array_repeat("_rarest", len(ALLOWED_GENRES))), "_idf",
        lambda genre, rarest, known: F.coalesce(known, rarest),
    )
    kept = F.filter(F.coalesce("genres", F.array().cast("array<string>")), lambda g: g.isin(*ALLOWED_GENRES))
    rows = tagged.withColumns({"_idf": idf_map(clean), "_rarest": F.log(counted.cast("double") + 1)}).withColumn("_idf", idf)
    return rows.withColumn("vec", dense_unit(_unit(_weighted(kept, F.col("_idf"))))).drop("_idf", "_rarest")


def unit_vectors(clean: DataFrame) -> DataFrame:
    """Per movie: ``movieId, title, genres, signature, unit`` (array of structs).

    ``unit`` is the L2-normalised TF-IDF vector as genre/weight pairs; it is
    empty for a movie with no allowed genre.
    """
    return _with_idf(clean).select(
        "movieId",
        "title",
        "genres",
        genre_signature(F.col("genres")).alias("signature"),
        _unit(_weighted(F.col("genres"), F.col("_idf"))).alias("unit"),
    )


def unit_features(clean: DataFrame) -> DataFrame:
    """``movieId, genre, weight``: unit TF-IDF vectors, one row per genre."""
    return unit_vectors(clean).select("movieId", F.inline("unit"))


def dense_unit(unit: Column, allowed: tuple[str, ...] = ALLOWED_GENRES) -> Column:
    """Dense ``array<double>`` of a unit vector given as genre/weight pairs."""
    return dense_vector(F.map_from_entries(unit), allowed)
