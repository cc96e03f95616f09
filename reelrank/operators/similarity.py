"""Content similarity: movies most like a given movie or taste profile.

Cosine similarity of unit TF-IDF genre vectors is their dot product. All
movies with the same genre multiset (signature) share one vector and so
score identically, and ties are broken by the smaller movie id. Hence only
the lowest-id movies of each signature can ever reach a top-k list. Namesakes
of the query are left out, so ``k`` movies of each title, and of those the
``2k`` lowest ids, stand for a signature: without any one title, the ``k``
lowest are still there, and the result is exact. A signature is scored once,
for all its movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.functions.scoring import RANK_DECIMALS, rank_key
from reelrank.operators.features import dense_unit, unit_vectors
from reelrank.operators.topk import top_k_by_dot

# Rounding to RANK_DECIMALS moves a score by at most half a unit.
_SLACK = 1.5 * 10.0 ** (-RANK_DECIMALS)


def resolve_titles(query_titles: DataFrame, movies: DataFrame) -> DataFrame:
    """``query_title, movieId``: the lowest movie id with exactly that title.

    Titles are compared exactly; unmatched titles give no row. Namesakes are
    collapsed before the join, so a title shared by many movies costs one row.
    """
    first_id = movies.groupBy("title").agg(F.min("movieId").alias("movieId"))
    return query_titles.select("query_title").distinct().join(
        first_id, F.col("query_title") == F.col("title")
    ).select("query_title", "movieId")


def movie_vectors(clean: DataFrame) -> DataFrame:
    """``movieId, title, title_key, signature, vec`` for every catalogue movie.

    ``title_key`` is the lowest movie id with the same title, so namesakes
    share it; ``vec`` is the dense unit vector (zero without genres).
    """
    units = unit_vectors(clean)
    keys = clean.groupBy("title").agg(F.min("movieId").alias("title_key"))
    return units.join(keys, "title").select(
        "movieId", "title", "title_key", "signature", dense_unit(F.col("unit")).alias("vec")
    )


def signature_representatives(vectors: DataFrame, k: int) -> DataFrame:
    """Movies that can reach a top-``k`` list, whichever title is left out of it."""
    same_title = Window.partitionBy("signature", "title_key").orderBy("movieId")
    signature = Window.partitionBy("signature").orderBy("movieId")
    few = vectors.withColumn("_pos", F.row_number().over(same_title)).where(F.col("_pos") <= k)
    return few.withColumn("_pos", F.row_number().over(signature)).where(F.col("_pos") <= 2 * k).drop("_pos")


def _as_items(df: DataFrame, exclude: bool = True) -> DataFrame:
    excl = F.col("title_key") if exclude else F.lit(None).cast("long")
    return df.select(F.col("movieId").alias("iid"), F.col("vec").alias("ivec"), excl.alias("iexcl"), "signature")


def _with_places(movies: DataFrame) -> DataFrame:
    """Items and their ``signature``, with their signature's lowest id as ``first``, its ``size`` and the item's ``place`` in it."""
    own = Window.partitionBy("signature")
    return session.scratch_table(
        movies.select(
            "iid", "ivec", "iexcl", F.min("iid").over(own).alias("first"), F.count(F.lit(1)).over(own).alias("size"),
            F.row_number().over(own.orderBy("iid")).alias("place"),
        ),
        "signatures",
    )


def _best_signatures(queries: DataFrame, placed: DataFrame) -> DataFrame:
    """``qid, rank, first, score``: the ``qk`` signatures that suit each query best, ties to the one with the lowest id."""
    items = placed.where("place = 1").select("iid", "ivec", F.lit(None).cast("long").alias("iexcl"))
    return top_k_by_dot(queries, items, round_ranking=True, rank_slack=_SLACK).withColumnRenamed("iid", "first")


def _best_movies(signatures: DataFrame, placed: DataFrame) -> DataFrame:
    """``qid, rank, iid, iexcl, score``: each query's ``qk`` best items, from its best ``signatures``, which also have ``qk``.

    A signature behind enough better movies is left out. Each one ranked
    before it has a movie that comes before all of its own, so of the n-th
    only the ``qk - n + 1`` lowest ids count.
    """
    key = F.round(rank_key(F.col("score")) * 10**RANK_DECIMALS).cast("long")
    better = Window.partitionBy("qid").orderBy(F.desc("key")).rangeBetween(Window.unboundedPreceding, -1)
    sized = signatures.join(placed.where("place = 1").select("first", "size"), "first").withColumn("key", key)
    near = sized.withColumn("ahead", F.coalesce(F.sum("size").over(better), F.lit(0))).where("ahead < qk").drop("size", "ahead")
    movies = near.join(placed.select("first", "iid", "iexcl", "place"), "first").where("place <= qk - rank + 1")
    order = Window.partitionBy("qid").orderBy(F.desc("key"), "iid")
    return movies.withColumn("rank", F.row_number().over(order)).where("rank <= qk").select("qid", "rank", "iid", "iexcl", "score")


def similar_to_movies(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Top ``qk`` movies per query by cosine, namesakes of the query excluded.

    ``queries``: ``qid bigint, movieId bigint, qk int`` (the query movie and
    how many neighbours it wants). Returns ``qid, rank, movieId,
    content_score``, ranked by the score rounded to six decimals, then movie
    id.

    Query movies of one signature share a list, from which each takes twice as
    many movies as it wants and leaves out its own namesakes. Only where these
    are more than half of them is a movie scored by itself.
    """
    k_max = max(1, queries.agg(F.max("qk")).first()[0] or 1)
    reps = session.scratch_table(_as_items(signature_representatives(vectors, k_max)), "signature_representatives")
    asked = session.scratch_table(
        queries.where(F.col("qk") > 0).join(vectors.select("movieId", "title_key", "signature", "vec"), "movieId"), "similar_to_movies"
    )
    lists = session.scratch_table(_signature_lists(asked, reps), "signature_lists")
    others = F.filter(F.slice("best", F.lit(1), 2 * F.col("qk")), lambda b: b["title_key"] != F.col("title_key"))
    whole = (F.size("best") < F.col("length")) & (F.size("best") <= 2 * F.col("qk"))
    listed = asked.drop("vec").join(lists, "signature").select("qid", "qk", others.alias("others"), whole.alias("whole"))
    enough = F.col("whole") | (F.size("others") >= F.col("qk"))
    shared = listed.where(enough).select("qid", F.posexplode(F.slice("others", F.lit(1), F.col("qk"))).alias("pos", "b"))
    crowded = asked.join(listed.where(~enough).select("qid"), "qid", "left_semi").select(
        "qid", F.col("vec").alias("qvec"), "qk", F.col("title_key").alias("qexcl")
    )
    ranked = top_k_by_dot(crowded, reps.drop("signature"), round_ranking=True, rank_slack=_SLACK)
    return shared.select("qid", (F.col("pos") + 1).alias("rank"), "b.movieId", F.col("b.score").alias("content_score")).unionByName(
        ranked.select("qid", "rank", F.col("iid").alias("movieId"), F.col("score").alias("content_score"))
    )


def _signature_lists(asked: DataFrame, items: DataFrame) -> DataFrame:
    """``signature, length, best``: the ``length`` best items of each signature in ``asked``, all of them if fewer, best first."""
    wanted = asked.groupBy("signature").agg(
        F.min("movieId").alias("qid"), F.first("vec").alias("qvec"), (2 * F.max("qk")).cast("int").alias("qk")
    )
    wanted = session.scratch_table(wanted.withColumn("qexcl", F.lit(None).cast("long")), "signatures")
    placed = _with_places(items)
    ranked = _best_movies(_best_signatures(wanted.drop("signature"), placed).join(wanted.select("qid", "qk"), "qid"), placed)
    place = F.struct("rank", F.col("iid").alias("movieId"), F.col("iexcl").alias("title_key"), "score")
    best = ranked.groupBy("qid").agg(F.sort_array(F.collect_list(place)).alias("best"))
    return wanted.select("qid", "signature", F.col("qk").alias("length")).join(best, "qid").drop("qid")


def similar_to_profiles(vectors: DataFrame, profiles: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` catalogue movies per profile vector, no exclusion.

    ``profiles``: ``qid bigint, qvec array<double>`` (dense, in allowed genre
    order). Returns ``qid, rank, movieId, content_score``.
    """
    placed = _with_places(_as_items(signature_representatives(vectors, k), exclude=False))
    ranked = _best_movies(_best_signatures(_as_unit_queries(profiles, k), placed).withColumn("qk", F.lit(k)), placed)
    return ranked.select("qid", "rank", F.col("iid").alias("movieId"), F.col("score").alias("content_score"))


def releases_for_profiles(releases: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` releases per profile vector: ``qid, rank``, the release's columns and ``content_score``.

    ``releases`` are those of one snapshot, with ``id, popularity, vec``. Ties
    go to the more popular release, then to the lower id.
    """
    order = Window.orderBy(F.desc_nulls_last("popularity"), "id")  # one day's snapshot, a few pages
    placed = session.scratch_table(releases.withColumn("place", F.row_number().over(order).cast("long")), "releases_for_profiles")
    items = placed.select(F.col("place").alias("iid"), F.col("vec").alias("ivec"), F.lit(None).cast("long").alias("iexcl"))
    ranked = top_k_by_dot(_as_unit_queries(profiles, k), items, round_ranking=True, rank_slack=_SLACK)
    return ranked.join(placed, F.col("iid") == F.col("place")).drop("iid", "place", "vec").withColumnRenamed("score", "content_score")


def _as_unit_queries(profiles: DataFrame, k: int) -> DataFrame:
    # Item vectors are unit or zero, so scaling the profile to unit length
    # turns its dot products into cosines; a zero profile stays zero.
    norm = F.sqrt(F.aggregate("qvec", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform("qvec", lambda x: x / norm)).otherwise(F.col("qvec"))
    return profiles.select("qid", unit.alias("qvec"), F.lit(k).alias("qk"), F.lit(None).cast("long").alias("qexcl"))


def similar_all_movies(vectors: DataFrame, k: int = 15) -> DataFrame:
    """``movieId, rank, similar_movieId, content_score`` for every movie."""
    queries = vectors.select(F.col("movieId").alias("qid"), "movieId", F.lit(k).alias("qk"))
    out = similar_to_movies(vectors, queries)
    return out.select(
        F.col("qid").alias("movieId"), "rank", F.col("movieId").alias("similar_movieId"), "content_score"
    )


def unchanged_movies(before: DataFrame, today: DataFrame) -> DataFrame:
    """``movieId`` of the movies with the same genres and the same namesakes in both ``movie_vectors`` tables.

    Movies that share a title now and shared one then are counted together. If
    there are as many of them as movies with either title, both groups are the
    same.
    """
    both = today.select("movieId", "signature", F.col("title_key").alias("now")).join(
        before.select("movieId", F.col("signature").alias("signature_then"), F.col("title_key").alias("then")), "movieId"
    )
    sizes = lambda vectors, key: vectors.groupBy(F.col("title_key").alias(key)).agg(F.count(F.lit(1)).alias(f"{key}_size"))
    same_namesakes = (
        both.groupBy("now", "then").agg(F.count(F.lit(1)).alias("shared"))
        .join(sizes(today, "now"), "now").join(sizes(before, "then"), "then")
        .where((F.col("shared") == F.col("now_size")) & (F.col("shared") == F.col("then_size")))
    )
    same_genres = both.where(F.col("signature") == F.col("signature_then"))
    return same_genres.join(same_namesakes, ["now", "then"], "left_semi").select("movieId")


def updated_neighbours(stored: DataFrame, before: DataFrame, today: DataFrame, k: int = 15) -> DataFrame:
    """The neighbour table ``stored`` for ``before``, brought up to ``today``; ``recomputed`` marks new lists.

    Only movies that are new or whose genres or namesakes changed are scored,
    against all of today's movies. Other movies keep their lists as they are.
    """
    kept = unchanged_movies(before, today)
    changed = today.join(kept, "movieId", "left_anti").select(F.col("movieId").alias("qid"), "movieId", F.lit(k).alias("qk"))
    fresh = similar_to_movies(today, changed).select(
        F.col("qid").alias("movieId"), "rank", F.col("movieId").alias("similar_movieId"), "content_score"
    )
    old = stored.join(kept, "movieId", "left_semi")
    return old.withColumn("recomputed", F.lit(False)).unionByName(fresh.withColumn("recomputed", F.lit(True)))


def similar_by_title(vectors: DataFrame, movies: DataFrame, title: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` movies like the movie a one-column ``query_title`` frame names.

    Returns ``query_title, rank, movieId, title, content_score``; an unknown
    title gives no rows.
    """
    resolved = resolve_titles(title, movies)
    queries = resolved.select(F.col("movieId").alias("qid"), "movieId", F.lit(k).alias("qk"))
    out = similar_to_movies(vectors, queries)
    return (
        out.join(resolved.select(F.col("movieId").alias("qid"), "query_title"), "qid")
        .join(movies.select("movieId", "title"), "movieId")
        .select("query_title", "rank", "movieId", "title", "content_score")
    )
