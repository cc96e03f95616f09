"""Collaborative filtering: ALS training and factor-based candidates.

Training uses Spark ML's ALS on the current-rating table. Candidate
generation takes any pair of factor tables (``id, features``), trained or
supplied, and ranks every item for every user with the blocked top-k scorer:
ties go to the smaller movie id, and already-rated movies stay in.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.topk import pairs_scored, top_k_by_dot

CANDIDATES_PER_USER = 10
#: Ratings one block of users or items should hold, and the fewest blocks.
RATINGS_PER_BLOCK, LEAST_BLOCKS = 1_000_000, 10
CHECKPOINT_STEPS = 2


def als_blocks(n_ratings: int, parallelism: int) -> int:
    """Blocks of users and of items to train with.

    They grow with the ratings, up to two for each task the cluster runs at
    once; more would only multiply the messages between blocks.
    """
    return max(LEAST_BLOCKS, min(-(-n_ratings // RATINGS_PER_BLOCK), 2 * parallelism))


def fit_als(
    training: DataFrame,
    *,
    rank: int = 10,
    max_iter: int = 10,
    reg_param: float = 0.1,
    seed: int = 42,
    num_blocks: int | None = None,
    nonnegative: bool = True,
    n_ratings: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS on ``userId, movieId, rating``, with factors of 0 or more unless told otherwise.

    ``num_blocks`` sets both user and item blocks; by default they follow
    from the number of ratings (see ``als_blocks``), which are counted unless
    ``n_ratings`` is given. Ids must fit in 32 bits, which ALS checks itself.
    Where Spark has a checkpoint folder, what the steps send each other is
    removed every ``CHECKPOINT_STEPS`` steps instead of filling the disks.
    """
    blocks = num_blocks or als_blocks(training.count() if n_ratings is None else n_ratings, training.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        nonnegative=nonnegative,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=CHECKPOINT_STEPS,
    )
    return als.fit(training.select("userId", "movieId", "rating"))


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features``: the model's user and item factors in one table."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def split_factors(factors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and item factor frames (``id, features``) of a factor table."""
    users = factors.where(F.col("side") == "user").select("id", "features")
    items = factors.where(F.col("side") == "item").select("id", "features")
    return users, items


def scored_ratings(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``ratings`` whose user and movie have factors, with their dot product as ``als_score``.

    Tasks hold factors in memory, not ratings, of which there are many more.
    """
    users = user_factors.select(F.col("id").alias("userId"), F.col("features").alias("_user"))
    items = item_factors.select(F.col("id").alias("movieId"), F.col("features").alias("_item"))
    products = F.zip_with("_user", "_item", lambda a, b: a.cast("double") * b.cast("double"))
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x).cast("float")
    return ratings.join(users.hint("shuffle_hash"), "userId").join(items.hint("shuffle_hash"), "movieId").withColumn("als_score", score).drop("_user", "_item")


def _users_and_items(user_factors: DataFrame, item_factors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Factors as the top-k scorer takes them."""
    users = user_factors.select(
        F.col("id").alias("qid"), F.col("features").cast("array<double>").alias("qvec"),
        F.lit(k).alias("qk"), F.lit(None).cast("long").alias("qexcl"),
    )
    items = item_factors.select(
        F.col("id").alias("iid"), F.col("features").cast("array<double>").alias("ivec"),
        F.lit(None).cast("long").alias("iexcl"),
    )
    return users, items


def candidate_savings(user_factors: DataFrame, item_factors: DataFrame, k: int = CANDIDATES_PER_USER) -> DataFrame:
    """``scored, users, skipped``: how many users were multiplied with so many movies, and the share of all movies that spared them.

    A movie is skipped if its factors are too small for a place among a user's ``k`` best.
    """
    n_items = item_factors.agg(F.count(F.lit(1)).alias("n_items"))
    users = pairs_scored(*_users_and_items(user_factors, item_factors, k)).groupBy("scored").agg(F.count(F.lit(1)).alias("users"))
    return users.crossJoin(F.broadcast(n_items)).select("scored", "users", (1 - F.col("scored") / F.col("n_items")).alias("skipped"))


def top_candidates(user_factors: DataFrame, item_factors: DataFrame, k: int = CANDIDATES_PER_USER) -> DataFrame:
    """``userId, rank, movieId, als_score``: each user's ``k`` best items.

    Scores are factor dot products (``float``), ranked descending with ties
    to the smaller movie id.
    """
    ranked = top_k_by_dot(*_users_and_items(user_factors, item_factors, k))
    return ranked.select(
        F.col("qid").alias("userId"), "rank", F.col("iid").alias("movieId"),
        F.col("score").cast("float").alias("als_score"),
    )


def nest_candidates(candidates: DataFrame) -> DataFrame:
    """``userId, recommendations array<struct<movieId, rating>>`` in rank order."""
    nested = candidates.groupBy("userId").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movieId", F.col("als_score").alias("rating")))).alias("_c")
    )
    return nested.select(
        "userId",
        F.transform("_c", lambda c: F.struct(c["movieId"].alias("movieId"), c["rating"].alias("rating")))
        .alias("recommendations"),
    )


def flatten_candidates(nested: DataFrame) -> DataFrame:
    """``userId, rank, movieId, als_score``: one row per list element."""
    flat = nested.select("userId", F.posexplode("recommendations").alias("_pos", "_rec"))
    return flat.select(
        "userId", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.movieId").alias("movieId"), F.col("_rec.rating").alias("als_score"),
    )


def with_titles(candidates: DataFrame, movies: DataFrame, top_n: int = CANDIDATES_PER_USER) -> DataFrame:
    """``userId, rank, movieId, title, als_score``: catalogue candidates only.

    Candidates missing from the catalogue vanish; ranks are renumbered by
    score descending, then movie id, and cut at ``top_n``.
    """
    titled = candidates.join(movies.select("movieId", "title"), "movieId")
    w = Window.partitionBy("userId").orderBy(F.col("als_score").desc(), F.col("movieId"))
    ranked = titled.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top_n).select("userId", "rank", "movieId", "title", "als_score")
