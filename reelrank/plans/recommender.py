"""Recommender jobs over a data folder holding the input tables.

Each job reads only the tables it needs and returns a DataFrame. Jobs that
produce a table other jobs build on (cleaned ratings, features, factors,
neighbours) write it under the session's checkpoint folder and return the
table read back, so a lost executor or a later action never re-runs the
expensive upstream stages.

Jobs that score with factor tables take them as arguments, so trained
and supplied factors go through exactly the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import collaborative as co
from reelrank.operators import evaluation as ev
from reelrank.operators import features as fe
from reelrank.operators import fold_in
from reelrank.operators import hybrid as hy
from reelrank.operators import ratings as ra
from reelrank.operators import requests as rq
from reelrank.operators import similarity as si
from reelrank.operators import titles as ti
from reelrank.sources import csv_io, tables


# --- ingest ------------------------------------------------------------------

def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid rating per user and movie, written as the training table.

    Rejected rows are written beside it, each with its reason.
    """
    events = tables.ratings(spark, data_dir)
    folder = session.run_folder(spark, "ratings_ingest")
    session.write_table(ra.quarantined_ratings(events), f"{folder}/quarantine")
    return session.write_table(ra.current_ratings(events), f"{folder}/current")


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid rating row with ``reason`` (null_rating or out_of_range)."""
    return ra.quarantined_ratings(tables.ratings(spark, data_dir))


def movies_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with cleaned genre lists, written as a table."""
    clean = fe.clean_catalogue(tables.movies(spark, data_dir))
    return session.write_table(clean, session.run_folder(spark, "movies_ingest"))


def raw_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw genre tokens, to audit noise and spelling variants."""
    return fe.raw_genre_tokens(tables.movies(spark, data_dir))


# --- content features ----------------------------------------------------------

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.clean_catalogue(tables.movies(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.term_counts(_clean(spark, data_dir))


def genre_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.genre_idf(_clean(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.tfidf_weights(_clean(spark, data_dir))


def unit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit TF-IDF genre vectors, written as the feature table."""
    feats = fe.unit_features(_clean(spark, data_dir))
    return session.write_table(feats, session.run_folder(spark, "unit_features"))


def movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-movie vectors with title keys, written and read back."""
    vectors = si.movie_vectors(_clean(spark, data_dir))
    return session.write_table(vectors, session.run_folder(spark, "movie_vectors"))


# --- similar movies ---------------------------------------------------------

def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title asked for in similar-movies requests, resolved to a movie."""
    requests = tables.rec_requests(spark, data_dir)
    titles = requests.where((F.col("kind") == "similar") & F.col("title").isNotNull()).select(
        F.col("title").alias("query_title")
    )
    return si.resolve_titles(titles, tables.movies(spark, data_dir))


def similar_by_title(spark: SparkSession, data_dir: str, movie_id: int = 1, k: int = 15) -> DataFrame:
    """The ``k`` movies most like the movie titled as ``movie_id`` is."""
    movies = tables.movies(spark, data_dir)
    title = movies.where(F.col("movieId") == movie_id).select(F.col("title").alias("query_title"))
    vectors = movie_vectors(spark, data_dir)
    out = si.similar_by_title(vectors, movies, title, k)
    return out.select("rank", "movieId", "title", "content_score")


def similar_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged similar-movies request answered in one batch."""
    requests = rq.of_kind(tables.rec_requests(spark, data_dir), "similar")
    return rq.answer_similar(requests, movie_vectors(spark, data_dir), tables.movies(spark, data_dir))


def similar_all_movies(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Every movie's ``k`` nearest movies, written as the neighbour table."""
    out = si.similar_all_movies(movie_vectors(spark, data_dir), k)
    return session.write_table(out, session.run_folder(spark, "similar_all_movies"))


def similar_all_movies_approx(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Neighbours for callers that can do with an approximation, not written as a table.

    Scoring only each genre signature's lowest ids already makes the whole
    catalogue fast enough and loses nothing, so the lists are the exact ones.
    """
    return si.similar_all_movies(movie_vectors(spark, data_dir), k)


def similar_all_movies_delta(spark: SparkSession, data_dir: str, stored: str | None = None, k: int = 15) -> DataFrame:
    """The neighbour table of the earlier catalogue ``movies_before``, brought up to date and written anew.

    ``stored`` is the path of that table; without it, it is built first.
    Returns its columns and ``recomputed``.
    """
    before = si.movie_vectors(fe.clean_catalogue(tables.movies_before(spark, data_dir)))
    before = session.scratch_table(before, "movie_vectors_before")
    neighbours = spark.read.parquet(stored) if stored else session.scratch_table(si.similar_all_movies(before, k), "stored_neighbours")
    updated = si.updated_neighbours(neighbours, before, movie_vectors(spark, data_dir), k)
    return session.scratch_table(updated, "similar_all_movies_delta")


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest catalogue title of each requested title that no movie has exactly."""
    requests = rq.of_kind(tables.rec_requests(spark, data_dir), "similar")
    return ti.suggest_titles(requests.select(F.col("title").alias("query_title")), tables.movies(spark, data_dir))


# --- collaborative and hybrid from factor tables ------------------------------

def candidates(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Flat top-10 candidates per user, ``userId, rank, movieId, als_score``.

    Written as a table and read back: seeds, profiles and the final ranking
    all reuse it without scoring again.
    """
    spark = user_factors.sparkSession
    cands = co.top_candidates(user_factors, item_factors)
    return session.write_table(cands, session.run_folder(spark, "candidates"))


def candidates_for(user_factors: DataFrame, item_factors: DataFrame, requests: DataFrame) -> DataFrame:
    """``candidates`` for only the users that ``requests`` (``user_id``) name.

    Serving a request log then scores as many users as the log names, not
    the whole user base.
    """
    asked = rq.asked_users(requests).withColumnRenamed("userId", "id")
    return candidates(user_factors.join(asked, "id", "left_semi"), item_factors)


def refresh_user_factors(spark: SparkSession, data_dir: str, item_factors: DataFrame) -> DataFrame:
    """Every user's factors from their current ratings and fixed ``item_factors``, written as ``id, features, ratings``."""
    return session.scratch_table(fold_in.user_factors(ratings_ingest(spark, data_dir), item_factors), "user_factors")


def hybrid_ranking(cands: DataFrame, vectors: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Candidates re-ranked by taste-profile similarity."""
    return hy.hybrid_scores(cands, vectors, top_n)


def answer_requests(requests: DataFrame, cands: DataFrame, vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """``request_id, kind, rank, movieId, title, score`` for the whole log, written as the answer table.

    Per-user rankings are built only for users the log names.
    """
    cands = cands.join(rq.asked_users(requests), "userId", "left_semi")
    collab = rq.answer_by_user(rq.of_kind(requests, "collaborative"), co.with_titles(cands, movies)).select(
        "request_id", F.lit("collaborative").alias("kind"), "rank", "movieId", "title",
        F.col("als_score").cast("double").alias("score"),
    )
    similar = rq.answer_similar(rq.of_kind(requests, "similar"), vectors, movies).select(
        "request_id", F.lit("similar").alias("kind"), "rank", "movieId", "title",
        F.col("content_score").alias("score"),
    )
    hybrid = rq.answer_by_user(rq.of_kind(requests, "hybrid"), hybrid_ranking(cands, vectors)).select(
        "request_id", F.lit("hybrid").alias("kind"), "rank", "movieId", "title",
        F.col("hybrid_score").alias("score"),
    )
    return session.scratch_table(collab.unionByName(similar).unionByName(hybrid), "answer_requests")


def unknown_request_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a user without ratings or a title no movie has."""
    return rq.unknown_targets(
        tables.rec_requests(spark, data_dir), tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


# --- trained model ------------------------------------------------------------

def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on the cleaned ratings and save ``side, id, features``."""
    training = ratings_ingest(spark, data_dir)
    model = co.fit_als(training)
    return session.write_table(co.factor_table(model), session.run_folder(spark, "als_factors"))


def _factors(spark: SparkSession, data_dir: str, model: str | None) -> tuple[DataFrame, DataFrame]:
    """User and item factors of the model saved at ``model``, or of one trained now."""
    return co.split_factors(spark.read.parquet(model) if model else als_factors(spark, data_dir))


def als_recommend_all_users(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every user's ten best catalogue movies under the model saved at ``model``, or one trained now."""
    out = co.with_titles(candidates(*_factors(spark, data_dir, model)), tables.movies(spark, data_dir))
    return session.write_table(out, session.run_folder(spark, "als_recommendations"))


def candidate_savings(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """How much of the catalogue is skipped when every user's best movies are sought, by number of movies scored.

    Movies with small factors can't reach a user's list; where few are skipped,
    recommending for all users costs as much as scoring every pair.
    """
    return session.scratch_table(co.candidate_savings(*_factors(spark, data_dir, model)), "candidate_savings")


def als_recommend_for_requests(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Logged collaborative requests answered from the model saved at ``model``, or one trained now.

    Only the users the requests name are scored.
    """
    requests = rq.of_kind(tables.rec_requests(spark, data_dir), "collaborative")
    users, items = _factors(spark, data_dir, model)
    ranked = co.with_titles(candidates_for(users, items, requests), tables.movies(spark, data_dir))
    return rq.answer_by_user(requests, ranked).select("request_id", "rank", "movieId", "title", "als_score")


def hybrid_als(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Candidates of the model saved at ``model``, or one trained now, re-ranked by taste."""
    cands = candidates(*_factors(spark, data_dir, model))
    vectors = movie_vectors(spark, data_dir)
    out = hybrid_ranking(_in_catalogue(cands, vectors), vectors)
    return session.write_table(out, session.run_folder(spark, "hybrid_als"))


def _in_catalogue(cands: DataFrame, vectors: DataFrame) -> DataFrame:
    return cands.join(vectors.select("movieId"), "movieId", "left_semi")


def answer_requests_als(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Serve the whole request log from one trained model.

    The factors are saved under ``folder``; a later run on the same folder
    serves from them without training. Answers are written beside them and
    returned: ``request_id, kind, rank, movieId, title, als_score,
    content_score, score``.
    """
    folder = folder or session.run_folder(spark, "answer_requests_als")
    if not session.has_table(spark, f"{folder}/factors"):
        als_factors(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/factors")
    users, items = co.split_factors(spark.read.parquet(f"{folder}/factors"))
    requests, movies, vectors = tables.rec_requests(spark, data_dir), tables.movies(spark, data_dir), movie_vectors(spark, data_dir)
    cands = candidates_for(users, items, requests)
    none = F.lit(None).cast("double")
    collab = rq.answer_by_user(rq.of_kind(requests, "collaborative"), co.with_titles(cands, movies)).select(
        "request_id", F.lit("collaborative").alias("kind"), "rank", "movieId", "title", "als_score",
        none.alias("content_score"), F.col("als_score").cast("double").alias("score"),
    )
    similar = rq.answer_similar(rq.of_kind(requests, "similar"), vectors, movies).select(
        "request_id", F.lit("similar").alias("kind"), "rank", "movieId", "title", none.cast("float").alias("als_score"),
        "content_score", F.col("content_score").alias("score"),
    )
    ranked = hybrid_ranking(_in_catalogue(cands, vectors), vectors)
    hybrid = rq.answer_by_user(rq.of_kind(requests, "hybrid"), ranked).select(
        "request_id", F.lit("hybrid").alias("kind"), "rank", "movieId", "title", "als_score", "content_score",
        F.col("hybrid_score").alias("score"),
    )
    return session.write_table(collab.unionByName(similar).unionByName(hybrid), f"{folder}/answers")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of ALS trained on the earlier ratings, tested on the later.

    The current-rating table is cut at the day by which 80% of ratings were
    made; the model (same settings as ``als_factors``) trains on the part up
    to that day and predicts the rest. Reports ``cut_day, n_train, n_test,
    n_scored, rmse, mean_rmse, train_mean``.
    """
    current = ratings_ingest(spark, data_dir)
    day = ev.cut_day(current)
    training, test = ev.time_split(current, day)
    model = co.fit_als(training)
    return ev.holdout_report(model, training, test, day)


#: Ranks and regularisations to choose from.
TUNING_RANKS, TUNING_REG_PARAMS = (10, 20), (0.05, 0.1, 0.2)


def als_tuning(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Choose ALS's rank and regularisation by cross-validation; save the best model's factors under ``folder``.

    One row per setting: ``rank, regularisation, predicted, rmse, mean_rmse,
    chosen``. The lowest error wins, then the lower rank, then the stronger
    regularisation.
    """
    current = ratings_ingest(spark, data_dir)
    settings = [(rank, reg) for rank in TUNING_RANKS for reg in TUNING_REG_PARAMS]
    errors = ev.cross_validate(current, settings)
    best = min(zip(settings, errors), key=lambda s: (s[1][1] if s[1][0] else 0.0, s[0][0], -s[0][1]))[0]
    model = co.fit_als(current, rank=best[0], reg_param=best[1])
    session.write_table(co.factor_table(model), f"{folder or session.run_folder(spark, 'als_tuning')}/factors")
    rows = [(*setting, *error, setting == best) for setting, error in zip(settings, errors)]
    return spark.createDataFrame(
        rows, "rank int, regularisation double, predicted long, rmse double, mean_rmse double, chosen boolean"
    )


def recommender_comparison(spark: SparkSession, data_dir: str, listed: int = 5, liked_from: float = 4.0) -> DataFrame:
    """How often each recommender lists movies that users go on to like.

    The model and the popularity counts come from the ratings up to the day by
    which 80% were made. A movie is liked if rated ``liked_from`` or more
    later. Only users with ratings on both sides are scored.
    """
    current = ratings_ingest(spark, data_dir)
    training, later = ev.time_split(current, ev.cut_day(current))
    liked = later.where(F.col("rating") >= liked_from).join(training.select("userId").distinct(), "userId", "left_semi")
    liked = session.scratch_table(liked.select("userId", "movieId"), "liked_movies")
    factors = session.scratch_table(co.factor_table(co.fit_als(training)), "comparison_factors")
    cands = candidates_for(*co.split_factors(factors), liked.withColumnRenamed("userId", "user_id"))
    movies, vectors = tables.movies(spark, data_dir), movie_vectors(spark, data_dir)
    popular = (
        training.join(movies, "movieId", "left_semi").groupBy("movieId").count()
        .orderBy(F.desc("count"), "movieId").limit(listed)
    )
    return ev.hit_rates(liked, {
        "collaborative": co.with_titles(cands, movies, listed),
        "hybrid": hybrid_ranking(_in_catalogue(cands, vectors), vectors, listed),
        "popular": popular,
    })


# --- CSV files ---------------------------------------------------------------

def catalogue_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write catalogue and ratings as headed CSV, read both back with schemas.

    Raises if the ratings do not come back unchanged; returns the catalogue
    as read back.
    """
    folder = session.run_folder(spark, "catalogue_csv")
    movies = tables.movies(spark, data_dir)
    ratings = tables.ratings(spark, data_dir)
    csv_io.write_csv(movies, f"{folder}/movies")
    csv_io.write_csv(ratings, f"{folder}/ratings")
    ratings_back = csv_io.read_ratings_csv(spark, f"{folder}/ratings")
    if not csv_io.multiset_difference(ratings, ratings_back).isEmpty():
        raise ValueError("ratings changed in the CSV round trip")
    return csv_io.read_movies_csv(spark, f"{folder}/movies")


# --- catalogue statistics ------------------------------------------------------

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: number, mean and spread of its current ratings.

    Built on the current-rating table (one valid, latest rating per user and
    movie), so re-ratings and repeated rows do not inflate the counts.
    Movies nobody rated appear with a count of 0.
    """
    current = ra.current_ratings(tables.ratings(spark, data_dir))
    stats = current.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return tables.movies(spark, data_dir).select("movieId", "title").join(stats, "movieId", "left").select(
        "movieId", "title", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        "mean_rating", "stddev_rating", "last_rated_at",
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating user: number, mean and spread of their current ratings.

    Also the first and last rating time, so very active or long-lived
    accounts, which weigh heavily in training, can be spotted. Only users
    with at least one current rating appear.
    """
    current = ra.current_ratings(tables.ratings(spark, data_dir))
    return current.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
