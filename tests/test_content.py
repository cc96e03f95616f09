"""Genre features and similar-movie ranking on a small hand-made catalogue."""

import pytest
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import features as fe
from reelrank.operators import similarity as si

# Made-up catalogue: a namesake, doubled quotes with a comma, no genres, a
# repeated genre, wrong case plus a noise token, and reordered tokens.
CATALOGUE = [
    (1, "Alpha", "Action|Comedy"),
    (2, "Beta", "Action"),
    (3, 'Gamma "G", The', "Comedy|Drama"),
    (4, "Delta", "(no genres listed)"),
    (5, "Echo", "Drama|Drama|Sci-Fi"),
    (6, "Alpha", "Action|Drama"),
    (7, "Fox", "action|Comedy|Cult"),
    (8, "Golf", "Comedy|Action"),
]


@pytest.fixture
def movies(spark):
    return spark.createDataFrame(CATALOGUE, "movieId long, title string, genres string")


def test_clean_keeps_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(1, "a", "Drama|Drama| Drama|drama|Cult|Action"), (2, "b", None), (3, "c", ""), (4, "d", "Noir")],
        "movieId long, title string, genres string",
    )
    got = {r.movieId: r.genres for r in fe.clean_catalogue(df).collect()}
    assert got == {1: ["Drama", "Drama", "Action"], 2: [], 3: [], 4: []}


def test_raw_tokens_include_noise(spark):
    df = spark.createDataFrame([(1, "a", " Drama|Cult"), (2, "b", ""), (3, "c", None)], "movieId long, title string, genres string")
    assert {r.genre for r in fe.raw_genre_tokens(df).collect()} == {" Drama", "Cult", ""}


def test_idf(movies):
    idf = {r.genre: (r.df, r.idf) for r in fe.genre_idf(fe.clean_catalogue(movies)).collect()}
    assert idf["Action"][0] == 4
    assert idf["Action"][1] == pytest.approx(0.587787, abs=1e-6)
    assert idf["Drama"][1] == pytest.approx(0.810930, abs=1e-6)
    assert idf["Sci-Fi"][1] == pytest.approx(1.504077, abs=1e-6)


def test_unit_vectors(movies):
    rows = fe.unit_features(fe.clean_catalogue(movies)).collect()
    got = {(r.movieId, r.genre): r.weight for r in rows}
    assert got[(3, "Comedy")] == pytest.approx(0.586877, abs=1e-6)
    assert got[(5, "Drama")] == pytest.approx(0.733230, abs=1e-6)
    assert got[(7, "Comedy")] == pytest.approx(1.0)
    assert not any(m == 4 for m, _ in got)


def _similar(spark, movies, title):
    vectors = si.movie_vectors(fe.clean_catalogue(movies))
    q = spark.createDataFrame([(title,)], "query_title string")
    return si.similar_by_title(vectors, movies, q).orderBy("rank").collect()


def test_similar_by_title_order(spark, movies):
    rows = _similar(spark, movies, "Alpha")
    assert [r.movieId for r in rows] == [8, 2, 7, 3, 4, 5]
    assert rows[3].content_score == pytest.approx(0.414985, abs=1e-6)


def test_similar_unknown_title_is_empty(spark, movies):
    assert _similar(spark, movies, "alpha") == []


def test_similar_zero_vector_scores_zero(spark, movies):
    rows = _similar(spark, movies, "Delta")
    assert [r.movieId for r in rows] == [1, 2, 3, 5, 6, 7, 8]
    assert all(r.content_score == 0.0 for r in rows)


def test_similar_all_movies_matches_brute_force(spark):
    # Made-up catalogue with many namesakes in one signature, so the
    # full-catalogue pass for crowded titles is exercised.
    rows = [(i, "Same" if i % 4 == 0 or i % 7 == 0 else f"T{i}", ["Drama", "Action|Drama", "Comedy", ""][i % 4]) for i in range(1, 121)]
    movies = spark.createDataFrame(rows, "movieId long, title string, genres string")
    vectors = si.movie_vectors(fe.clean_catalogue(movies))
    got = {(r.movieId, r.rank): (r.similar_movieId, round(r.content_score, 9))
           for r in si.similar_all_movies(vectors, k=15).collect()}
    vec = {r.movieId: (r.title, r.vec) for r in vectors.collect()}
    want = {}
    for q, (qt, qv) in vec.items():
        cands = [(round(sum(a * b for a, b in zip(qv, v)), 6), m, sum(a * b for a, b in zip(qv, v)))
                 for m, (t, v) in vec.items() if t != qt]
        cands.sort(key=lambda c: (-c[0], c[1]))
        for rank, (_, m, s) in enumerate(cands[:15], start=1):
            want[(q, rank)] = (m, round(s, 9))
    assert got == want


def test_movies_of_equal_genres_are_scored_once(spark, monkeypatch):
    """Made-up catalogue: 60 movies of three genre sets, and 40 with one title, which fill the shared lists of theirs."""
    rows = [(i, f"T{i}", ["Drama", "Action|Drama", "Comedy"][i % 3]) for i in range(60)] + [(100 + i, "Same", ["Horror", "Horror|Horror"][i % 2]) for i in range(40)]
    movies = spark.createDataFrame(rows, "movieId long, title string, genres string")
    scored, scorer = [], si.top_k_by_dot
    monkeypatch.setattr(si, "top_k_by_dot", lambda queries, items, **how: scored.append(queries.count()) or scorer(queries, items, **how))
    assert si.similar_all_movies(si.movie_vectors(fe.clean_catalogue(movies)), k=5).count() == 100 * 5
    assert scored == [5, 40]


def test_profiles_are_compared_with_each_genre_set_once(spark, monkeypatch):
    """Made-up catalogue of 200 movies in six genre sets; two of these score alike for the first profile."""
    genres = ["Drama", "Action|Drama", "Comedy", "Horror", "", "Comedy|Horror|War"]
    movies = spark.createDataFrame([(i, f"T{i % 90}", genres[i * i % 7 % 6]) for i in range(200)], "movieId long, title string, genres string")
    vectors = session.scratch_table(si.movie_vectors(fe.clean_catalogue(movies)), "test")
    vec = {r.movieId: r.vec for r in vectors.collect()}
    mean = lambda *ids: [sum(x) / len(ids) for x in zip(*(vec[i] for i in ids))]
    profiles = {1: mean(0, 1), 2: mean(1, 2, 3), 3: [0.0] * len(vec[0]), 4: vec[3]}
    scored, scorer = [], si.top_k_by_dot
    monkeypatch.setattr(si, "top_k_by_dot", lambda queries, items, **how: scored.append(items.count()) or scorer(queries, items, **how))
    got = si.similar_to_profiles(vectors, spark.createDataFrame(list(profiles.items()), "qid long, qvec array<double>"), k=70).collect()
    want = set()
    for q, profile in profiles.items():
        length = sum(x * x for x in profile) ** 0.5 or 1.0
        scores = {m: round(sum(a * b for a, b in zip(profile, v)) / length, 6) for m, v in vec.items()}
        want |= {(q, rank, m, scores[m]) for rank, m in enumerate(sorted(vec, key=lambda m: (-scores[m], m))[:70], 1)}
    assert {(r.qid, r.rank, r.movieId, round(r.content_score, 6)) for r in got} == want
    assert scored == [vectors.select("signature").distinct().count()]


def test_lists_of_similar_movies_score_each_genre_set_once(spark, monkeypatch):
    movies = spark.createDataFrame([(i, f"T{i}", ["Drama", "Action|Drama", "Comedy"][i % 3]) for i in range(90)], "movieId long, title string, genres string")
    scored, scorer = [], si.top_k_by_dot
    monkeypatch.setattr(si, "top_k_by_dot", lambda queries, items, **how: scored.append(items.count()) or scorer(queries, items, **how))
    assert si.similar_all_movies(si.movie_vectors(fe.clean_catalogue(movies)), k=20).count() == 90 * 20
    assert scored[0] == 3


def test_similar_plan_has_no_row_udf(spark, movies):
    si.movie_vectors(fe.clean_catalogue(movies)).createOrReplaceTempView("plan_check_vectors")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_check_vectors").collect()[0][0]
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_title_lookup_is_exact(spark, movies):
    titles = spark.createDataFrame([("Alpha",), ("alpha",), (" Alpha",), (None,)], "query_title string")
    got = si.resolve_titles(titles, movies).collect()
    assert [(r.query_title, r.movieId) for r in got] == [("Alpha", 1)]


def test_term_counts_count_repeats(movies):
    tc = {(r.movieId, r.genre): r.tf for r in fe.term_counts(fe.clean_catalogue(movies)).collect()}
    assert tc[(5, "Drama")] == 2
    assert (7, "action") not in tc
    assert fe.term_counts(fe.clean_catalogue(movies)).where(F.col("movieId") == 4).count() == 0
