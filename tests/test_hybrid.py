"""Hybrid re-ranking with fixed candidates over a small catalogue."""

import numpy as np
import pytest

from reelrank.operators import collaborative as co
from reelrank.operators import features as fe
from reelrank.operators import similarity as si
from reelrank.plans import recommender as rec
from tests.test_content import CATALOGUE

# Made-up candidate lists: movie 99 and 91-95 are not in the catalogue.
CANDIDATES = [
    (1, 2, 4.75), (1, 5, 4.5), (1, 1, 4.375), (1, 4, 4.25), (1, 99, 4.125), (1, 6, 4.0), (1, 7, 3.0),
    (2, 4, 5.0), (2, 91, 4.0), (2, 92, 4.0), (2, 93, 4.0), (2, 94, 4.0), (2, 1, 3.0),
    (3, 91, 4.0), (3, 92, 4.0), (3, 93, 4.0), (3, 94, 4.0), (3, 95, 4.0), (3, 2, 1.0),
]


@pytest.fixture
def setup(spark):
    movies = spark.createDataFrame(CATALOGUE, "movieId long, title string, genres string")
    vectors = si.movie_vectors(fe.clean_catalogue(movies))
    cands = spark.createDataFrame(CANDIDATES, "userId long, movieId long, als_score float")
    return movies, vectors, cands


def test_hybrid_scores_and_order(setup):
    _, vectors, cands = setup
    rows = rec.hybrid_ranking(cands, vectors, top_n=None).orderBy("userId", "rank").collect()
    user1 = [r for r in rows if r.userId == 1]
    assert [r.movieId for r in user1] == [2, 1, 5, 6, 4, 7]
    got = {r.movieId: (r.content_score, r.hybrid_score) for r in user1}
    assert got[2] == pytest.approx((0.812520, 2.781260), abs=1e-6)
    assert got[5] == pytest.approx((0.475963, 2.487982), abs=1e-6)
    assert got[7] == pytest.approx((0.336557, 1.668278), abs=1e-6)
    assert got[4] == pytest.approx((0.0, 2.125), abs=1e-6)


def test_zero_and_missing_profiles_score_zero(setup):
    _, vectors, cands = setup
    rows = rec.hybrid_ranking(cands, vectors, top_n=None).collect()
    user2 = sorted((r.movieId, r.content_score, r.hybrid_score) for r in rows if r.userId == 2)
    assert user2 == [(1, 0.0, 1.5), (4, 0.0, 2.5)]
    user3 = [(r.movieId, r.content_score, r.hybrid_score) for r in rows if r.userId == 3]
    assert user3 == [(2, 0.0, 0.5)]


def test_candidates_match_brute_force(spark):
    # Made-up factor tables with many tied scores.
    users = [(u, [float((u * 3) % 4), float(u % 2), 1.0]) for u in range(1, 30)]
    items = [(i, [float(i % 3), float((i * 5) % 2), float(i % 2)]) for i in range(1, 200)]
    uf = spark.createDataFrame(users, "id long, features array<double>")
    itf = spark.createDataFrame(items, "id long, features array<double>")
    got = {(r.userId, r.rank): (r.movieId, r.als_score) for r in co.top_candidates(uf, itf, k=10).collect()}
    want = {}
    for u, fu in users:
        scored = sorted(((sum(a * b for a, b in zip(fu, fi)), i) for i, fi in items), key=lambda s: (-s[0], s[1]))
        for rank, (s, i) in enumerate(scored[:10], start=1):
            want[(u, rank)] = (i, s)
    assert got == want


def test_nest_and_flatten_round_trip(spark):
    cands = spark.createDataFrame([(1, 1, 7, 2.5), (1, 2, 3, 1.5), (2, 1, 9, 0.5)],
                                  "userId long, rank int, movieId long, als_score float")
    flat = co.flatten_candidates(co.nest_candidates(cands))
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, cands.collect()))


def test_scorer_grid_does_not_change_results(spark):
    from reelrank.operators.topk import top_k_by_dot

    # Made-up vectors with ties; the same query run on several grids.
    q = spark.createDataFrame([(u, [float(u % 3), 1.0], 7, None) for u in range(20)],
                              "qid long, qvec array<double>, qk int, qexcl long")
    it = spark.createDataFrame([(i, [float(i % 4), float(i % 2)], None) for i in range(50)],
                               "iid long, ivec array<double>, iexcl long")
    results = [
        sorted(map(tuple, top_k_by_dot(q, it, n_query_blocks=a, n_item_blocks=b).collect()))
        for a, b in [(1, 1), (3, 5), (20, 50)]
    ]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 20 * 7


def test_candidates_for_requests_equal_the_full_lists(spark):
    # Made-up factors and requests: user 2 is asked twice, user 42 has no
    # factors, one request names no user.
    users = spark.createDataFrame(
        [(u, [float(u % 3), 1.0, float(u % 5) / 4]) for u in range(1, 9)], "id long, features array<double>"
    )
    items = spark.createDataFrame(
        [(i, [float(i % 4) / 2, float(i % 7) / 3, 0.5]) for i in range(1, 30)], "id long, features array<double>"
    )
    requests = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 5), (4, 42), (5, None)], "request_id long, user_id long"
    )
    got = rec.candidates_for(users, items, requests).collect()
    full = rec.candidates(users, items).where("userId IN (2, 5)").collect()
    assert sorted(got) == sorted(full)
    assert {r.userId for r in got} == {2, 5}
