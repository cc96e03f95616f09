"""ALS training: properties of the fitted factors and their candidates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import collaborative as co


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up ratings from a planted non-negative rank-3 model, with every
    # fourth pair held out.
    rng = np.random.default_rng(7)
    users, items = rng.uniform(0.2, 1.2, (60, 3)), rng.uniform(0.2, 1.2, (80, 3))
    truth = users @ items.T
    rows = [(u, i, float(truth[u, i])) for u in range(60) for i in range(80)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    return df, truth


def test_factors_are_non_negative_and_fit(spark, planted):
    df, truth = planted
    train = df.where((F.col("userId") + F.col("movieId")) % 4 != 0)
    model = co.fit_als(train, rank=5, max_iter=15, reg_param=0.01)
    factors = co.factor_table(model)
    assert factors.where("side = 'user'").count() == 60
    assert factors.where("side = 'item'").count() == 80
    assert factors.where(F.exists("features", lambda x: x < 0)).count() == 0
    users, items = co.split_factors(factors)
    u = {r.id: np.array(r.features) for r in users.collect()}
    i = {r.id: np.array(r.features) for r in items.collect()}
    held = [(a, b) for a in range(60) for b in range(80) if (a + b) % 4 == 0]
    err = np.mean([(u[a] @ i[b] - truth[a, b]) ** 2 for a, b in held])
    assert err < 0.05 * np.var(truth)


def test_same_seed_same_model(spark, planted):
    df, _ = planted
    first = co.factor_table(co.fit_als(df, max_iter=3)).orderBy("side", "id").collect()
    second = co.factor_table(co.fit_als(df, max_iter=3)).orderBy("side", "id").collect()
    for a, b in zip(first, second):
        assert a.id == b.id
        assert np.allclose(a.features, b.features, atol=1e-4)


def test_candidates_score_dot_products(spark, planted):
    df, _ = planted
    model = co.fit_als(df, max_iter=3)
    users, items = co.split_factors(co.factor_table(model))
    cands = co.top_candidates(users, items).collect()
    u = {r.id: np.array(r.features, dtype=np.float64) for r in users.collect()}
    i = {r.id: np.array(r.features, dtype=np.float64) for r in items.collect()}
    assert len(cands) == 60 * 10
    for c in cands:
        assert c.als_score == pytest.approx(float(u[c.userId] @ i[c.movieId]), rel=1e-5)
    tenth = {c.userId: c.als_score for c in cands if c.rank == 10}
    for uid, vec in u.items():
        best = np.sort([vec @ v for v in i.values()])[::-1]
        assert tenth[uid] == pytest.approx(best[9], rel=1e-5)


def test_savings_count_every_user(spark):
    """Made-up factors: one large movie and 3,000 small ones, of which all but the first block are skipped."""
    users = spark.createDataFrame([(u, [1.0, float(u % 3)]) for u in range(20)], "id long, features array<double>")
    movies = spark.createDataFrame([(i, [9.0, 9.0] if i == 2999 else [1 / (i + 1)] * 2) for i in range(3000)], "id long, features array<double>")
    (row,) = co.candidate_savings(users, movies, k=1).collect()
    assert (row.scored, row.users, round(row.skipped, 6)) == (1024, 20, round(1 - 1024 / 3000, 6))
    assert co.candidate_savings(users, movies.limit(0)).count() == 0
