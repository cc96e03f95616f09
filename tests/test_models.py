"""Effects, calibration and varied lists against plain computations; all rows are made up for the tests."""

import collections
import random
import tracemalloc

import numpy as np
import pytest

from reelrank.operators import calibration, collaborative


def made_up_ratings(seed, users=40, movies=25):
    draw = random.Random(seed)
    return [(u, m, draw.randint(1, 10) / 2) for u in range(users) for m in range(movies) if m == 0 or draw.random() < 0.1 + 0.8 * (u % 7 == 0)]


def test_calibration_is_the_best_rising_function(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(60) / 8, draw.randint(1, 10) / 2) for _ in range(400)]
    groups = collections.defaultdict(list)
    for score, rating in rows:
        groups[score].append(rating)
    blocks = []
    for score in sorted(groups):
        blocks.append([sum(groups[score]), len(groups[score]), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, count, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + scores]
    want = {score: total / count for total, count, scores in blocks for score in scores}
    frame = spark.createDataFrame(rows, "als_score float, rating double")
    got = calibration.calibrate(frame).collect()
    assert {r.als_score: r.ratings for r in got} == {s: len(g) for s, g in groups.items()}
    assert {r.als_score: r.calibrated for r in got} == pytest.approx(want)
    assert calibration.calibrate(frame.limit(0)).count() == 0


def test_ratings_are_scored_without_sorting_them(spark):
    rated = spark.createDataFrame([(u, m, 3.0) for u in range(9) for m in range(5)], "userId long, movieId long, rating double")
    factors = spark.createDataFrame([(i, [i / 2, 1.0]) for i in range(8)], "id long, features array<double>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large to broadcast
    try:
        scored = collaborative.scored_ratings(rated, factors, factors)
        assert {(r.userId, r.movieId, r.als_score) for r in scored.collect()} == {(u, m, u * m / 4 + 1) for u in range(8) for m in range(5)}
        assert "Sort" not in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
