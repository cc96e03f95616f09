"""The blocked scorer against a brute-force ranking of every pair."""

import tracemalloc

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.functions.scoring import RANK_DECIMALS
from reelrank.operators import topk
from reelrank.operators.topk import block_grid, top_k_by_dot


def _brute(queries, items, rounded):
    out = set()
    for qid, qv, k, qx in queries:
        scored = []
        for iid, iv, ix in items:
            if qx is not None and qx == ix:
                continue
            s = float(np.dot(qv, iv))
            scored.append((round(s, RANK_DECIMALS) if rounded else s, iid, s))
        scored.sort(key=lambda t: (-t[0], t[1]))
        for rank, (_, iid, s) in enumerate(scored[:k], start=1):
            out.add((qid, rank, iid, round(s, 9)))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seed=st.integers(0, 10_000),
    n_q=st.integers(1, 12),
    n_i=st.integers(1, 40),
    grid=st.one_of(st.none(), st.tuples(st.integers(1, 4), st.integers(1, 6))),
    rounded=st.booleans(),
)
def test_matches_brute_force(spark, seed, n_q, n_i, grid, rounded):
    """Grid given: that grid; none: the broadcast path for these small sides."""
    rng = np.random.default_rng(seed)
    # Made-up small-integer vectors, so many scores tie exactly.
    queries = [(q, rng.integers(0, 3, 3).astype(float).tolist(), int(rng.integers(0, 6)),
                int(rng.integers(0, 4)) if rng.random() < 0.5 else None) for q in range(n_q)]
    items = [(i, rng.integers(0, 3, 3).astype(float).tolist(), int(rng.integers(0, 4))) for i in range(n_i)]
    qdf = spark.createDataFrame(queries, "qid long, qvec array<double>, qk int, qexcl long")
    idf = spark.createDataFrame(items, "iid long, ivec array<double>, iexcl long")
    blocks = {"n_query_blocks": grid[0], "n_item_blocks": grid[1]} if grid else {}
    got = top_k_by_dot(qdf, idf, round_ranking=rounded, rank_slack=1.5e-6, **blocks)
    got = {(r.qid, r.rank, r.iid, round(r.score, 9)) for r in got.collect()}
    assert got == _brute(queries, items, rounded)


def test_grid_is_balanced_and_bounded():
    qb, ib = block_grid(60_000_000, 3_200_000, 1 << 26, 8)
    assert qb * ib <= 1.05 * 200_000
    assert qb > ib
    assert block_grid(0, 10, 1 << 26, 8) == (1, 1)
    assert block_grid(1, 6000, 1 << 26, 8) == (1, 8)


def test_broadcast_and_grid_agree(spark):
    rng = np.random.default_rng(7)
    # Made-up vectors with one-decimal entries, so rounded scores tie often.
    queries = [(q, np.round(rng.random(4), 1).tolist(), 5, q % 3 if q % 2 else None) for q in range(30)]
    items = [(i, np.round(rng.random(4), 1).tolist(), i % 3) for i in range(200)]
    qdf = spark.createDataFrame(queries, "qid long, qvec array<double>, qk int, qexcl long")
    idf = spark.createDataFrame(items, "iid long, ivec array<double>, iexcl long")
    small = top_k_by_dot(qdf, idf, round_ranking=True, rank_slack=1.5e-6)
    assert "MapInPandas" in small._jdf.queryExecution().executedPlan().toString()
    gridded = top_k_by_dot(qdf, idf, round_ranking=True, rank_slack=1.5e-6, broadcast_item_bytes=0)
    assert "FlatMapCoGroupsInPandas" in gridded._jdf.queryExecution().executedPlan().toString()
    assert sorted(small.collect()) == sorted(gridded.collect())
    got = {(r.qid, r.rank, r.iid, round(r.score, 9)) for r in small.collect()}
    assert got == _brute(queries, items, True)


def test_plans_shuffle_no_more_than_they_must(spark):
    queries = spark.createDataFrame([(1, [1.0], 2, None)], "qid long, qvec array<double>, qk int, qexcl long")
    items = spark.createDataFrame([(i, [1.0], None) for i in range(4)], "iid long, ivec array<double>, iexcl long")
    plan = lambda **how: top_k_by_dot(queries, items, **how)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan()
    assert "WindowGroupLimit" in plan(n_query_blocks=1, n_item_blocks=2)


def test_short_items_are_skipped(spark, monkeypatch):
    """Made-up vectors, most of them short: few are multiplied, and the results are those of all pairs."""
    monkeypatch.setattr(topk, "_ITEM_BLOCK", 8)
    rng = np.random.default_rng(5)
    queries = [(q, rng.random(4).tolist(), 3, None) for q in range(40)]
    items = [(i, (rng.random(4) / (1 + i % 50)).tolist(), None) for i in range(600)]
    items += [(600 + i, items[i][1], None) for i in range(100)] + [(800, [0.0] * 4, None)]
    qdf = spark.createDataFrame(queries, "qid long, qvec array<double>, qk int, qexcl long")
    idf = spark.createDataFrame(items, "iid long, ivec array<double>, iexcl long")
    want = _brute(queries, items, False)
    for how in ({}, {"broadcast_item_bytes": 0}):
        assert {(r.qid, r.rank, r.iid, round(r.score, 9)) for r in topk.top_k_by_dot(qdf, idf, **how).collect()} == want
        scored = {r.qid: r.scored for r in topk.pairs_scored(qdf, idf, **how).collect()}
        assert len(scored) == 40 and min(scored.values()) >= 3
        assert sum(scored.values()) < 0.5 * 40 * len(items)


def test_equal_vectors_rank_by_id():
    """Made-up vectors, each many times: whatever the matrix products' last bits are, the lowest ids come first."""
    rng = np.random.default_rng(9)
    vectors = rng.random((3, 19))
    items = pd.DataFrame({"iid": np.arange(3000), "ivec": [vectors[i % 3] for i in range(3000)], "iexcl": np.nan})
    queries = pd.DataFrame({"qid": np.arange(511), "qvec": list(rng.random((511, 19))), "qk": 5, "qexcl": np.nan})
    found = topk._winners(queries, topk._item_arrays(items), 0.0).groupby("qid").head(5)
    best = (np.stack(queries["qvec"]) @ vectors.T).argmax(axis=1)
    assert (found["iid"].to_numpy().reshape(-1, 5) == best[:, None] + 3 * np.arange(5)).all()


def test_a_query_for_many_items_costs_the_others_no_memory():
    """Made-up vectors of one length; every twentieth query wants 1000 items, and only the best are held for the others."""
    rng = np.random.default_rng(11)
    unit = lambda n: list((v := rng.random((n, 19))) / np.linalg.norm(v, axis=1, keepdims=True))
    items = topk._item_arrays(pd.DataFrame({"iid": np.arange(20_000), "ivec": unit(20_000), "iexcl": np.nan}))
    queries = pd.DataFrame({"qid": np.arange(600), "qvec": unit(600), "qk": np.where(np.arange(600) % 20, 15, 1000), "qexcl": np.nan})
    tracemalloc.start()
    found = topk._winners(queries, items, 1.5e-6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.groupby("qid").size().reindex(queries["qid"]).to_numpy() >= queries["qk"]).all()
    assert peak < 24 << 20
