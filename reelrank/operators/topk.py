"""Exact blocked top-k by dot product.

Both content similarity (unit genre vectors) and collaborative candidate
generation (factor vectors) ask the same question: for each query vector,
which items have the highest dot product, ties broken by the smaller item
id? Scoring every pair row by row would put ``queries x items`` rows through
a shuffle. Instead both sides are cut into hash blocks, each query block
meets each item block once (the block, not the row, is replicated), and a
vectorised task multiplies the two matrices and keeps only the few best
items per query. A final per-query window merges the block winners. When
the item side is small (a catalogue of movies usually is), its matrix is
broadcast instead and the query side is scored and ranked without a shuffle.

Items are multiplied in order of their vectors' length, the longest first.
As soon as no item left is long enough to reach a query's k-th best score, the
query is done; ``pairs_scored`` tells how much that saves.

Ranking may use a rounded score (``rank_slack``): a block then also keeps
items within the slack of its k-th score, and at most k items per distinct
raw score, which is exactly enough for the final rounded ranking.
"""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import session
from reelrank.functions.scoring import rank_key

# Ship this module's task code with the job, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_KEY = np.iinfo(np.int64).min
# Queries and items that are multiplied at a time, and the pairs kept before the worse ones go.
_QUERY_BLOCK, _ITEM_BLOCK, _KEPT_PAIRS = 128, 1024, 1 << 20
# How far matrix products may be off, as a share of the product of both lengths.
_ROUNDING = 1e-12
# Item matrices up to this many bytes are shipped whole to every scoring
# task; larger ones go through the block grid.
BROADCAST_ITEM_BYTES = 64 << 20

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("qid", T.LongType()),
        T.StructField("qk", T.IntegerType()),
        T.StructField("iid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored", T.LongType()),
    ]
)


def _empty_winners() -> pd.DataFrame:
    return pd.DataFrame({"qid": pd.Series([], dtype="int64"), "qk": pd.Series([], dtype="int32"), "iid": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64"), "scored": pd.Series([], dtype="int64")})


class _Items(NamedTuple):
    """Items by descending vector length, with their exclusion keys."""

    ids: np.ndarray
    vectors: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray


def _item_arrays(it: pd.DataFrame) -> _Items:
    ids = it["iid"].to_numpy(dtype=np.int64)
    vectors = np.stack(it["ivec"].to_numpy()).astype(np.float64) if len(it) else np.zeros((0, 0))
    keys = it["iexcl"].fillna(_NO_KEY).to_numpy(dtype=np.int64)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    return _Items(ids[order], vectors[order], keys[order], lengths[order])


def _winners(q: pd.DataFrame, items: _Items, slack: float) -> pd.DataFrame:
    """Each query's best items among the given ones (see the module notes).

    ``scored`` tells, on each query's first row, with how many items it was multiplied.
    Queries that want equally many are scored together, as one that wants many makes a block keep as much for all.
    """
    found, q = [_empty_winners()], q.sort_values("qk", kind="stable")
    for start in range(0, len(q) if len(items.ids) else 0, _QUERY_BLOCK):
        part = q.iloc[start:start + _QUERY_BLOCK]
        asked = part["qk"].to_numpy(dtype=np.int64)
        rows, cols, scores, scored = _best_items(
            np.stack(part["qvec"].to_numpy()).astype(np.float64), part["qexcl"].fillna(_NO_KEY).to_numpy(dtype=np.int64),
            np.minimum(asked, len(items.ids)), items, slack,
        )
        first = np.diff(rows, prepend=-1) != 0
        found.append(pd.DataFrame({
            "qid": part["qid"].to_numpy(dtype=np.int64)[rows], "qk": asked[rows].astype(np.int32),
            "iid": items.ids[cols], "score": scores, "scored": np.where(first, scored[rows], 0),
        }))
    return pd.concat(found[1:], ignore_index=True) if len(found) > 1 else found[0]


def _best_items(
    vectors: np.ndarray, keys: np.ndarray, k: np.ndarray, items: _Items, slack: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries and of items with their scores, best first, and how many items each query was multiplied with.

    A score is at most the product of both lengths. So a query is done at the
    first block whose longest item can't reach the k-th best score so far.
    Matrix products may differ in their last bits for equal vectors, so the
    scores returned are added up anew, always in the same order.
    """
    best = np.full((len(vectors), k.max()), -np.inf)
    least = np.full(len(vectors), -np.inf)
    reach = np.linalg.norm(vectors, axis=1)
    margin = slack + 2 * _ROUNDING * reach * items.lengths[0]
    scored = np.zeros(len(vectors), np.int64)
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def selected() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What still counts of ``kept``: at most k items for each of a query's scores, those with the lowest ids."""
        rows, cols, scores = map(np.concatenate, zip(*kept)) if kept else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        near = scores >= (least - margin)[rows]
        rows, cols, scores = rows[near], cols[near], scores[near]
        order = np.lexsort((items.ids[cols], -scores, rows))
        rows, cols, scores = rows[order], cols[order], scores[order]
        at = np.arange(len(rows))
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (scores[1:] != scores[:-1])
        few = at - np.maximum.accumulate(np.where(new, at, 0)) < k[rows]
        return rows[few], cols[few], scores[few]

    left, held = np.arange(len(vectors)), 0
    for start in range(0, len(items.ids), _ITEM_BLOCK):
        left = left[reach[left] * items.lengths[start] >= (least - margin)[left]]
        if not len(left):
            break
        block = slice(start, start + _ITEM_BLOCK)
        scores = vectors[left] @ items.vectors[block].T
        own = keys[left][:, None]
        scores[(own == items.keys[block]) & (own != _NO_KEY)] = -np.inf
        scored[left] += scores.shape[1]
        better = np.flatnonzero(scores.max(axis=1) > least[left])
        which = left[better]
        both = np.hstack([best[which], scores[better]])
        best[which] = -np.sort(np.partition(-both, best.shape[1] - 1, axis=1)[:, : best.shape[1]], axis=1)
        least[which] = best[which, k[which] - 1]
        rows, cols = np.nonzero(np.isfinite(scores) & (scores >= (least - margin)[left, None]))
        rows, cols = left[rows], cols + start
        kept.append((rows, cols, sum(a * b for a, b in zip(vectors[rows].T, items.vectors[cols].T))))
        held += len(rows)
        if held > _KEPT_PAIRS:
            kept, held = [selected()], 0
    return *selected(), scored


def block_grid(
    n_queries: int, n_items: int, pairs_per_task: int, min_tasks: int, max_tasks: int = 200_000
) -> tuple[int, int]:
    """Numbers of query and item blocks for a balanced grid.

    The grid has about ``n_queries * n_items / pairs_per_task`` cells, at
    least ``min_tasks`` (parallelism) and at most ``max_tasks`` (scheduling
    overhead; larger blocks are then scored in bounded chunks). Its shape
    follows the sides' sizes, which keeps the rows copied to the grid,
    ``n_queries * item_blocks + n_items * query_blocks``, near its minimum.
    """
    if n_queries == 0 or n_items == 0:
        return 1, 1
    cells = max(min_tasks, min(max_tasks, math.ceil(n_queries * n_items / pairs_per_task)))
    query_blocks = min(n_queries, max(1, round(math.sqrt(cells * n_queries / n_items))))
    item_blocks = min(n_items, max(1, math.ceil(cells / query_blocks)))
    return query_blocks, item_blocks


def top_k_by_dot(
    queries: DataFrame,
    items: DataFrame,
    *,
    rank_slack: float = 0.0,
    pairs_per_task: int = 1 << 26,
    n_query_blocks: int | None = None,
    n_item_blocks: int | None = None,
    round_ranking: bool = False,
    broadcast_item_bytes: int = BROADCAST_ITEM_BYTES,
) -> DataFrame:
    """Top-k items per query by dot product.

    ``queries``: ``qid bigint, qvec array<double>, qk int, qexcl bigint``.
    ``items``: ``iid bigint, ivec array<double>, iexcl bigint``.
    An item is skipped for a query when both exclusion keys are equal and
    not null. Each query gets its own ``qk``; ``qk <= 0`` gives no rows.

    When the item matrix holds at most ``broadcast_item_bytes`` bytes it is
    sent whole to every task and the queries are scored where they lie, with
    no shuffle of the query side. Otherwise (or when a grid is given) both
    sides are cut into blocks and each task scores about ``pairs_per_task``
    query-item pairs.

    Returns ``qid, rank, iid, score``: ranks 1 to ``qk`` by score
    descending (rounded for ranking when ``round_ranking``), then ``iid``.
    """
    winners, k_max = _all_winners(
        queries, items, rank_slack if round_ranking else 0.0, pairs_per_task, n_query_blocks, n_item_blocks, broadcast_item_bytes
    )
    order_key = rank_key if round_ranking else lambda score: score
    if k_max is None:
        # A task has seen all items for its queries, so ranking needs no shuffle.
        best = F.transform(
            F.arrays_zip("iids", "scores"),
            lambda x: F.struct((F.lit(0.0) - order_key(x["scores"])).alias("key"), x["iids"].alias("iid"), x["scores"].alias("score")),
        )
        ranked = winners.select(
            "qid", F.posexplode(F.slice(F.array_sort(best), F.lit(1), F.col("qk"))).alias("pos", "item")
        )
        return ranked.select("qid", (F.col("pos") + 1).alias("rank"), "item.iid", "item.score")
    w = Window.partitionBy("qid").orderBy(order_key(F.col("score")).desc(), F.col("iid"))
    # The constant bound lets Spark cut each query's winners before the shuffle.
    ranked = winners.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_max)
    return ranked.where(F.col("rank") <= F.col("qk")).select("qid", "rank", "iid", "score")


def pairs_scored(
    queries: DataFrame, items: DataFrame, pairs_per_task: int = 1 << 26, broadcast_item_bytes: int = BROADCAST_ITEM_BYTES
) -> DataFrame:
    """What ``top_k_by_dot`` multiplies for these queries and items, by what each query has to do.

    Returns ``qid, scored``: the number of items that each query was
    multiplied with. Queries without any result are left out.
    """
    winners, _ = _all_winners(queries, items, 0.0, pairs_per_task, None, None, broadcast_item_bytes)
    return winners.groupBy("qid").agg(F.sum("scored").alias("scored"))


def _all_winners(
    queries: DataFrame, items: DataFrame, slack: float, pairs_per_task: int, n_query_blocks: int | None, n_item_blocks: int | None,
    broadcast_item_bytes: int,
) -> tuple[DataFrame, int | None]:
    """The best items of every query, from one broadcast or from a grid of blocks; for a grid, also the highest ``qk``."""
    # The item side is written out first: sizing it then costs no
    # recomputation, and retried scoring tasks re-read a stable input.
    spark = queries.sparkSession
    folder = session.run_folder(spark, "top_k_by_dot")
    queries = queries.where(F.col("qk") > 0)
    items = session.write_table(items, f"{folder}/items")
    grid_given = n_query_blocks is not None and n_item_blocks is not None
    n_items, dim = items.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("ivec")), F.lit(0))).first()
    if not grid_given and n_items * max(dim, 1) * 8 <= broadcast_item_bytes:
        return _broadcast_winners(queries, items, slack), None
    queries = session.write_table(queries, f"{folder}/queries")
    n_queries, k_max = queries.agg(F.count(F.lit(1)), F.coalesce(F.max("qk"), F.lit(0))).first()
    if not grid_given:
        n_query_blocks, n_item_blocks = block_grid(n_queries, n_items, pairs_per_task, spark.sparkContext.defaultParallelism)
    return _grid_winners(queries, items, slack, n_query_blocks, n_item_blocks), k_max


def _broadcast_winners(queries: DataFrame, items: DataFrame, slack: float) -> DataFrame:
    """Score each query partition against the whole (size-checked) item matrix.

    Returns ``qid, qk, iids, scores, scored``: one row per query, its winners in two arrays.
    """
    spark = queries.sparkSession
    arrays = _item_arrays(items.toArrow().to_pandas())
    shared = spark.sparkContext.broadcast(arrays)

    def score(batches):
        for q in batches:
            found = _winners(q, shared.value, slack)
            first = np.flatnonzero(found["qid"].ne(found["qid"].shift()))
            split = lambda column: np.split(found[column].to_numpy(), first[1:]) if len(first) else []
            yield pd.DataFrame({
                "qid": found["qid"].to_numpy()[first], "qk": found["qk"].to_numpy()[first],
                "iids": pd.Series(split("iid"), dtype=object), "scores": pd.Series(split("score"), dtype=object),
                "scored": found["scored"].to_numpy()[first],
            })

    return queries.select("qid", "qvec", "qk", "qexcl").mapInPandas(
        score, "qid long, qk int, iids array<long>, scores array<double>, scored long"
    )


def _grid_winners(
    queries: DataFrame, items: DataFrame, slack: float, n_query_blocks: int, n_item_blocks: int
) -> DataFrame:
    """Score a balanced grid of query blocks against item blocks."""
    q_rep = queries.select(
        "qid", "qvec", "qk", "qexcl",
        F.pmod(F.xxhash64("qid"), F.lit(n_query_blocks)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))).alias("ib"),
    )
    i_rep = items.select(
        "iid", "ivec", "iexcl",
        F.pmod(F.xxhash64("iid"), F.lit(n_item_blocks)).alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))).alias("qb"),
    )

    def score(q: pd.DataFrame, it: pd.DataFrame) -> pd.DataFrame:
        return _winners(q, _item_arrays(it), slack)

    return (
        q_rep.groupBy("qb", "ib")
        .cogroup(i_rep.groupBy("qb", "ib"))
        .applyInPandas(score, CANDIDATE_SCHEMA)
    )
