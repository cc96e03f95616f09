"""User factors from current ratings and fixed movie factors, without training again.

A user's factors minimise the squared error of their ratings plus
``reg_param`` times their number times the factors' squared length, over
factors of 0 or more: one alternating step of the training. All that this takes of a
user's ratings are a few sums, so a very active user costs no more to solve
than anyone else.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import tasks_for

# Ship this module's task code with the job, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A slope counts as zero up to this share of the largest number it is made of.
TOLERANCE = 1e-12
#: Exchanges of several factors at a time that may bring nothing before going on with single ones.
PATIENCE = 3


def user_factors(ratings: DataFrame, item_factors: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``id, features, ratings``: each user's factors and the number of ratings they rest on.

    ``ratings`` has one current ``userId, movieId, rating`` per pair;
    ``item_factors`` has ``id, features``. Ratings of other movies don't count,
    and users without any that counts have no row. A user's ratings meet in one
    task, so that no task keeps sums for more users than it has ratings of.
    """
    rank = item_factors.agg(F.max(F.size("features"))).first()[0] or 0
    of = [F.col("features")[i].cast("double") for i in range(rank)]
    listed = lambda sums: F.array(*sums).cast("array<double>")
    sums = (
        ratings.join(item_factors.withColumnRenamed("id", "movieId").hint("shuffle_hash"), "movieId")
        .repartition(tasks_for(ratings), "userId")
        .groupBy(F.col("userId").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            listed([F.sum(of[i] * of[j]) for i in range(rank) for j in range(i + 1)]).alias("products"),
            listed([F.sum(v * F.col("rating")) for v in of]).alias("target"),
        )
    )

    def solve(batches):
        for rows in batches:
            if len(rows):
                found = _non_negative(rows, rank, reg_param)
                yield pd.DataFrame({"id": rows["id"], "features": list(found), "ratings": rows["ratings"]})

    return sums.mapInPandas(solve, "id long, features array<double>, ratings long")


def _non_negative(rows: pd.DataFrame, rank: int, reg_param: float) -> np.ndarray:
    """The minimum for every row."""
    count, target = rows["ratings"].to_numpy(float), np.stack(rows["target"].to_numpy())
    gram = np.zeros((len(rows), rank, rank))
    low = np.tril_indices(rank)
    gram[:, low[0], low[1]] = gram[:, low[1], low[0]] = np.stack(rows["products"].to_numpy())
    gram[:, range(rank), range(rank)] += reg_param * count[:, None]
    return non_negative_minimum(gram, target)


def non_negative_minimum(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each row the ``x`` of 0 or more that minimises ``x.gram.x / 2 - target.x``, ``gram`` being positive definite.

    Some factors are free, the others held at 0. The free ones are solved for;
    those that come out negative are then held, and held ones that would lower
    the error are freed. While that helps all change places at once, else only
    the last one: single exchanges never come back to the same choice, so the
    search ends.
    """
    rows, rank = target.shape
    free, found = np.zeros((rows, rank), bool), np.zeros((rows, rank))
    fewest, patience = np.full(rows, rank + 1), np.full(rows, PATIENCE)
    scale = TOLERANCE * np.abs(target).max(axis=1, initial=1e-300)
    open_ = np.arange(rows)
    while len(open_):
        own, held = free[open_], ~free[open_]
        system = np.where(own[:, :, None] & own[:, None, :], gram[open_], np.eye(rank))
        solved = np.linalg.solve(system, np.where(own, target[open_], 0.0)[:, :, None])[:, :, 0]
        slope = target[open_] - np.einsum("nij,nj->ni", gram[open_], solved)
        wrong = own & (solved < 0) | held & (slope > scale[open_, None])
        found[open_] = np.where(own, solved, 0.0)
        count = wrong.sum(axis=1)
        better = count < fewest[open_]
        fewest[open_] = np.where(better, count, fewest[open_])
        patience[open_] = np.where(better, PATIENCE, patience[open_] - 1)
        last = rank - 1 - wrong[:, ::-1].argmax(axis=1)
        single = wrong & (np.arange(rank) == last[:, None])
        free[open_] ^= np.where((patience[open_] >= 0)[:, None], wrong, single)
        open_ = open_[count > 0]
    return found
