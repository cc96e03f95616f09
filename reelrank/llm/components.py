"""Connected components of a graph too large for one machine.

Alternating star contraction: every round links each node to the smallest
node around it, until each component is one star around its smallest node.
The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``, in any direction, repeated or
    not; rows with a null or with ``a = b`` link nothing. Returns
    ``node, component`` for each node that can reach a smaller one: the
    smallest node of a component, and nodes without links, have no row.

    Minima are taken before the shuffle and joined back from written tables,
    so that a node with very many links is spread over tasks by Spark's
    skew-join splitting.
    """
    links = _store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    while state[0]:
        links = _store(_small_star(_store(_large_star(links))))
        previous, state = state, _state(links)
        if state == previous:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Move each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    joined = both.where("b > a").join(_lowest(both), "a")
    return joined.select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Move each node and its smaller neighbours to the smallest of them."""
    low = _lowest(links)
    moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def _lowest(pairs: DataFrame) -> DataFrame:
    return _store(pairs.groupBy("a").agg(F.min("b").alias("low")))


def _store(df: DataFrame) -> DataFrame:
    return session.scratch_table(df, "components")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
