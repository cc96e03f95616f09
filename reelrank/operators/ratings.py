"""Rating validation and the current-rating training table.

A rating is valid when it is present and lies in 0.5..5.0. Among a user's
valid ratings of one movie the latest wins, and on equal times the higher
rating, so the result depends only on the set of rows and never on their
order. Events are hash-partitioned once by ``(userId, movieId)``, into more
tasks the more events there are, so that each needs a bounded amount of
memory. Within that partitioning a first hash aggregate keeps the highest
rating per exact time, and a second takes the rating of the latest time, which
is now unique per pair. Both aggregates have fixed-width buffers, so Spark runs
them as hash aggregates instead of sorting every event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
#: Events, about, that one task holds in memory.
EVENTS_PER_TASK = 1_000_000


def is_valid_rating(rating: Column) -> Column:
    """True for a present rating within the allowed scale (never null)."""
    return F.coalesce(rating.between(MIN_RATING, MAX_RATING), F.lit(False))


def tasks_for(ratings: DataFrame) -> int:
    """Tasks among which to deal ``ratings`` out, so that each holds a bounded number."""
    return max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // EVENTS_PER_TASK))


def distinct_ratings(events: DataFrame) -> DataFrame:
    """``userId, movieId, rated_at, rating``: valid ratings, the highest of each exact time, a pair's all in one task."""
    valid = events.where(is_valid_rating(F.col("rating"))).repartition(tasks_for(events), "userId", "movieId")
    return valid.groupBy("userId", "movieId", "rated_at").agg(F.max("rating").alias("rating"))


def current_ratings(events: DataFrame) -> DataFrame:
    """``userId, movieId, rating, rated_at``: latest valid rating per pair."""
    return distinct_ratings(events).groupBy("userId", "movieId").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at")
    )


def quarantined_ratings(events: DataFrame) -> DataFrame:
    """Every invalid rating row, unchanged, with ``reason``.

    ``null_rating`` for a missing value, ``out_of_range`` otherwise.
    """
    reason = F.when(F.col("rating").isNull(), F.lit("null_rating")).otherwise(F.lit("out_of_range"))
    return events.where(~is_valid_rating(F.col("rating"))).select(
        "userId", "movieId", "rating", "rated_at", reason.alias("reason")
    )
