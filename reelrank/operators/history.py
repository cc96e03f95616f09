"""What was known at the time: running counts and means, alerts, and summaries of days.

Everything here follows the order of time without holding a popular movie's
or a busy user's whole history in one task, or reading all ratings again for
each question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators.ratings import distinct_ratings, is_valid_rating

#: log2 of the buckets in a day's sketch: estimates are off by 0.8% on average, and exact for small numbers.
SKETCH_LOG_BUCKETS = 14
RANGES = (1, 7, 30, 365)
#: Ratings of a user or movie that one task goes through in order; those with more are divided by day.
BUSY = 1_000_000
_DAY = 86_400_000_000


def _day(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / _DAY).cast("int")


def ratings_with_history(events: DataFrame) -> DataFrame:
    """Every valid rating with the number and mean of its user's and its movie's ratings just before it.

    Of a pair's ratings only the latest counts at any time; ratings made at
    the same time don't see each other. Returns ``userId, movieId, rated_at,
    rating, user_ratings, user_mean, movie_ratings, movie_mean``, means being
    null without earlier ratings.

    A rating changes its user's sum by what it adds to the pair's former one,
    so the standing ratings are running sums of changes. For a user or movie
    with more than ``BUSY`` ratings they are taken within each day, and over
    the days' totals.
    """
    pair = Window.partitionBy("userId", "movieId").orderBy("rated_at")
    former = F.lag("rating").over(pair)
    rows = distinct_ratings(events.where("userId is not null and movieId is not null and rated_at is not null")).select(
        "userId", "movieId", F.unix_micros("rated_at").alias("time"), "rating",
        former.isNull().cast("long").alias("more"), (F.col("rating") - F.coalesce(former, F.lit(0.0))).alias("change"),
    )
    rows = found = session.scratch_table(rows, "ratings_with_history")
    for key, name in (("userId", "user"), ("movieId", "movie")):
        busy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY).select(key)
        busy = session.scratch_table(busy, "ratings_with_history")  # few: each has more than BUSY of all ratings
        day = _day(F.timestamp_micros("time"))
        earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        totals = (
            rows.join(F.broadcast(busy), key).groupBy(key, day.alias("day")).agg(F.sum("more").alias("more"), F.sum("change").alias("change"))
            .select(key, "day", F.sum("more").over(earlier_days).alias("_n"), F.sum("change").over(earlier_days).alias("_sum"))
        )
        span = F.when(F.col("_busy"), day)  # null for all ratings of the others
        found = found.join(F.broadcast(busy.withColumn("_busy", F.lit(True))), key, "left").withColumn("day", span).drop("_busy")
        before = Window.partitionBy(key, "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
        found = found.join(totals, [key, "day"], "left").withColumns({
            f"{name}_ratings": F.coalesce(F.sum("more").over(before), F.lit(0)) + F.coalesce("_n", F.lit(0)),
            f"{name}_mean": F.coalesce(F.sum("change").over(before), F.lit(0.0)) + F.coalesce("_sum", F.lit(0.0)),
        }).drop("_n", "_sum", "day")
        found = found.withColumn(f"{name}_mean", F.try_divide(f"{name}_mean", f"{name}_ratings"))
    return found.select(
        "userId", "movieId", F.timestamp_micros("time").alias("rated_at"), "rating", "user_ratings", "user_mean", "movie_ratings", "movie_mean"
    )


def popularity_alerts(changes: DataFrame, factor: float = 4.0) -> DataFrame:
    """``id, changed_on, alert, popularity, compared_with``: when a release's popularity multiplied or collapsed.

    ``changes`` has ``change_id, changed_on, id, popularity``; a day's last
    change counts, and days without a popularity are passed over. A 'rise' is
    at least ``factor`` times the lowest value since watching started, a
    'fall' at most that part of the highest. Watching then starts anew there.
    """
    value = F.max_by("popularity", "change_id").alias("popularity")
    days = changes.groupBy("id", "changed_on").agg(value).where("popularity is not null and not isnan(popularity)")
    history = days.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("changed_on", "popularity"))).alias("days"))  # one value a day
    alert = "struct<changed_on: date, alert: string, popularity: double, compared_with: double>"
    start = F.lit(None).cast(f"struct<low: double, high: double, alerts: array<{alert}>>")

    def watch(state: Column, day: Column) -> Column:
        p, low, high = day["popularity"], state["low"], state["high"]
        rise, fall = (p > low) & (p >= factor * low), (p < high) & (factor * p <= high)
        found = F.struct(
            day["changed_on"].alias("changed_on"), F.when(rise, "rise").otherwise("fall").alias("alert"),
            p.alias("popularity"), F.when(rise, low).otherwise(high).alias("compared_with"),
        )
        so_far, anew = F.coalesce(state["alerts"], F.array().cast(f"array<{alert}>")), low.isNull() | rise | fall
        return F.struct(
            F.when(anew, p).otherwise(F.least(low, p)).alias("low"), F.when(anew, p).otherwise(F.greatest(high, p)).alias("high"),
            F.when(rise | fall, F.concat(so_far, F.array(found))).otherwise(so_far).alias("alerts"),
        )

    return history.select("id", F.inline(F.aggregate("days", start, watch, lambda state: state["alerts"])))


def daily_audience(events: DataFrame) -> DataFrame:
    """``day, users, movies``: a sketch of the different users and one of the movies of each day's valid ratings."""
    sketch = lambda column: F.hll_sketch_agg(column, F.lit(SKETCH_LOG_BUCKETS))
    valid = events.where(is_valid_rating(F.col("rating")))
    return valid.groupBy(_day(F.col("rated_at")).alias("day")).agg(sketch("userId").alias("users"), sketch("movieId").alias("movies"))


def audience_by_range(daily: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """``last_day, days, users, movies``: different users and movies in the ``days`` up to each day of ``daily``.

    Sketches of 1, 2, 4, 8... days are built by joining two of half the
    length. Two that overlap make up any range, as counting a day twice
    changes nothing.
    """
    spans, length, found = daily, 1, []
    for days in sorted(ranges):
        while 2 * length <= days:
            spans, length = session.scratch_table(_joined(spans, length), "audience_by_range"), 2 * length
        whole = (_joined(spans, days - length) if days > length else spans).join(daily.select("day"), "day", "left_semi")
        found.append(whole.select(
            F.date_from_unix_date("day").alias("last_day"), F.lit(days).alias("days"),
            F.hll_sketch_estimate("users").alias("users"), F.hll_sketch_estimate("movies").alias("movies"),
        ))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _joined(spans: DataFrame, shift: int) -> DataFrame:
    """Each span together with the one that ends ``shift`` days before."""
    both = spans.union(spans.withColumn("day", F.col("day") + shift))
    return both.groupBy("day").agg(F.hll_union_agg("users").alias("users"), F.hll_union_agg("movies").alias("movies"))
