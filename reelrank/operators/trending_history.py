"""Trending snapshots over time: past days rebuilt from dated releases, and what moved between days.

``dated_feeds`` finds the most popular releases of every day without a row for
each release and day. A record holds for a span of days, and every span is made
of few aligned blocks of 1, 2, 4, ... days. The most popular records of each
block are enough to rank any day in it, so the rows to sort grow with the
changes and not with the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import LOOKBACK_DAYS, iso_date
from reelrank.operators.trending import FEEDS, MAX_PAGES, PAGE_SIZE, RECORD_FIELDS, popularity_order


def dated_feeds(
    changes: DataFrame, run_dates: DataFrame, days: int = LOOKBACK_DAYS, max_pages: int = MAX_PAGES, page_size: int = PAGE_SIZE
) -> DataFrame:
    """The feeds of every run date as of that day: ``run_date, feed, page, pos`` and the record fields.

    ``changes`` has ``change_id, changed_on`` and the record fields: each row
    holds from ``changed_on`` until the release's next change, and of one day's
    changes the last recorded counts. A release without a real date within
    ``days`` of the run date is in no feed.
    """
    first, last = run_dates.agg(F.min("run_date"), F.max("run_date")).first()
    start = F.lit(first).cast("date")
    levels = (last - first).days.bit_length() if first else 0
    spans = _standing(changes, days).select(
        "feed", *RECORD_FIELDS, F.explode(_blocks(F.greatest(F.datediff("_from", start), F.lit(0)),
                                                  F.least(F.datediff("_until", start), F.lit(1 << levels)), levels)).alias("_b")
    ).select("feed", *RECORD_FIELDS, "_b.level", "_b.block")
    limit = max_pages * page_size
    in_block = Window.partitionBy("feed", "level", "block").orderBy(*popularity_order())
    best = spans.withColumn("_place", F.row_number().over(in_block)).where(F.col("_place") <= limit).drop("_place")

    day = F.datediff("run_date", start)
    around = F.array(*[F.struct(F.lit(n).alias("level"), F.floor(day / (1 << n)).alias("block")) for n in range(levels + 1)])
    asked = run_dates.select("run_date").distinct().select("run_date", F.inline(around))
    in_day = Window.partitionBy("run_date", "feed").orderBy(*popularity_order())
    placed = asked.join(best, ["level", "block"]).withColumn("_place", F.row_number().over(in_day) - 1).where(F.col("_place") < limit)
    page, pos = F.floor(F.col("_place") / page_size) + 1, F.col("_place") % page_size
    return placed.select("run_date", "feed", page.cast("int").alias("page"), pos.cast("int").alias("pos"), *RECORD_FIELDS)


def _standing(changes: DataFrame, days: int) -> DataFrame:
    """Each record once per feed, with the days ``[_from, _until)`` on which that feed can show it."""
    recorded = Window.partitionBy("id", "changed_on").orderBy(F.col("change_id").desc())
    last_of_day = changes.withColumn("_n", F.row_number().over(recorded)).where(F.col("_n") == 1)
    until = F.lead("changed_on").over(Window.partitionBy("id").orderBy("changed_on"))
    released = iso_date(F.col("release_date"))
    feeds = F.array_compact(F.array(*[
        F.lit(feed) if not language else F.when(F.col("original_language") == language, F.lit(feed)) for feed, language in FEEDS
    ]))
    return (
        last_of_day.withColumn("_next", until)
        .where(released.isNotNull())
        .withColumn("_from", F.greatest("changed_on", released))
        .withColumn("_until", F.least("_next", F.date_add(released, days + 1)))
        .select("_from", "_until", F.explode(feeds).alias("feed"), *RECORD_FIELDS)
    )


def _blocks(start: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks that make up the days ``[start, end)``; block ``b`` of a level starts at ``b * 2**level``.

    Of the blocks of one size within the span, only the outer two can lack the
    neighbour with which they would form a larger one.
    """
    found = []
    for level in range(levels + 1):
        low, high = F.ceil(start / (1 << level)), F.floor(end / (1 << level)) - 1
        for block, single in ((low, low % 2 == 1), (high, high % 2 == 0)):
            found.append(F.when((low <= high) & single, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*found))


def movers(snap: DataFrame) -> DataFrame:
    """What entered, stayed in or left each day's snapshot, compared with the one before.

    Returns ``run_date, id, change, title, popularity, previous_popularity,
    since``. ``change`` is ``new``, ``kept`` or ``gone``; ``since`` is the first
    day of the unbroken series of snapshots holding the release. Days without
    rows are passed over. ``snap`` is read twice, so pass a written table.
    """
    in_order = Window.orderBy("run_date")  # one row a day
    days = snap.select("run_date").distinct().select(
        "run_date", F.row_number().over(in_order).alias("_nr"), F.lead("run_date").over(in_order).alias("_next")
    )
    release = Window.partitionBy("id").orderBy("_nr")
    placed = snap.select("run_date", "id", "title", "popularity").join(days, "run_date").select(
        "*",
        (F.col("_nr") - F.row_number().over(release)).alias("_series"),
        F.coalesce(F.lag("_nr").over(release) == F.col("_nr") - 1, F.lit(False)).alias("_kept"),
        F.lag("popularity").over(release).alias("_previous"),
        F.coalesce(F.lead("_nr").over(release) == F.col("_nr") + 1, F.lit(False)).alias("_stays"),
    ).withColumn("since", F.min("run_date").over(Window.partitionBy("id", "_series")))
    present = placed.select(
        "run_date", "id", F.when(F.col("_kept"), "kept").otherwise("new").alias("change"), "title", "popularity",
        F.when(F.col("_kept"), F.col("_previous")).alias("previous_popularity"), "since",
    )
    gone = placed.where(~F.col("_stays") & F.col("_next").isNotNull()).select(
        F.col("_next").alias("run_date"), "id", F.lit("gone").alias("change"), "title",
        F.lit(None).cast("double").alias("popularity"), F.col("popularity").alias("previous_popularity"), "since",
    )
    return present.unionByName(gone)
