"""Trending-snapshot jobs over a data folder holding the landed tables.

The full snapshot is computed for every run date in one plan (all windows
are per run date), published with one partitioned write, and counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import trending as tr
from reelrank.operators import trending_history as th
from reelrank.sources import snapshot_io, tables

AS_OF = dt.date(2024, 6, 30)


def genre_dim_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.genre_dim_daily(tables.genre_responses(spark, data_dir))


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.usable_pages(tables.feed_pages(spark, data_dir)).drop("body")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.page_quarantine(tables.feed_pages(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of usable pages, ``keys`` kept for default handling."""
    return tr.feed_records(tr.usable_pages(tables.feed_pages(spark, data_dir)))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per release record of the usable pages."""
    return _records(spark, data_dir).drop("keys")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = tr.merge_feeds(_records(spark, data_dir))
    return merged.select("run_date", "priority", "feed", "page", "pos", "id")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.valid_records(_records(spark, data_dir)).select(
        "run_date", "feed", "page", "pos", "id", "release_date"
    )


def first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = tr.first_per_id(tr.valid_records(_records(spark, data_dir)))
    return kept.select("run_date", "id", "feed", "page", "pos")


def record_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = tr.record_defaults(tr.first_per_id(tr.valid_records(_records(spark, data_dir))))
    return kept.select("run_date", *tr.RECORD_FIELDS)


def decode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = tr.record_defaults(tr.first_per_id(tr.valid_records(_records(spark, data_dir))))
    decoded = tr.decode_genres(kept, genre_dim_daily(spark, data_dir))
    return decoded.select("run_date", "id", "genres")


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot rows of every run date (not yet published)."""
    return tr.snapshot(_records(spark, data_dir), genre_dim_daily(spark, data_dir))


def trending_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every run date's snapshot by day under ``root``; return the rows published for these dates.

    A rerun on the same ``root`` replaces the days that the landed pages
    cover, also those that became empty. Other days are neither changed nor
    read, so a run takes as long with years of published days as with none.
    Without ``root`` the days go to a fresh folder. The per-day saved counts
    are written beside the snapshot folders.
    """
    root = root or session.run_folder(spark, "trending_snapshot")
    snap = session.scratch_table(build_snapshot(spark, data_dir), "trending_snapshot_staged")
    pages = tables.feed_pages(spark, data_dir)
    days = snapshot_io.replace_days(snap, pages, f"{root}/days")
    counts = tr.saved_count(pages, snap)
    counts.write.mode("overwrite").parquet(f"{root}/saved_count")
    return snapshot_io.read_days(spark, f"{root}/days", days=days)


def saved_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.saved_count(tables.feed_pages(spark, data_dir), build_snapshot(spark, data_dir))


def snapshot_rerun_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 1, 2)) -> DataFrame:
    """Publish all days, rerun ``day`` as is and then with no usable page.

    Returns the published folders read back: ``day`` ends empty, all other
    days unchanged.
    """
    root = session.run_folder(spark, "snapshot_rerun_day")
    snap = session.write_table(build_snapshot(spark, data_dir), f"{root}/_staged")
    days = f"{root}/days"
    snapshot_io.publish_days(snap, days)
    snapshot_io.publish_day(snap, days, day)
    pages = tables.feed_pages(spark, data_dir).where(F.col("run_date") != F.lit(day))
    emptied = tr.snapshot(tr.feed_records(tr.usable_pages(pages)), genre_dim_daily(spark, data_dir))
    snapshot_io.publish_day(emptied, days, day)
    return snapshot_io.read_days(spark, days)


def snapshot_read_back(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 1, 3)
) -> DataFrame:
    """Publish all days, then read back only the days from ``start`` to ``end``."""
    root = session.run_folder(spark, "snapshot_read_back")
    snapshot_io.publish_days(build_snapshot(spark, data_dir), root)
    return snapshot_io.read_days(spark, root, start, end)


def trending_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What entered, stayed in or left each day's snapshot, and since when it trends."""
    return th.movers(session.scratch_table(build_snapshot(spark, data_dir), "trending_movers"))


# --- feeds paged straight from the releases table ----------------------------

def release_window(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return tr.release_window(tables.releases(spark, data_dir), as_of)


def popular_by_feed(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    feeds = tr.popular_by_feed(tr.release_window(tables.releases(spark, data_dir), as_of))
    return feeds.select("feed", "page", "pos", "id", "popularity")


def language_feed(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return tr.language_feed(tr.release_window(tables.releases(spark, data_dir), as_of))


def trending_from_releases(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, root: str | None = None
) -> DataFrame:
    """One day's snapshot from the releases table, published to its day folder.

    A rerun on the same ``root`` replaces only that day; without it the day
    goes to a fresh folder. Returns the day's rows.
    """
    feeds = tr.popular_by_feed(tr.release_window(tables.releases(spark, data_dir), as_of))
    records = feeds.withColumn("run_date", F.lit(as_of))
    dim = genre_dim_daily(spark, data_dir).where(F.col("run_date") == F.lit(as_of))
    snap = tr.snapshot(records, dim)
    root = root or session.run_folder(spark, "trending_from_releases")
    snapshot_io.publish_day(snap, root, as_of)
    return snapshot_io.read_days(spark, root, as_of, as_of).drop("run_date")


def trending_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every run date's snapshot from the dated history of releases, as that day would have seen it.

    Run dates are those with a genre response. A rerun on the same ``root``
    replaces each of them, also those that became empty.
    """
    responses = tables.genre_responses(spark, data_dir)
    feeds = th.dated_feeds(tables.release_changes(spark, data_dir), responses)
    snap = session.scratch_table(tr.snapshot(feeds, tr.genre_dim_daily(responses)), "trending_backfill_staged")
    root = root or session.run_folder(spark, "trending_backfill")
    return snapshot_io.read_days(spark, root, days=snapshot_io.replace_days(snap, responses, root))
