"""Publishing daily snapshots as JSON Lines folders, and reading them back.

Layout: ``<root>/year=YYYY/month=MM/day=DD/part-*.json``, null fields
written out. The date parts live in the folder names, and partition
discovery restores them (and so the run date) on read, which also lets a
date-range read open only the folders of those days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session
from reelrank.functions.dates import day_folder

SNAPSHOT_RECORD_SCHEMA = (
    "id bigint, title string, original_language string, vote_average double, "
    "release_date string, popularity double, genres array<string>"
)
_PARTS = ("year", "month", "day")


def _records(snap: DataFrame, *extra: str) -> DataFrame:
    return snap.select(
        "id", "title", "original_language", "vote_average", "release_date", "popularity", "genres", *extra
    )


def publish_days(snap: DataFrame, root: str) -> None:
    """Write every run date of ``snap`` to its day folder in one job.

    Each day present in ``snap`` replaces that day's folder; other days
    under ``root`` stay as they are.
    """
    out = _records(snap.withColumns({
        "_year": F.lpad(F.year("run_date").cast("string"), 4, "0"),
        "_month": F.lpad(F.month("run_date").cast("string"), 2, "0"),
        "_day": F.lpad(F.dayofmonth("run_date").cast("string"), 2, "0"),
    }), "_year", "_month", "_day").withColumnsRenamed({"_year": "year", "_month": "month", "_day": "day"})
    (
        out.repartition(*_PARTS)  # one file a day
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*_PARTS)
        .json(root)
    )


def publish_day(snap: DataFrame, root: str, day: dt.date) -> None:
    """Replace the folder of ``day`` with that day's rows of ``snap``.

    An empty result still replaces the day, leaving an empty folder. Write
    errors propagate to the caller.
    """
    rows = _records(snap.where(F.col("run_date") == F.lit(day)))
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{root}/{day_folder(day)}")


def replace_days(snap: DataFrame, run_dates: DataFrame, root: str) -> list[dt.date]:
    """Publish ``snap`` and empty the published days of ``run_dates`` that have no rows in it any more.

    Returns all days of ``run_dates``. Other days under ``root`` are neither read nor listed.
    """
    publish_days(snap, root)
    covered = [r[0] for r in run_dates.where("run_date is not null").select("run_date").distinct().collect()]
    filled = {r[0] for r in snap.select("run_date").distinct().collect()}
    stale = [day for day in covered if day not in filled]
    for day in published_days(snap.sparkSession, root, stale):
        publish_day(snap, root, day)
    return covered


def published_days(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> list[dt.date]:
    """The days that have a folder under ``root``, or those of ``days`` that have one.

    Folders of years and months without any of ``days`` are not opened.
    """
    wanted = None if days is None else [{tuple((d.year, d.month, d.day)[:n]) for d in days} for n in (1, 2, 3)]
    found: list[tuple[int, ...]] = [()]
    for depth in range(len(_PARTS)):
        below = [(*up, n) for up in found for n in _numbers(spark, root, up)]
        found = [day for day in below if wanted is None or day in wanted[depth]]
    return sorted(dt.date(*day) for day in found)


def _folder(root: str, date: tuple[int, ...]) -> str:
    return "/".join([root, *(f"{part}={n:0{4 if part == 'year' else 2}d}" for part, n in zip(_PARTS, date))])


def _numbers(spark: SparkSession, root: str, date: tuple[int, ...]) -> list[int]:
    """What the next part of ``date``, a year or a year and a month, can be."""
    mark = f"{_PARTS[len(date)]}="
    return [int(name.removeprefix(mark)) for name in session.listed(spark, _folder(root, date)) if name.startswith(mark)]


def read_days(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """Published rows with ``run_date`` rebuilt from the folder names.

    With ``start`` and ``end``, or with ``days``, only the folders of days in
    that inclusive range, or of these days, are listed and read.
    """
    if start and end and days is None:
        days = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
    schema = f"{SNAPSHOT_RECORD_SCHEMA}, year int, month int, day int"
    folders = [root] if days is None else [f"{root}/{day_folder(day)}" for day in published_days(spark, root, days)]
    df = spark.read.schema(schema).option("basePath", root).json(folders) if folders else spark.createDataFrame([], schema)
    run_date = F.make_date("year", "month", "day")
    if start is not None:
        df = df.where(run_date >= F.lit(start))
    if end is not None:
        df = df.where(run_date <= F.lit(end))
    return df.select(
        run_date.alias("run_date"), "id", "title", "original_language", "vote_average", "release_date",
        "popularity", "genres", "year", "month", "day",
    )
