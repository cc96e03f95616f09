"""Date helpers for release windows and run-date stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the release look-back window: exactly 3,650 days, not ten
# calendar years.
LOOKBACK_DAYS = 3650


def lookback(as_of: dt.date, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """Inclusive ``(start, end)`` of the window ending on ``as_of``."""
    return as_of - dt.timedelta(days=days), as_of


def iso_date(text: Column) -> Column:
    """Parse a string written exactly as ``YYYY-MM-DD`` into a date.

    Anything else (null, empty, year only, other layouts, impossible days
    such as February 30) gives null.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def stamp_parts(run_date: Column) -> list[Column]:
    """Integer ``year``, ``month`` and ``day`` columns of a run date."""
    return [
        F.year(run_date).alias("year"),
        F.month(run_date).alias("month"),
        F.dayofmonth(run_date).alias("day"),
    ]


def day_folder(day: dt.date) -> str:
    """Zero-padded ``year=YYYY/month=MM/day=DD`` folder of one day."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
