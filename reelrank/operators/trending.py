"""Daily trending-releases snapshot.

Landed fetches of the two popularity feeds (all languages, then Hindi) and
of the service's genre list are turned into one cleaned, deduplicated
snapshot per run date. Arrival order matters (the first record of an id
wins), so every record carries its ``feed, page, pos`` from the scan and
all ordering is explicit. All windows are per run date (and feed), where
at most ``feeds x max_pages x page_size`` rows live.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import LOOKBACK_DAYS, iso_date, lookback, stamp_parts

MAX_PAGES = 2
PAGE_SIZE = 20
# Feed number and language filter of each popularity feed, in priority
# order: all languages first, then Hindi.
FEEDS = ((0, None), (1, "hi"))

RECORD_SCHEMA = (
    "id bigint, title string, original_language string, vote_average double, "
    "release_date string, popularity double, genre_ids array<int>"
)
RECORD_FIELDS = ("id", "title", "original_language", "vote_average", "release_date", "popularity", "genre_ids")
SNAPSHOT_FIELDS = RECORD_FIELDS[:-1] + ("genres",)


# --- landed pages -----------------------------------------------------------

def _results_length(body: Column) -> Column:
    """Elements of ``results``; null if it is absent or no array."""
    results = F.from_json(body, "struct<results: array<string>>")["results"]
    return F.when(results.isNotNull(), F.size(results))


def _is_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else; as the element of a list, stray text after it doesn't parse."""
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.coalesce(alone, F.lit(False)) & F.json_object_keys(body).isNotNull()


def page_problem(status: Column, body: Column) -> Column:
    """Why a fetch is unusable, or null when it is ok.

    ``http_status`` (not 200), ``unparseable`` (not a JSON object),
    ``no_results`` (``results`` absent or not an array) or ``empty_results``.
    """
    n = _results_length(body)
    return (
        F.when(status != 200, F.lit("http_status"))
        .when(~_is_object(body), F.lit("unparseable"))
        .when(n.isNull(), F.lit("no_results"))
        .when(n == 0, F.lit("empty_results"))
    )


def page_quarantine(feed_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """``fetch_id, run_date, feed, page, status, reason`` of every bad fetch."""
    checked = feed_pages.where(F.col("page") <= max_pages).withColumn(
        "reason", page_problem(F.col("status"), F.col("body"))
    )
    return checked.where(F.col("reason").isNotNull()).select(
        "fetch_id", "run_date", "feed", "page", "status", "reason"
    )


def usable_pages(feed_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """``run_date, feed, page, fetch_id, body`` of the pages a snapshot may use.

    The earliest fetch (then lowest ``fetch_id``) represents a page. Pages
    are taken from 1 upward and a feed stops at its first failed, empty or
    missing page.
    """
    first_fetch = (
        feed_pages.where((F.col("page") >= 1) & (F.col("page") <= max_pages))
        .groupBy("run_date", "feed", "page")
        .agg(F.min(F.struct("fetched_at", "fetch_id", "status", "body")).alias("_f"))
        .select("run_date", "feed", "page", "_f.fetch_id", "_f.status", "_f.body")
    )
    ok = page_problem(F.col("status"), F.col("body")).isNull().cast("int")
    w = Window.partitionBy("run_date", "feed").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = first_fetch.select(
        "*", F.min(ok).over(w).alias("_all_ok"), F.count(F.lit(1)).over(w).alias("_seen")
    )
    usable = (F.col("_all_ok") == 1) & (F.col("_seen") == F.col("page"))
    return flagged.where(usable).select("run_date", "feed", "page", "fetch_id", "body")


def feed_records(pages: DataFrame) -> DataFrame:
    """One row per ``results`` element of usable pages.

    ``run_date, feed, page, pos`` (0-based) and the typed record fields; a
    missing key or JSON null gives null. ``keys`` lists the keys present,
    so defaults can tell an absent key from an explicit null.
    """
    elements = pages.select(
        "run_date", "feed", "page",
        F.posexplode(F.from_json("body", "struct<results: array<string>>")["results"]).alias("pos", "_raw"),
    )
    parsed = F.from_json("_raw", RECORD_SCHEMA)
    return elements.select(
        "run_date", "feed", "page", F.col("pos").cast("int").alias("pos"),
        *[parsed[f].alias(f) for f in RECORD_FIELDS],
        F.json_object_keys("_raw").alias("keys"),
    )


# --- genre dimension ---------------------------------------------------------

def genre_dim_daily(genre_responses: DataFrame) -> DataFrame:
    """``run_date, id, name``: each day's genre list, last duplicate id winning.

    Only status-200 responses whose body is an object with a ``genres``
    array count; any other day has no rows.
    """
    has_list = (
        (F.col("status") == 200)
        & F.json_object_keys("body").isNotNull()
        & F.json_array_length(F.get_json_object("body", "$.genres")).isNotNull()
    )
    entries = genre_responses.where(has_list).select(
        "run_date",
        F.posexplode(F.from_json("body", "struct<genres: array<struct<id: int, name: string>>>")["genres"])
        .alias("pos", "g"),
    )
    return (
        entries.where(F.col("g.id").isNotNull())
        .groupBy("run_date", F.col("g.id").alias("id"))
        .agg(F.max_by(F.col("g.name"), F.col("pos")).alias("name"))
    )


def decode_genres(records: DataFrame, genre_dim: DataFrame) -> DataFrame:
    """Replace ``genre_ids`` by ``genres`` using the record's day's genre list.

    Order and repeats are kept; ids missing from the day's list (or a day
    without a list) become ``Unknown``.
    """
    day_maps = genre_dim.groupBy("run_date").agg(F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("_m"))
    names = F.transform(
        F.coalesce(F.col("genre_ids"), F.array().cast("array<int>")),
        lambda g: F.when(F.coalesce(F.map_contains_key(F.col("_m"), g), F.lit(False)), F.element_at(F.col("_m"), g))
        .otherwise(F.lit("Unknown")),
    )
    return records.join(day_maps, "run_date", "left").withColumn("genres", names).drop("_m", "genre_ids")


# --- cleaning ----------------------------------------------------------------

def merge_feeds(records: DataFrame) -> DataFrame:
    """Adds ``priority``: 1-based place per run date by feed, page, pos."""
    w = Window.partitionBy("run_date").orderBy("feed", "page", "pos")
    return records.withColumn("priority", F.row_number().over(w))


def valid_records(records: DataFrame) -> DataFrame:
    """Records with a non-zero id and a non-empty release date (format unchecked)."""
    ok = F.col("id").isNotNull() & (F.col("id") != 0) & F.col("release_date").isNotNull() & (F.col("release_date") != "")
    return records.where(ok)


def first_per_id(records: DataFrame) -> DataFrame:
    """The first record of each id per run date by feed, page, pos."""
    w = Window.partitionBy("run_date", "id").orderBy("feed", "page", "pos")
    return records.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def record_defaults(records: DataFrame) -> DataFrame:
    """Defaults for absent keys: ``N/A`` text, 0.0 numbers, empty genre ids.

    With a ``keys`` column (raw JSON records) only absent keys get the
    default and explicit nulls stay null, except genre ids. Without it
    (typed tables, where absent and null look alike) null takes the default.
    """
    defaults = {"title": F.lit("N/A"), "original_language": F.lit("N/A"),
                "vote_average": F.lit(0.0), "popularity": F.lit(0.0)}
    has_keys = "keys" in records.columns
    cols = {}
    for name, default in defaults.items():
        if has_keys:
            present = F.coalesce(F.array_contains(F.col("keys"), name), F.lit(False))
            cols[name] = F.when(present, F.col(name)).otherwise(default)
        else:
            cols[name] = F.coalesce(F.col(name), default)
    cols["genre_ids"] = F.coalesce(F.col("genre_ids"), F.array().cast("array<int>"))
    out = records.withColumns(cols)
    return out.drop("keys") if has_keys else out


def snapshot(records: DataFrame, genre_dim: DataFrame) -> DataFrame:
    """``run_date`` plus the snapshot fields and ``year, month, day``.

    ``records`` carries ``run_date, feed, page, pos`` and the record fields.
    """
    kept = record_defaults(first_per_id(valid_records(records)))
    decoded = decode_genres(kept, genre_dim)
    return decoded.select("run_date", *SNAPSHOT_FIELDS, *stamp_parts(F.col("run_date")))


def saved_count(run_dates: DataFrame, snap: DataFrame) -> DataFrame:
    """``run_date, n``: distinct ids saved per run date, 0 for empty days."""
    counts = snap.groupBy("run_date").agg(F.count_distinct("id").alias("n"))
    return run_dates.select("run_date").distinct().join(counts, "run_date", "left").select(
        "run_date", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


# --- feeds straight from the releases table ---------------------------------

def release_window(releases: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Releases whose ``YYYY-MM-DD`` release date lies in the look-back window."""
    start, end = lookback(as_of, days)
    # ISO dates sort as text, and a range of text can be checked while scanning.
    near = F.col("release_date").between(start.isoformat(), end.isoformat())
    return releases.where(near & iso_date(F.col("release_date")).between(F.lit(start), F.lit(end)))


def popularity_order() -> list[Column]:
    return [F.col("popularity").desc_nulls_last(), F.col("id")]


def language_feed(in_window: DataFrame, limit: int = MAX_PAGES * PAGE_SIZE) -> DataFrame:
    """``language, place, id, popularity``: most popular releases per language."""
    langs = in_window.where(F.col("original_language").isNotNull() & (F.col("original_language") != ""))
    w = Window.partitionBy("original_language").orderBy(*popularity_order())
    ranked = langs.withColumn("place", F.row_number().over(w)).where(F.col("place") <= limit)
    return ranked.select(F.col("original_language").alias("language"), "place", "id", "popularity")


def popular_by_feed(
    in_window: DataFrame,
    feeds: tuple[tuple[int, str | None], ...] = FEEDS,
    max_pages: int = MAX_PAGES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """The feeds as the service would page them: ``feed, page, pos`` plus all fields.

    A feed with a null or empty language takes every release.
    """
    parts = []
    for feed, language in feeds:
        rows = in_window if not language else in_window.where(F.col("original_language") == language)
        parts.append(rows.withColumn("feed", F.lit(feed)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy("feed").orderBy(*popularity_order())
    placed = union.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= max_pages * page_size)
    page = ((F.col("_place") - 1) / page_size).cast("int") + 1
    pos = ((F.col("_place") - 1) % page_size).cast("int")
    return placed.select("feed", page.alias("page"), pos.alias("pos"), *RECORD_FIELDS)
