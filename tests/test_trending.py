"""Snapshot building from small made-up landed pages and genre lists."""

import datetime as dt
import json

import pytest

from reelrank.operators import trending as tr
from reelrank.sources import snapshot_io

DAY = dt.date(2024, 1, 5)
T0 = dt.datetime(2024, 1, 5, 8, 0)

# Made-up feed responses: a record with id 0, one with an empty date, one
# without an id, a page past the cut-off, a null title and repeated ids.
PAGES = [
    (0, 1, 200, {"results": [
        {"id": 10, "title": "Kite", "original_language": "en", "vote_average": 7.5, "release_date": "2020-05-01",
         "popularity": 90.0, "genre_ids": [2, 99, 1]},
        {"id": 0, "release_date": "2020-01-01"},
        {"id": 11, "title": "Undated", "release_date": ""}]}),
    (0, 2, 200, {"results": [{"id": 12, "release_date": "2019-03-03"}, {"title": "No id", "release_date": "2019-01-01"}]}),
    (0, 3, 200, {"results": [{"id": 13, "title": "Past the cap", "release_date": "2018-01-01"}]}),
    (1, 1, 200, {"results": [
        {"id": 10, "title": "Kite again", "release_date": "2020-05-01"},
        {"id": 11, "title": None, "original_language": "hi", "release_date": "2021-07-07", "genre_ids": [1, 1]}]}),
    (1, 2, 500, {}),
]
GENRES = {"genres": [{"id": 1, "name": "Drama"}, {"id": 2, "name": "Comedy"}]}


def _pages(spark, pages):
    rows = [(i + 1, DAY, feed, page, status, T0, json.dumps(body)) for i, (feed, page, status, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "fetch_id long, run_date date, feed int, page int, status int, "
                                       "fetched_at timestamp, body string")


def _dim(spark, body=GENRES, status=200):
    df = spark.createDataFrame([(DAY, T0, status, json.dumps(body))], "run_date date, fetched_at timestamp, status int, body string")
    return tr.genre_dim_daily(df)


def _snapshot(spark, pages=PAGES, **dim_args):
    records = tr.feed_records(tr.usable_pages(_pages(spark, pages)))
    return {r.id: r for r in tr.snapshot(records, _dim(spark, **dim_args)).collect()}


def test_expected_snapshot(spark):
    snap = _snapshot(spark)
    assert sorted(snap) == [10, 11, 12]
    kite = snap[10]
    assert (kite.title, kite.original_language, kite.vote_average, kite.popularity) == ("Kite", "en", 7.5, 90.0)
    assert kite.genres == ["Comedy", "Unknown", "Drama"]
    assert (kite.year, kite.month, kite.day) == (2024, 1, 5)
    hindi = snap[11]
    assert hindi.title is None and hindi.original_language == "hi"
    assert (hindi.vote_average, hindi.popularity, hindi.genres) == (0.0, 0.0, ["Drama", "Drama"])
    bare = snap[12]
    assert (bare.title, bare.original_language, bare.genres) == ("N/A", "N/A", [])


def test_failed_first_page_stops_the_feed(spark):
    pages = [(0, 1, 503, {})] + PAGES[1:]
    snap = _snapshot(spark, pages)
    assert 12 not in snap
    assert snap[10].title == "Kite again"


def test_empty_genre_list_decodes_unknown(spark):
    snap = _snapshot(spark, body={"genres": []})
    assert snap[10].genres == ["Unknown", "Unknown", "Unknown"]
    assert len(snap) == 3


def test_failed_genre_fetch_gives_empty_day(spark):
    assert _dim(spark, status=500).count() == 0


def test_last_duplicate_genre_wins(spark):
    dim = _dim(spark, body={"genres": [{"id": 1, "name": "Old"}, {"id": 2, "name": "B"}, {"id": 1, "name": "New"}]})
    assert {r.id: r.name for r in dim.collect()} == {1: "New", 2: "B"}


def test_page_quarantine_reasons(spark):
    # Made-up fetches, one per failure kind; the truncated body is deliberate.
    df = spark.createDataFrame(
        [(1, DAY, 0, 1, 500, T0, "{}"), (2, DAY, 0, 1, 200, T0, '{"results": [1'), (3, DAY, 0, 2, 200, T0, "{}"),
         (4, DAY, 1, 1, 200, T0, '{"results": []}'), (5, DAY, 1, 2, 200, T0, '{"results": [{"id": 1}]}')],
        "fetch_id long, run_date date, feed int, page int, status int, fetched_at timestamp, body string",
    )
    got = {r.fetch_id: r.reason for r in tr.page_quarantine(df).collect()}
    assert got == {1: "http_status", 2: "unparseable", 3: "no_results", 4: "empty_results"}


def test_earliest_fetch_represents_a_page(spark):
    later = T0 + dt.timedelta(hours=1)
    df = spark.createDataFrame(
        [(1, DAY, 0, 1, 200, later, '{"results": [{"id": 1, "release_date": "2020-01-01"}]}'),
         (2, DAY, 0, 1, 500, T0, "{}")],
        "fetch_id long, run_date date, feed int, page int, status int, fetched_at timestamp, body string",
    )
    assert tr.usable_pages(df).count() == 0


def test_publish_rerun_and_read_back(spark, scratch):
    day2 = dt.date(2024, 1, 6)
    snap_rows = _pages(spark, PAGES)
    records = tr.feed_records(tr.usable_pages(snap_rows))
    day1 = tr.snapshot(records, _dim(spark))
    both = day1.unionByName(day1.withColumn("run_date", day1.run_date + 1))
    snapshot_io.publish_days(both, scratch)
    assert snapshot_io.read_days(spark, scratch).count() == 6
    snapshot_io.publish_day(day1.limit(0), scratch, day2)
    back = snapshot_io.read_days(spark, scratch)
    assert back.where(back.run_date == day2).count() == 0
    assert sorted(r.id for r in back.where(back.run_date == DAY).collect()) == [10, 11, 12]
    only_first = snapshot_io.read_days(spark, scratch, DAY, DAY)
    assert only_first.count() == 3
    row = {r.id: r for r in only_first.collect()}[11]
    assert row.title is None and row.genres == ["Drama", "Drama"]


@pytest.mark.parametrize("text,ok", [("2020-02-29", True), ("2021-02-29", False), ("2020-02-30", False),
                                     ("2020", False), ("30/02/2020", False), ("", False), (None, False),
                                     ("2020-1-05", False)])
def test_release_dates_in_window(spark, text, ok):
    df = spark.createDataFrame([(1, text)], "id long, release_date string")
    assert (tr.release_window(df, dt.date(2024, 6, 30)).count() == 1) == ok
