"""Jobs run again, resume, share a model and answer requests; all input is made up."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import collaborative as co
from reelrank.operators import ratings as ra
from reelrank.operators import similarity as si
from reelrank.operators import trending as tr
from reelrank.plans import recommender, snapshot, streams
from reelrank.sources import snapshot_io
from tests.compare import spark_rows

DAYS = [dt.date(2024, 1, d) for d in (1, 2)]
RATINGS = "userId long, movieId long, rating double, rated_at timestamp"


def write(spark, folder, name, rows, schema, mode="overwrite"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def test_crowds_of_namesakes_hide_no_neighbour(spark):
    movies = [(i, "Same" if i <= 40 else f"Other {i}", 1 if i <= 40 else i) for i in range(1, 141)]
    vectors = spark.createDataFrame([(*m, "Drama", [1.0]) for m in movies], "movieId long, title string, title_key long, signature string, vec array<double>")
    got = si.similar_all_movies(vectors).collect()
    assert sorted(r.similar_movieId for r in got if r.movieId == 1) == list(range(41, 56))
    assert len(got) == 15 * len(movies) and {r.content_score for r in got} == {1.0}


def page(fetch, day, ids, status=200, body=None, late=0):
    results = [{"id": i, "title": f"t{i}", "release_date": "2023-05-01"} for i in ids]
    text = body or json.dumps({"page": 1, "results": results})
    return fetch, day, 0, 1, status, dt.datetime(2024, 1, 5) + dt.timedelta(days=late), text


PAGES = "fetch_id long, run_date date, feed int, page int, status int, fetched_at timestamp, body string"
NO_GENRES = "run_date date, fetched_at timestamp, status int, body string"


def saved(df):
    return {(r.run_date, r.id) for r in df.collect()}


def test_snapshot_rerun_replaces_and_empties_days(spark, scratch):
    write(spark, scratch, "genre_responses", [], NO_GENRES)
    write(spark, scratch, "feed_pages", [page(1, DAYS[0], [5, 6]), page(2, DAYS[1], [7])], PAGES)
    root = f"{scratch}/published"
    assert saved(snapshot.trending_snapshot(spark, scratch, root)) == {(DAYS[0], 5), (DAYS[0], 6), (DAYS[1], 7)}
    write(spark, scratch, "feed_pages", [page(1, DAYS[0], [], 503)], PAGES)
    assert saved(snapshot.trending_snapshot(spark, scratch, root)) == set()
    assert saved(snapshot_io.read_days(spark, f"{root}/days")) == {(DAYS[1], 7)}


def test_publishing_a_day_reads_no_other(spark, scratch):
    write(spark, scratch, "genre_responses", [], NO_GENRES)
    write(spark, scratch, "feed_pages", [page(1, DAYS[0], [5]), page(2, DAYS[1], [], 503)], PAGES)
    root = f"{scratch}/published"
    for name in ("year=2023/month=01/day=01", "year=2024/month=01/day=02", "year=2024/month=01/day=03", "year=2024/month=02/day=01"):
        os.makedirs(f"{root}/days/{name}")
        with open(f"{root}/days/{name}/part-0.json", "w") as file:
            file.write('{"id": 1}')
    got = snapshot.trending_snapshot(spark, scratch, root)
    assert saved(got) == {(DAYS[0], 5)}
    read = lambda df: {f.split("/days/")[1].rsplit("/", 1)[0] for f in df.inputFiles()}
    assert read(got) <= {"year=2024/month=01/day=01", "year=2024/month=01/day=02"}
    later = dt.date(2024, 1, 3)
    assert saved(snapshot_io.read_days(spark, f"{root}/days")) == {(DAYS[0], 5), (later, 1), (dt.date(2023, 1, 1), 1), (dt.date(2024, 2, 1), 1)}
    assert read(snapshot_io.read_days(spark, f"{root}/days", later, later)) == {"year=2024/month=01/day=03"}
    assert snapshot_io.read_days(spark, f"{root}/none", DAYS[0], later).count() == 0


def test_snapshot_stream_takes_late_fetches_and_resumes(spark, scratch):
    write(spark, scratch, "genre_responses", [], NO_GENRES)
    folder = f"{scratch}/stream"
    write(spark, scratch, "feed_pages", [page(3, DAYS[0], [5], late=1), page(2, DAYS[1], [7])], PAGES)
    assert saved(streams.trending_stream(spark, scratch, folder)) == {(DAYS[0], 5), (DAYS[1], 7)}
    write(spark, scratch, "feed_pages", [page(1, DAYS[0], [6])], PAGES, "append")  # fetched earlier, landed later
    assert saved(streams.trending_stream(spark, scratch, folder)) == {(DAYS[0], 6), (DAYS[1], 7)}
    write(spark, scratch, "feed_pages", [page(4, DAYS[0], [], 500)], PAGES, "append")
    assert saved(streams.trending_stream(spark, scratch, folder)) == {(DAYS[0], 6), (DAYS[1], 7)}
    write(spark, scratch, "feed_pages", [page(9, DAYS[1], [], 500, late=-1)], PAGES, "append")
    assert saved(streams.trending_stream(spark, scratch, folder)) == {(DAYS[0], 6)}


def test_rating_stream_resumes(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    write(spark, scratch, "ratings", [(1, 1, 3.0, at), (1, 2, 9.0, at)], RATINGS)
    first = streams.ratings_stream_upsert(spark, scratch, f"{scratch}/out").collect()
    write(spark, scratch, "ratings", [(1, 1, 4.0, at + dt.timedelta(1)), (2, 1, None, at), (2, 2, 1.0, at)], RATINGS, "append")
    again = streams.ratings_stream_upsert(spark, scratch, f"{scratch}/out").collect()
    assert [(r.userId, r.movieId, r.rating) for r in first] == [(1, 1, 3.0)]
    assert sorted((r.userId, r.movieId, r.rating) for r in again) == [(1, 1, 4.0), (2, 2, 1.0)]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_pages_must_be_one_object_with_a_list(spark):
    good = page(1, DAYS[0], [5])[-1]
    bodies = {
        good: None, '{"results":"[1]"}': "no_results", good + " }x": "unparseable", good + good: "unparseable", f"{good},{good}": "unparseable",
        '{"results":{}}': "no_results", '{"results":[]}': "empty_results", "[]": "unparseable", "": "unparseable", good[:-9]: "unparseable",
    }
    rows = [page(i, DAYS[0], [], body=b or " ") for i, b in enumerate(bodies)]
    got = {r.fetch_id: r.reason for r in tr.page_quarantine(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: reason for i, reason in enumerate(bodies.values()) if reason}


def test_release_window_is_checked_while_scanning(spark, sf001):
    releases = spark.read.parquet(os.path.join(sf001, "releases.parquet"))
    plan = tr.release_window(releases, dt.date(2024, 6, 30))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(release_date,2014" in plan


def test_more_ratings_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ra, "EVENTS_PER_TASK", 10)
    events = spark.range(400).selectExpr("id % 40 userId", "id % 9 movieId", "3.0D rating", "timestamp_seconds(id) rated_at")
    current = ra.current_ratings(events)
    assert current.rdd.getNumPartitions() == 40
    assert current.count() == 360


def test_blocks_grow_with_the_ratings():
    assert co.als_blocks(1000, 8) == 10
    assert co.als_blocks(10**9, 4000) == 1000
    assert co.als_blocks(10**12, 4000) == 8000


def test_requests_are_served_from_one_saved_model(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    write(spark, scratch, "ratings", [(u, m, 1.0 + (u * m) % 5, at) for u in range(1, 9) for m in range(1, 13) if (u + m) % 3], RATINGS)
    write(spark, scratch, "movies", [(m, f"Movie {m}", "Drama|Comedy" if m % 2 else "Drama") for m in range(1, 12)], "movieId long, title string, genres string")
    log = [
        (1, "collaborative", 3, None, 4), (2, "collaborative", 3, None, 4), (3, "hybrid", 3, None, None), (4, "hybrid", 99, None, None),
        (5, "collaborative", 3, None, 0), (6, "similar", None, "Movie 1", 3), (7, "similar", None, "movie 1", 3), (8, "similar", None, None, None),
    ]
    write(spark, scratch, "rec_requests", [(i, at, *r) for i, *r in log], "request_id long, requested_at timestamp, kind string, user_id long, title string, top_n int")
    folder = f"{scratch}/served"
    got = recommender.answer_requests_als(spark, scratch, folder).collect()
    by = {i: [(r.rank, r.movieId, r.als_score) for r in sorted(got, key=lambda r: r.rank) if r.request_id == i] for i in range(1, 9)}
    assert by[1] == by[2] and len(by[1]) == 4 and len(by[6]) == 3
    assert by[4] == by[5] == by[7] == by[8] == []
    scores = {m: s for _, m, s in by[3]}
    assert all(scores.get(m, s) == s for _, m, s in by[1])
    write(spark, scratch, "ratings", [], RATINGS)  # nothing left to train on
    again = recommender.answer_requests_als(spark, scratch, folder)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    shared = recommender.als_recommend_all_users(spark, scratch, f"{folder}/factors").where("userId = 3 and rank <= 4")
    assert sorted((r.rank, r.movieId, r.als_score) for r in shared.collect()) == by[1]


def test_a_cluster_needs_a_shared_folder():
    def fake(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert session.checkpoint_root(fake("local[4]")).startswith("/tmp/")
    with pytest.raises(RuntimeError):
        session.checkpoint_root(fake("spark://host:7077"))
