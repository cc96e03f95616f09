"""Streaming jobs equal their batch counterparts, across batches and restarts."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq

from reelrank.operators import ratings as ra
from reelrank.streaming import folded_table, ratings_upsert, request_sessions
from tests.compare import spark_rows


def test_upsert_survives_restart(spark, sf001, scratch):
    # Split the ratings into several files so the stream sees several batches.
    table = pq.read_table(os.path.join(sf001, "ratings.parquet"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    step = table.num_rows // 4 + 1
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{n}.parquet"))
    files = sorted(os.listdir(source))
    held_back = os.path.join(scratch, "held")
    os.makedirs(held_back)
    os.rename(os.path.join(source, files[-1]), os.path.join(held_back, files[-1]))

    out, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")
    events = ratings_upsert.rating_events(spark, source, max_files_per_trigger=1)
    ratings_upsert.start_upsert(events, out, ckpt, fold_every=2).awaitTermination()
    os.rename(os.path.join(held_back, files[-1]), os.path.join(source, files[-1]))
    events = ratings_upsert.rating_events(spark, source, max_files_per_trigger=1)
    ratings_upsert.start_upsert(events, out, ckpt, fold_every=2).awaitTermination()

    got = ratings_upsert.read_current(spark, out)
    want = ra.current_ratings(spark.read.parquet(os.path.join(sf001, "ratings.parquet")))
    assert spark_rows(got)[1] == spark_rows(want.select(*got.columns))[1]
    assert len([f for f in os.listdir(os.path.join(out, "kind=change")) if f.startswith("slot=")]) >= 4
    bases = [f for slot in (0, 1) for f in os.listdir(os.path.join(out, f"kind=base/slot={slot}")) if f.startswith("batch=")]
    assert {"batch=1", "batch=3"} <= set(bases)


def test_a_long_stream_keeps_two_bases_and_loses_nothing(spark, scratch, monkeypatch):
    """Made-up ratings, one file and so one batch for each day; the fold interval changes on the way."""
    monkeypatch.setattr(folded_table, "CHANGE_SLOTS", 8)
    source, out, rows = f"{scratch}/source", f"{scratch}/current", []
    for run, fold_every in enumerate((3, 4, 2)):
        for day in range(7 * run, 7 * run + 7):
            new = [(u, day % 5, 1.0 + day % 4, dt.datetime(2024, 1, 1 + (day * 11) % 28)) for u in range(day % 3, 6)]
            rows += new
            spark.createDataFrame(new, ratings_upsert.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        events = ratings_upsert.rating_events(spark, source, max_files_per_trigger=1)
        ratings_upsert.start_upsert(events, out, f"{scratch}/checkpoint", fold_every=fold_every).awaitTermination()
        want = ra.current_ratings(spark.createDataFrame(rows, ratings_upsert.RATINGS_SCHEMA))
        got = ratings_upsert.read_current(spark, out)
        assert spark_rows(got)[1] == spark_rows(want.select(*got.columns))[1]
    stored = spark.read.parquet(out).select("kind", "batch").distinct().collect()
    assert sum(r.kind == "base" for r in stored) == 2 and sum(r.kind == "change" for r in stored) == 8


def test_sessions_whatever_the_order_and_the_batches(spark, scratch):
    """Made-up requests, shuffled over several files and two runs; gaps of exactly half an hour don't split."""
    draw, start = random.Random(2), dt.datetime(2024, 1, 1, 22)
    times = [(draw.choice([None, 1, 2, 3]), start + dt.timedelta(minutes=10 * draw.randrange(60), microseconds=draw.choice([0, 0, 1]))) for _ in range(160)]
    want = []
    for user in (1, 2, 3):
        for time in sorted(t for u, t in times if u == user):
            if want and want[-1][0] == user and time - want[-1][2] <= dt.timedelta(minutes=30):
                want[-1][2:] = [time, want[-1][3] + 1]
            else:
                want.append([user, time, time, 1])
    assert len(want) > 6
    rows = [(i, time, "similar", user, None, None) for i, (user, time) in enumerate(times)]
    for run in range(2):
        for part in range(3):
            some = spark.createDataFrame(rows[3 * run + part :: 6], request_sessions.REQUESTS_SCHEMA)
            some.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        log = request_sessions.request_stream(spark, f"{scratch}/log", max_files_per_trigger=1)
        request_sessions.start_sessions(log, f"{scratch}/sessions", f"{scratch}/checkpoint", fold_every=2).awaitTermination()
    got = request_sessions.read_sessions(spark, f"{scratch}/sessions").collect()
    assert sorted(map(list, got)) == want
