"""Streaming jobs over a data folder: each consumes its table as a stream.

The table's files are the stream source; every run drains what is available
(``availableNow``) and stops. Run again on the same ``folder``, a job goes on
from its checkpoint with the files that are new; without a folder it starts
afresh in one of its own. The returned DataFrame is the maintained output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import session
from reelrank.plans.snapshot import genre_dim_daily
from reelrank.sources import snapshot_io, tables
from reelrank.streaming import ratings_upsert
from reelrank.streaming import request_sessions as sessions_stream
from reelrank.streaming import trending_stream as snapshot_stream


def ratings_stream_upsert(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Current-rating table maintained from the rating event stream."""
    folder = folder or session.run_folder(spark, "ratings_stream_upsert")
    events = ratings_upsert.rating_events(spark, tables.stream_path(data_dir, "ratings"))
    queries = [
        ratings_upsert.start_upsert(events, f"{folder}/current", f"{folder}/checkpoint"),
        ratings_upsert.start_quarantine(events, f"{folder}/quarantine", f"{folder}/checkpoint"),
    ]
    for q in queries:
        q.awaitTermination()
    return ratings_upsert.read_current(spark, f"{folder}/current")


def trending_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily snapshots maintained while landed pages stream in."""
    folder = folder or session.run_folder(spark, "trending_stream")
    pages = snapshot_stream.page_stream(spark, tables.stream_path(data_dir, "feed_pages"))
    dim = genre_dim_daily(spark, data_dir)
    query = snapshot_stream.start_snapshots(
        pages, dim, f"{folder}/work", f"{folder}/days", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return snapshot_io.read_days(spark, f"{folder}/days")


def request_sessions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each user's sessions, maintained while the request log streams in."""
    folder = folder or session.run_folder(spark, "request_sessions")
    log = sessions_stream.request_stream(spark, tables.stream_path(data_dir, "rec_requests"))
    sessions_stream.start_sessions(log, f"{folder}/sessions", f"{folder}/checkpoint").awaitTermination()
    return sessions_stream.read_sessions(spark, f"{folder}/sessions")
