"""Sessions of the users in a request log that arrives as a stream.

A user's requests belong to one session as long as each is made within a
certain time after the one before. Sessions are merged like the requests they
are made of, so a late request lengthens a session or joins two, whenever it
comes (see ``folded_table`` for how the sessions are stored).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.streaming.folded_table import FOLD_EVERY, FoldedTable

GAP_MINUTES = 30
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, kind string, user_id bigint, title string, top_n int"
SESSIONS_SCHEMA = "user_id bigint, started_at timestamp, ended_at timestamp, requests bigint"


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of requests from Parquet files under ``source``."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def merged_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of the same user joined where no more than ``gap_minutes`` lie between them.

    First within each day, so that no task gets all requests of a very busy user.
    """
    day = F.to_date("started_at")
    return _merged(_merged(sessions.withColumn("day", day), ["user_id", "day"], gap_minutes), ["user_id"], gap_minutes)


def _merged(sessions: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started_at")
    last = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros("last") > gap_minutes * 60_000_000
    numbered = sessions.withColumn("last", last).withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests")
    ).select("user_id", "started_at", "ended_at", "requests")


def _sessions(table: str, gap_minutes: int) -> FoldedTable:
    return FoldedTable(table, SESSIONS_SCHEMA, functools.partial(merged_sessions, gap_minutes=gap_minutes))


def start_sessions(
    requests: DataFrame, table: str, checkpoint: str, *, gap_minutes: int = GAP_MINUTES, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Start keeping the sessions at ``table``; requests without a user are left out."""
    single = requests.where("user_id is not null").select(
        "user_id", F.col("requested_at").alias("started_at"), F.col("requested_at").alias("ended_at"), F.lit(1).cast("long").alias("requests")
    )
    return _sessions(table, gap_minutes).follow(single, checkpoint, available_now=available_now, fold_every=fold_every)


def read_sessions(spark: SparkSession, table: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``user_id, started_at, ended_at, requests``: all sessions so far."""
    return _sessions(table, gap_minutes).read(spark)
