"""Continuous current-rating table from a stream of rating events.

The table keeps the latest valid event of every pair, however late it comes
(see ``folded_table`` for how it is stored). Invalid events go to a quarantine
file sink. Progress lives in checkpoint folders, so a stopped job resumes
where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.ratings import is_valid_rating
from reelrank.streaming.folded_table import FOLD_EVERY, FoldedTable

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, rated_at timestamp"


def rating_events(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rating events from Parquet files under ``source``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _current(table: str) -> FoldedTable:
    return FoldedTable(table, RATINGS_SCHEMA, _latest)


def start_upsert(
    events: DataFrame, table: str, checkpoint: str, *, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Start the upsert of valid events into the current-rating table at ``table``."""
    valid = events.where(is_valid_rating(F.col("rating")))
    return _current(table).follow(valid, f"{checkpoint}/upsert", available_now=available_now, fold_every=fold_every)


def _latest(events: DataFrame) -> DataFrame:
    latest = events.groupBy("userId", "movieId").agg(F.max(F.struct("rated_at", "rating")).alias("_l"))
    return latest.select("userId", "movieId", F.col("_l.rating").alias("rating"), F.col("_l.rated_at").alias("rated_at"))


def start_quarantine(events: DataFrame, folder: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Append every invalid event, with its reason, to a Parquet file sink."""
    reason = F.when(F.col("rating").isNull(), F.lit("null_rating")).otherwise(F.lit("out_of_range"))
    bad = events.where(~is_valid_rating(F.col("rating"))).withColumn("reason", reason)
    writer = bad.writeStream.format("parquet").option("path", folder).option(
        "checkpointLocation", f"{checkpoint}/quarantine"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-rating table: the latest valid rating of every pair."""
    return _current(table).read(spark)
