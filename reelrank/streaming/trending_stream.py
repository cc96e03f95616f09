"""Daily snapshots kept current while landed feed pages arrive as a stream.

Each micro-batch is first landed (``landed/run_date=D/batch=N``, replaced
as a whole if the batch is replayed after a restart). Then every run date
the batch touched is rebuilt from all pages landed for that date, so a late
or retried fetch that changes which page or record wins updates its day,
and each rebuilt day replaces its published folder. There is no watermark:
a day can be revised at any time. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import trending as tr
from reelrank.sources import snapshot_io

FEED_PAGES_SCHEMA = (
    "fetch_id bigint, run_date date, feed int, page int, status int, fetched_at timestamp, body string"
)


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed feed-page fetches from Parquet files under ``source``."""
    reader = spark.readStream.schema(FEED_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_snapshots(
    pages: DataFrame,
    genre_dim: DataFrame,
    work: str,
    published: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start republishing every day the incoming pages touch.

    ``genre_dim`` is the static ``run_date, id, name`` genre dimension.
    """
    landed_root = f"{work}/landed"

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "batch").parquet(landed_root)
        )
        days = [r["run_date"] for r in batch.select("run_date").distinct().collect()]
        if not days:
            return
        folders = [f"{landed_root}/run_date={day}" for day in days]
        landed = spark.read.schema(f"{FEED_PAGES_SCHEMA}, batch long").option("basePath", landed_root)
        touched = landed.parquet(*folders).drop("batch")
        dim = genre_dim.where(F.col("run_date").isin(days))
        snap = tr.snapshot(tr.feed_records(tr.usable_pages(touched)), dim)
        staged = f"{work}/staged"  # replaced by every batch
        snap.write.mode("overwrite").parquet(staged)
        rebuilt = spark.read.parquet(staged)
        snapshot_io.publish_days(rebuilt, published)
        kept_days = {r["run_date"] for r in rebuilt.select("run_date").distinct().collect()}
        for day in days:
            if day not in kept_days:
                snapshot_io.publish_day(rebuilt, published, day)

    writer = pages.writeStream.foreachBatch(rebuild).option("checkpointLocation", f"{checkpoint}/snapshots")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
