"""A table kept current by a stream's batches, without streaming state.

Each batch's rows are merged and written to a folder of their own, so that a
batch repeated after a restart replaces its rows. Reading the table merges the
rows of all batches; every few batches they are folded into one base, from
which reading then starts, so reads don't slow down with the number of batches.
That suits any merge which may be applied to parts first and to their results
again, in any order; no row comes too late.

Layout: ``kind=change/slot=S/batch=N`` and ``kind=base/slot=S/batch=N``, the
latter holding everything up to batch ``N``. There are two slots for bases and
``CHANGE_SLOTS`` for changes, written in turn, so that the table doesn't grow
with the number of batches: what a slot held before is part of a newer base.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank import session

#: Batches after which changes are folded into a base, and the batches whose changes are kept.
FOLD_EVERY, CHANGE_SLOTS = 16, 128


@dataclass(frozen=True)
class FoldedTable:
    """The table at ``path``, with the columns of ``schema``; ``merge`` turns rows of several batches into the table's."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def follow(self, rows: DataFrame, checkpoint: str, *, available_now: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
        """Start adding the rows of a stream, going on from ``checkpoint``.

        ``fold_every`` may differ from run to run, up to half of ``CHANGE_SLOTS``.
        """
        if not 0 < fold_every <= CHANGE_SLOTS // 2:
            raise ValueError(f"fold_every must lie between 1 and {CHANGE_SLOTS // 2}")

        def add(batch: DataFrame, batch_id: int) -> None:
            _write_slot(self.merge(batch), f"{self.path}/kind=change/slot={batch_id % CHANGE_SLOTS}", batch_id)
            if (batch_id + 1) % fold_every == 0:
                start, slot = self._newest_base(batch.sparkSession, before=batch_id)
                _write_slot(self._since(batch.sparkSession, start), f"{self.path}/kind=base/slot={1 - slot}", batch_id)

        writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after all batches so far."""
        return self._since(spark, self._newest_base(spark)[0])

    def _newest_base(self, spark: SparkSession, before: int | None = None) -> tuple[int, int]:
        """Last batch of the newest whole base, and its slot; with ``before``, of those that end before that batch.

        Without a base, the batch is -1.
        """
        found = [(-1, 1)]
        for slot in (0, 1):
            folder = f"{self.path}/kind=base/slot={slot}"
            if session.has_table(spark, folder):
                found += [(int(name.removeprefix("batch=")), slot) for name in session.listed(spark, folder) if name.startswith("batch=")]
        return max(base for base in found if before is None or base[0] < before)

    def _since(self, spark: SparkSession, start: int) -> DataFrame:
        """The base that ends with batch ``start`` and the changes after it, merged."""
        stored = spark.read.schema(f"{self.schema}, kind string, slot int, batch long").parquet(self.path)
        base = (F.col("kind") == "base") & (F.col("batch") == start)
        return self.merge(stored.where(base | (F.col("kind") == "change") & (F.col("batch") > start)).drop("kind", "slot", "batch"))


def _write_slot(rows: DataFrame, slot: str, batch_id: int) -> None:
    rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch").parquet(slot)
