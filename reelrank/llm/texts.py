"""Helpers shared by operators that read whole texts in Python tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import session


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Just the id and the text, as ``doc_id`` and ``text``, and the columns ``more``, whatever else ``docs`` holds.

    Operators read their texts through this, so it also sees to it that workers have the operators' code.
    """
    session.share_code(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *more)


def utf8(column: pa.Array) -> list[bytes]:
    """Every text of an Arrow column as UTF-8 bytes, a missing one as empty.

    ``bytes.lower`` and ``bytes.split`` touch only ASCII letters and ASCII
    white space, which is how the operators define letter case and words.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def chunks(texts: Iterable[bytes], size: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts in order, in lists of ``size`` bytes or one longer text, so that their words fit in memory."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[tuple] | pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch; it returns result rows as tuples or a ready batch."""
    session.share_code(df.sparkSession)
    out = to_arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch(rows(batch), out)

    return df.mapInArrow(run, schema)


def to_arrow(schema: str) -> pa.Schema:
    """The Arrow form of a schema written as for Spark; only primitive types and arrays of them or of structs."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def as_batch(rows: Iterable[tuple] | pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(rows, pa.RecordBatch):
        return rows
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def bucket(key: Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``; null for a missing key."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def id_bounds(docs: DataFrame, column: str, rows: int, most: int = 1 << 14) -> np.ndarray:
    """The highest id of each range but the last, if ids are cut into ranges of about ``rows`` rows, ``most`` at most."""
    ranges = min(most, -(-docs.count() // rows))
    if ranges < 2:
        return np.zeros(0, np.int64)
    shares = F.lit([i / ranges for i in range(1, ranges)])
    found = docs.agg(F.percentile_approx(column, shares, 10 * ranges).alias("bounds")).first().bounds
    return np.unique(np.array(found or [], np.int64))
