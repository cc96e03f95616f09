"""Headed CSV files for the catalogue and ratings, with declared schemas.

Fields holding quotes are written and read with doubled quotes inside
quotes (``escape='"'``); Spark's default backslash escape would split a
title such as ``Gamma "G", The``. Schemas are declared, never inferred,
so reading costs no extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIES_SCHEMA = "movieId bigint, title string, genres string"
RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, rated_at timestamp"

# The writer trims fields by default; leading and trailing spaces are data.
_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Microsecond timestamps; the default layout keeps milliseconds only.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed UTF-8 CSV, replacing ``path``."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read headed CSV with a declared schema; ``options`` override defaults."""
    return spark.read.options(**{**_OPTIONS, **options}).schema(schema).csv(path)


def read_movies_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The catalogue; titles may hold line breaks, so each file is read by one task."""
    return read_csv(spark, path, MOVIES_SCHEMA, **{"multiLine": "true", **options})


def read_ratings_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Ratings; they hold no text, so large files are split among tasks."""
    return read_csv(spark, path, RATINGS_SCHEMA, **options)


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose count differs between ``left`` and ``right`` (same columns).

    One aggregation over the union, instead of two ``exceptAll`` passes;
    nulls compare equal, as in grouping.
    """
    cols = left.columns
    tagged = left.withColumn("_side", F.lit(1)).unionByName(right.select(*cols).withColumn("_side", F.lit(-1)))
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("surplus")).where(F.col("surplus") != 0)
