"""Readers for the recommender's and the snapshot's input tables.

Every table is Parquet under one folder; readers only name columns, so
Catalyst prunes the scan to what each job uses and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "movies", "releases", "feed_pages", "genre_responses", "rec_requests", "movies_before", "release_changes")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path to give a file stream source for one table.

    A table stored as a folder of files is streamed from the folder. A
    table stored as a single local file is named by a glob that matches
    just that file, since a stream source needs a folder or a pattern.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating events: ``userId, movieId, rating, rated_at``."""
    return read_table(spark, data_dir, "ratings").select("userId", "movieId", "rating", "rated_at")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: ``movieId, title, genres`` (raw genre string)."""
    return read_table(spark, data_dir, "movies").select("movieId", "title", "genres")


def movies_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as it was when the stored neighbour table was built."""
    return read_table(spark, data_dir, "movies_before").select("movieId", "title", "genres")


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of ``releases``: each row is the record from ``changed_on`` on."""
    return read_table(spark, data_dir, "release_changes").select(
        "change_id", "changed_on", "id", "title", "original_language", "vote_average", "release_date", "popularity", "genre_ids"
    )


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "releases").select(
        "id", "title", "original_language", "vote_average", "release_date", "popularity", "genre_ids"
    )


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages").select(
        "fetch_id", "run_date", "feed", "page", "status", "fetched_at", "body"
    )


def genre_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_responses").select("run_date", "fetched_at", "status", "body")


def rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests").select(
        "request_id", "requested_at", "kind", "user_id", "title", "top_n"
    )
