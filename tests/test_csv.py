"""Headed CSV round trip with declared schemas."""

import datetime as dt

from reelrank.sources import csv_io


def test_tricky_rows_survive(spark, scratch):
    # Made-up rows: doubled quotes with commas, a newline, leading and
    # trailing spaces, non-Latin text, nulls and microsecond timestamps.
    movies = spark.createDataFrame(
        [(1, 'Gamma "G", The (1999)', "Comedy|Drama"), (2, "Åsgård, Harbor\nPart 2", " Thriller"),
         (3, "東京 (2001)", None), (4, "  padded  ", "Drama ")],
        csv_io.MOVIES_SCHEMA,
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.5, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)), (2, 1, None, dt.datetime(2021, 1, 1))],
        csv_io.RATINGS_SCHEMA,
    )
    csv_io.write_csv(movies, f"{scratch}/m")
    csv_io.write_csv(ratings, f"{scratch}/r")
    back_m = csv_io.read_movies_csv(spark, f"{scratch}/m")
    back_r = csv_io.read_ratings_csv(spark, f"{scratch}/r")
    assert csv_io.multiset_difference(movies, back_m).isEmpty()
    assert csv_io.multiset_difference(ratings, back_r).isEmpty()


def test_difference_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "x long")
    b = spark.createDataFrame([(1,), (None,)], "x long")
    assert [tuple(r) for r in csv_io.multiset_difference(a, b).collect()] == [(1, 1)]
