"""Scores translated into the ratings that users give at them."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import session


def calibrate(scored: DataFrame) -> DataFrame:
    """``als_score, ratings, calibrated`` for every different score in ``scored`` (``als_score, rating``).

    ``calibrated`` never falls as the score rises, and has the smallest squared
    error to the ratings among all such translations.
    """
    groups = scored.groupBy("als_score").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean"))
    groups = session.scratch_table(groups, "calibration")  # read several times
    if groups.isEmpty():
        return groups.withColumnRenamed("mean", "calibrated")
    inputs = groups.select("*", array_to_vector(F.array(F.col("als_score").cast("double"))).alias("score"), F.col("ratings").cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="score", labelCol="mean", weightCol="weight", predictionCol="calibrated").fit(inputs)
    return model.transform(inputs).select("als_score", "ratings", "calibrated")
