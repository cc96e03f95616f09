"""Scalar scoring expressions shared by the recommenders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so engines that
# sum in a different order still agree on ties; the movie id breaks them.
RANK_DECIMALS = 6


def rank_key(score: Column) -> Column:
    """The value scores are ranked by: rounded to ``RANK_DECIMALS``."""
    return F.round(score, RANK_DECIMALS)


def safe_cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """``dot / (|a| |b|)``, or 0.0 when either vector is zero or missing."""
    return F.coalesce(F.try_divide(dot, norm_a * norm_b), F.lit(0.0))


def blend(als_score: Column, content_score: Column, als_weight: float = 0.5) -> Column:
    """Weighted mean of a collaborative and a content score, unscaled.

    With the default weight this is the plain mean of the two scores.
    """
    return F.lit(als_weight) * als_score.cast("double") + F.lit(1.0 - als_weight) * content_score
