"""Similarity metrics and score rounding for deterministic rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

# Relative tolerance below which a difference is treated as floating-point error from fractional ratings.
_CANCELLATION_TOLERANCE = 1e-13


def nanos(score: Column | str) -> Column:
    """Round a score to integer units of 1e-9 so rankings do not depend on floating-point summation order."""
    score = col(score) if isinstance(score, str) else score
    return floor(score * 1e9 + 0.5)


def set_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two arrays of distinct values; null if either is null or empty."""
    size_product = array_size(left).cast("double") * array_size(right)
    return try_divide(array_size(array_intersect(left, right)), sqrt(size_product))


def pearson(
    n: Column,
    sum_x: Column,
    sum_y: Column,
    sum_xx: Column,
    sum_yy: Column,
    sum_xy: Column,
) -> Column:
    """Compute Pearson correlation from sums over ``n`` pairs: null if either variable is constant, 0 if uncorrelated.

    Values are not mean-centred, so the sign of the covariance is exact for integer ratings.
    """

    def scaled_cov(sum_ab: Column, sum_a: Column, sum_b: Column) -> Column:
        scaled = n * sum_ab
        difference = scaled - sum_a * sum_b
        return when(
            F.abs(difference) > F.abs(scaled) * _CANCELLATION_TOLERANCE, difference
        ).otherwise(0.0)

    correlation = try_divide(
        scaled_cov(sum_xy, sum_x, sum_y),
        sqrt(scaled_cov(sum_xx, sum_x, sum_x) * scaled_cov(sum_yy, sum_y, sum_y)),
    )
    return clamp(correlation, -1.0, 1.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def clamp_stars(stars: Column) -> Column:
    """Clamp a predicted rating to the 1-5 star scale."""
    return clamp(stars, 1.0, 5.0)
