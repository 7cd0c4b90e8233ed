"""Similarity thresholds as exact fractions, so boundary cases compare consistently everywhere."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction, exact to six decimal places."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap, ``ceil(size * threshold)``, using integer arithmetic."""
    dividend = size.cast("long") * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", dividend, lit(threshold.denominator))
