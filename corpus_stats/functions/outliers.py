"""Outlier detection for word counts, using exact integer arithmetic on the moment columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, sqrt, try_divide, when

from corpus_stats.functions.columns import ColumnOrName
from corpus_stats.functions.moments import mean, wide


def _scaled_variance() -> Column:
    """Return ``doc_count^2 * variance`` as an exact integer."""
    return wide("doc_count") * wide("sum_squares") - wide("total_count") * wide(
        "total_count"
    )


def _scaled_deviation(tf: ColumnOrName) -> Column:
    """Return ``doc_count * (tf - mean)`` as an exact integer."""
    return wide("doc_count") * wide(tf) - wide("total_count")


def has_positive_variance() -> Column:
    """Check whether the row's variance is positive, using exact arithmetic."""
    return _scaled_variance() > 0


def z_score(tf: ColumnOrName) -> Column:
    """Return the number of standard deviations by which ``tf`` exceeds the row's mean."""
    return try_divide(
        _scaled_deviation(tf).cast("double"), sqrt(_scaled_variance().cast("double"))
    )


def exceeds_three_sigma(tf: ColumnOrName) -> Column:
    """Check whether ``z_score(tf) > 3``. The result is exact for any 64-bit moments."""
    # Floating-point error only matters near 3. The exact test, deviation^2 > 9 * scaled variance,
    # could exceed 38 digits, so it is rearranged using deviation = 3 * quotient + remainder.
    deviation = _scaled_deviation(tf)
    score = z_score(tf)
    remainder = deviation % 3
    quotient = ((deviation - remainder) / 3).cast("decimal(19,0)")
    exact_check = 9 * (_scaled_variance() - quotient * quotient) < remainder * (
        6 * quotient + remainder
    )
    return has_positive_variance() & when(F.abs(score - 3) > 1e-9, score > 3).otherwise(
        exact_check
    )


def min_outlier_count() -> Column:
    """Return the smallest count that ``exceeds_three_sigma``; null if too large for a paragraph."""
    stddev = sqrt(_scaled_variance().cast("double")) / col("doc_count")
    threshold = rint(mean() + 3 * stddev).try_cast("int").cast("long")
    return when(exceeds_three_sigma(threshold), threshold).otherwise(threshold + 1)
