"""Additive per-word moments (count, sum, sum of squares) and the derived mean and variance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, raise_error, try_divide, try_sum

from corpus_stats.functions.columns import ColumnOrName, as_column

MOMENT_COLUMNS = ("doc_count", "total_count", "sum_squares")
DERIVED_COLUMNS = ("mean", "variance")
STATISTIC_COLUMNS = (*MOMENT_COLUMNS, *DERIVED_COLUMNS)


def moment_aggregates(tf: ColumnOrName = "tf") -> list[Column]:
    """Return aggregates that compute the three moments from per-paragraph term frequencies."""
    tf = as_column(tf).cast("long")
    return [
        F.count(tf).alias("doc_count"),
        F.sum(tf).alias("total_count"),
        F.sum(tf * tf).alias("sum_squares"),
    ]


def fail_on_overflow(total: Column, name: str) -> Column:
    """Return ``total``, raising an error if it overflowed to null, regardless of ANSI mode."""
    return coalesce(total, raise_error(f"the sum of {name} does not fit in 64 bits"))


def sum_moments() -> list[Column]:
    """Return aggregates that sum each moment column exactly, failing on overflow."""
    return [
        fail_on_overflow(try_sum(name), name).alias(name) for name in MOMENT_COLUMNS
    ]


def mean(
    total_count: ColumnOrName = "total_count", paragraphs: ColumnOrName = "doc_count"
) -> Column:
    """Mean count per paragraph; null over no paragraphs."""
    return try_divide(total_count, paragraphs)


def variance(
    sum_squares: ColumnOrName = "sum_squares",
    total_count: ColumnOrName = "total_count",
    paragraphs: ColumnOrName = "doc_count",
) -> Column:
    """Population variance of the count per paragraph; null over no paragraphs.

    It is computed from exact integers, so unlike ``var_pop`` it has the same bits however the
    text was partitioned or in what order summaries were merged.
    """
    mean_count = mean(total_count, paragraphs)
    return try_divide(sum_squares, paragraphs) - mean_count * mean_count


def wide(count: ColumnOrName) -> Column:
    """Widen a 64-bit count to a decimal so that the product of two counts stays exact."""
    return as_column(count).cast("decimal(19,0)")
