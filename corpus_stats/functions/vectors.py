"""Validation, comparison and text serialization of numeric vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    exists,
    forall,
    isnan,
    isnull,
    lit,
    split,
    when,
    zip_with,
)

from corpus_stats.functions.columns import ColumnOrName, as_column

ELEMENT_SEPARATOR = ","


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def vector_validation_error(vector: ColumnOrName) -> Column:
    """Return the reason a vector cannot be summed or exported, or null if it is valid."""
    vector = as_column(vector)
    return when(vector.isNull(), "null_vector").when(
        exists(vector, isnull), "null_element"
    )


def vectors_equal(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check two vectors of the same type for element-wise equality. Never returns null.

    Unlike Spark's ``=``, null and NaN elements never compare equal. 0.0 equals -0.0.
    """
    # zip_with pads the shorter vector with nulls, so vectors of different lengths are unequal too.
    matches = zip_with(left, right, lambda a, b: (a == b) & ~isnan(a))
    return coalesce(forall(matches, lambda match: match), lit(False))


def format_vector(vector: ColumnOrName) -> Column:
    """Format a vector as a comma-separated string. Doubles round-trip without loss."""
    return array_join(as_column(vector).cast("array<string>"), ELEMENT_SEPARATOR)


def parse_vector(text: ColumnOrName, element_type: str) -> Column:
    """Parse a string produced by ``format_vector`` into an array of ``element_type``."""
    text = as_column(text)
    elements = when(text == "", array()).otherwise(split(text, ELEMENT_SEPARATOR))
    return elements.cast(f"array<{element_type}>")
