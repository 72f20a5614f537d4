"""Sum, describe and reconcile tables of numeric vectors.

Vectors are exploded into (key, position) rows and partially aggregated before the shuffle, so
neither a hot key nor a wide vector concentrates work in one task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from corpus_stats.functions.moments import fail_on_overflow, wide
from corpus_stats.functions.vectors import (
    is_finite,
    vector_validation_error,
    vectors_equal,
)
from corpus_stats.operators.screening import ValidationResult
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable

# Doubles of at least this magnitude are scaled down by this exact power of two and summed
# separately, so that row order cannot cause an intermediate overflow when the total is finite.
_LARGE_DOUBLE_THRESHOLD = 2.0**512


def _overflow_safe_sum(element: Column, element_type: DataType) -> Column:
    """Sum without intermediate overflow, regardless of row order, provided the total fits."""
    if isinstance(element_type, IntegralType):
        return F.sum(wide(element)).try_cast("long")
    if isinstance(element_type, DecimalType):
        return F.sum(element)
    is_large = F.abs(element) >= _LARGE_DOUBLE_THRESHOLD
    scaled_sum = F.sum(when(is_large, element / _LARGE_DOUBLE_THRESHOLD).otherwise(0.0))
    return scaled_sum * _LARGE_DOUBLE_THRESHOLD + F.sum(
        when(is_large, 0.0).otherwise(element)
    )


def _sum_by_position(
    vectors: DataFrame, key_cols: Sequence[str], vector_col: str
) -> DataFrame:
    """Sum per key, vector width and position. The total is null on overflow and for empty vectors."""
    total = _overflow_safe_sum(
        col("element"), vectors.schema[vector_col].dataType.elementType
    )
    exploded_df = vectors.select(
        *key_cols,
        size(vector_col).alias("width"),
        posexplode_outer(vector_col).alias("pos", "element"),
    )
    by_position = exploded_df.groupBy(*key_cols, "width", "pos")
    return by_position.agg(total.alias("total"), count("*").alias("vector_count"))


def _checked_total() -> Column:
    return fail_on_overflow(col("total"), "a vector position").alias("total")


def sum_vectors(
    vectors: DataFrame,
    key_col: str = "vec_key",
    vector_col: str = "vec",
    strict: bool = False,
) -> ValidationResult:
    """Sum vectors element-wise by key, returning ``total`` and ``vector_count`` per key and ``pos``.

    Null keys, null vectors, vectors with a null element and all vectors of a key with mixed widths
    are rejected, or raise an error if ``strict``. Integer sums are exact; a final sum that overflows
    64 bits fails the job. The input is scanned once for the sums and once for the rejected rows.
    """
    validation_error = vector_validation_error(vector_col).when(
        col(key_col).isNull(), "null_key"
    )
    sums = materialize(
        _sum_by_position(
            vectors.filter(validation_error.isNull()), [key_col], vector_col
        )
    )
    width_counts = (
        sums.filter("pos IS NULL OR pos = 0")
        .groupBy(key_col)
        .agg(count("*").alias("_widths"))
    )
    mixed_width_keys = LookupTable(width_counts.filter("_widths > 1"), key_col)
    reason = validation_error.when(col("_widths") > 1, "mixed_lengths")
    valid_sums = mixed_width_keys.join(sums.filter("pos IS NOT NULL"), "anti")
    result = ValidationResult(
        valid_sums.select(key_col, "pos", _checked_total(), "vector_count"),
        ValidationResult.by_reason(
            mixed_width_keys.join(vectors, "left"), reason
        ).refused.drop("_widths"),
    )
    if strict:
        result.require_clean()
    return result


def sum_all_vectors(
    vectors: DataFrame, vector_col: str = "vec", strict: bool = False
) -> ValidationResult:
    """Sum all vectors element-wise into a single row. An empty input yields an empty vector.

    Null vectors and vectors with a null element are rejected, or raise an error if ``strict``.
    Mixed widths always fail the job, since rejecting them would leave nothing to sum.
    """
    validated = ValidationResult.by_reason(vectors, vector_validation_error(vector_col))
    if strict:
        validated.require_clean()
    position_total = when(col("pos").isNotNull(), struct("pos", _checked_total()))
    total = when(
        F.min("width") != F.max("width"),
        raise_error("cannot sum vectors of mixed_lengths"),
    ).otherwise(sort_array(collect_list(position_total))["total"])
    sums = _sum_by_position(validated.accepted, [], vector_col)
    return ValidationResult(sums.agg(total.alias(vector_col)), validated.refused)


def position_stats(vectors: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Compute the count, mean and population variance of finite elements per key and position."""
    element = col("element").cast("double")
    return (
        vectors.select(key_col, posexplode(vector_col).alias("pos", "element"))
        .filter(is_finite(element))
        .groupBy(key_col, "pos")
        .agg(
            count("*").alias("value_count"),
            avg(element).alias("mean"),
            var_pop(element).alias("variance"),
        )
    )


def compare_vector_tables(
    before: DataFrame,
    after: DataFrame,
    key_col: str = "vec_key",
    columns: Sequence[str] = ("vec",),
) -> DataFrame:
    """Reconcile two vector tables, returning ``before_rows``, ``after_rows`` and ``is_equal`` per key.

    A row must store its vector in exactly one of ``columns``. A key is equal if each side has a
    single such row and both hold equal vectors of the same type in the same column.
    """

    def aggregate_by_key(df: DataFrame, side: str) -> DataFrame:
        # An arbitrary row is enough, because a key with duplicate rows is unequal anyway.
        row = any_value(struct(*columns)).alias(side)
        return df.groupBy(key_col).agg(count("*").alias(f"{side}_rows"), row)

    def has_single_vector(side: str) -> Column:
        non_null_count = sum(
            col(side)[name].isNotNull().cast("int") for name in columns
        )
        return (col(f"{side}_rows") == 1) & (non_null_count == 1)

    before_types = dict(before.dtypes)
    after_types = dict(after.dtypes)
    matches = [
        vectors_equal(col("before")[name], col("after")[name])
        for name in columns
        if before_types[name] == after_types[name]
    ]
    any_match = reduce(lambda a, b: a | b, matches, lit(False))
    return (
        aggregate_by_key(before, "before")
        .join(aggregate_by_key(after, "after"), key_col, "full")
        .fillna(0, ["before_rows", "after_rows"])
        .withColumn(
            "is_equal",
            has_single_vector("before") & has_single_vector("after") & any_match,
        )
        .drop("before", "after")
    )
