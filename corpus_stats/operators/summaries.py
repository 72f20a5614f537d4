"""Validate, reshape and merge stored summaries without reading the source text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    every,
    get,
    greatest,
    lit,
    size,
    some,
    split,
    struct,
    transform,
    when,
)

from corpus_stats.functions.counts import (
    POSITIVE_INT_PATTERN,
    count_or_fault,
    error_code_name,
)
from corpus_stats.functions.moments import (
    DERIVED_COLUMNS,
    MOMENT_COLUMNS,
    STATISTIC_COLUMNS,
    mean,
    sum_moments,
    variance,
    wide,
)
from corpus_stats.functions.text import split_key_value
from corpus_stats.functions.vectors import ELEMENT_SEPARATOR, is_finite
from corpus_stats.operators.counting import with_mean_and_variance
from corpus_stats.operators.screening import ValidationResult

# Maximum error of a stored mean or variance against its recomputed value, relative to the mean square.
STALE_TOLERANCE = 1e-9

# The canonical line format written by this library. Every matching line is valid.
_PLAIN_LINE_PATTERN = rf"\A[^\t]++\t{POSITIVE_INT_PATTERN},{POSITIVE_INT_PATTERN},{POSITIVE_INT_PATTERN}(,[^,]*+,[^,]*+)?\z"


def add_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the moments per group and word. A sum that overflows 64 bits fails the job."""
    return moments.groupBy(*by, "word").agg(*sum_moments())


def negate_moments(moments: DataFrame) -> DataFrame:
    """Negate the moments, producing retraction rows that subtract this summary from another."""
    return moments.withColumns({name: -col(name) for name in MOMENT_COLUMNS})


def net_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum moments that may include retractions, dropping words whose moments all net to zero."""
    return add_moments(moments, by).filter(greatest(*map(F.abs, MOMENT_COLUMNS)) > 0)


def merge_summaries(
    first: DataFrame, *others: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge several summaries into the statistics of their combined source text.

    Any mean and variance in the inputs is ignored and recomputed from the summed counts.
    """
    moments = [
        summary.select(*by, "word", *MOMENT_COLUMNS) for summary in (first, *others)
    ]
    return with_mean_and_variance(
        add_moments(reduce(DataFrame.unionByName, moments), by)
    )


def extend_summary(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two summaries and tag each word's ``origin`` as ``stored``, ``new`` or ``both``."""
    tagged_dfs = [
        summary.select("word", *MOMENT_COLUMNS, lit(is_new).alias("is_new"))
        for summary, is_new in ((stored, False), (new, True))
    ]
    origin = (
        when(every("is_new"), "new").when(some("is_new"), "both").otherwise("stored")
    )
    by_word = DataFrame.unionByName(*tagged_dfs).groupBy("word")
    return with_mean_and_variance(by_word.agg(origin.alias("origin"), *sum_moments()))


def _vector_to_columns(vector: Column, names: Sequence[str]) -> dict[str, Column]:
    return {name: get(vector, index) for index, name in enumerate(names)}


def parse_stats_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line into ``word``, the moments and a ``reason`` that is null only for valid lines.

    A valid line is ``word<TAB>doc_count,total_count,sum_squares`` with positive 64-bit integer
    counts. An optional trailing mean and variance are ignored.
    """
    key_value = col("_halves")
    fields = col("_fields")
    counts = col("_counts")
    reason = (
        when(fields.isNull(), "no_tab")
        .when(key_value[0] == "", "empty_word")
        .when(
            ~size(fields).isin(len(MOMENT_COLUMNS), len(STATISTIC_COLUMNS)),
            "field_count",
        )
        .otherwise(error_code_name(array_min(counts)))
    )
    return (
        lines.withColumn("_halves", split_key_value(line_col))
        .withColumn("_fields", split(get(key_value, 1), ELEMENT_SEPARATOR))
        .withColumn(
            "_counts",
            transform(F.slice(fields, 1, len(MOMENT_COLUMNS)), count_or_fault),
        )
        .withColumns(
            {
                "word": key_value[0],
                **_vector_to_columns(counts, MOMENT_COLUMNS),
                "reason": reason,
            }
        )
        .drop("_halves", "_fields", "_counts")
    )


def split_valid_stats_lines(
    lines: DataFrame, line_col: str = "line"
) -> ValidationResult:
    """Split statistics lines into parsed valid rows and unmodified invalid rows.

    Both outputs scan the input, but the invalid output parses only non-canonical lines.
    """
    noncanonical_df = lines.filter(
        ~col(line_col).rlike(_PLAIN_LINE_PATTERN).eqNullSafe(True)
    )
    valid_df = ValidationResult.by_reason(
        parse_stats_lines(lines, line_col), col("reason")
    ).accepted
    invalid_df = ValidationResult.by_reason(
        parse_stats_lines(noncanonical_df, line_col), col("reason")
    ).refused
    return ValidationResult(valid_df, invalid_df.select(*lines.columns, "reason"))


def _rejection_reason(counts: Column) -> Column:
    is_valid = size(counts) == len(MOMENT_COLUMNS)
    for count in _vector_to_columns(counts, MOMENT_COLUMNS).values():
        is_valid &= count > 0
    return when(col("word").isNull(), "no_word").when(
        ~is_valid.eqNullSafe(True), "bad_counts"
    )


def screen_summary(summary: DataFrame) -> ValidationResult:
    """Split a flat or nested summary into valid rows, with moments as columns, and rejected rows.

    A row is valid if it has a word and three positive counts, as columns or in ``rec.counts``.
    """
    counts = col("rec.counts") if "rec" in summary.columns else array(*MOMENT_COLUMNS)
    valid_df, rejected_df = ValidationResult.by_reason(
        summary, _rejection_reason(counts)
    )
    return ValidationResult(
        valid_df.withColumns(_vector_to_columns(counts, MOMENT_COLUMNS)).drop("rec"),
        rejected_df,
    )


def audit_records(records: DataFrame) -> DataFrame:
    """Return malformed, inconsistent or stale records, with the first failed check in ``problem``."""
    counts = col("rec.counts")
    doc_count, total, sum_squares = _vector_to_columns(counts, MOMENT_COLUMNS).values()
    # The first three bounds hold because each count is at least 1; the last is Cauchy-Schwarz.
    is_consistent = (
        (doc_count <= total)
        & (total <= sum_squares)
        & (wide(total) * wide(total)).between(
            wide(sum_squares), wide(doc_count) * wide(sum_squares)
        )
    )

    stats = col("rec.stats")
    stored_mean, stored_variance = _vector_to_columns(stats, DERIVED_COLUMNS).values()
    has_valid_stats = (
        (size(stats) == len(DERIVED_COLUMNS))
        & is_finite(stored_mean)
        & is_finite(stored_variance)
    )
    drift = greatest(
        F.abs(stored_mean - mean(total, doc_count)),
        F.abs(stored_variance - variance(sum_squares, total, doc_count)),
    )

    problem = (
        _rejection_reason(counts)
        .when(~is_consistent, "impossible")
        .when(stats.isNull() | (size(stats) == 0), None)
        .when(~has_valid_stats, "bad_stats")
        .when(drift > STALE_TOLERANCE * (sum_squares / doc_count), "stale")
    )
    return ValidationResult.by_reason(records, problem).refused.withColumnRenamed(
        "reason", "problem"
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten ``rec`` into five columns and a ``complete`` flag. Values are not validated.

    An array of the wrong length yields nulls for all of its columns.
    """
    flat_columns = {}
    for array_col, names in (
        ("rec.counts", MOMENT_COLUMNS),
        ("rec.stats", DERIVED_COLUMNS),
    ):
        flat_columns |= _vector_to_columns(
            when(size(array_col) == len(names), col(array_col)), names
        )
    is_complete = reduce(
        lambda a, b: a & b, (value.isNotNull() for value in flat_columns.values())
    )
    return records.withColumns({**flat_columns, "complete": is_complete}).drop("rec")


def nest_records(stats: DataFrame) -> DataFrame:
    """Nest the five flat columns into ``rec``, a struct of ``counts`` and ``stats`` vectors."""
    record = struct(
        array(*MOMENT_COLUMNS).alias("counts"), array(*DERIVED_COLUMNS).alias("stats")
    )
    return stats.withColumn("rec", record).drop(*STATISTIC_COLUMNS, "complete")
