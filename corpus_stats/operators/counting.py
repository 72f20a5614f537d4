"""Aggregate paragraphs into per-word statistics.

Words are counted within each paragraph's row. Neither the text nor its (paragraph, word) pairs are
shuffled: the only exchange carries one partial aggregate per word and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
)

from corpus_stats.functions.moments import mean, moment_aggregates, variance
from corpus_stats.functions.text import words
from corpus_stats.operators.paragraphs import split_lines

# A word's count is its run length in the paragraph's sorted words. From the last element of a run,
# an exponential search over widening windows finds its start. The cost is proportional to the run
# length, so counting stays linear even for very long paragraphs.
_SEARCH_WINDOWS = (8, 256, 8192, 262144)
_RUN_LENGTH_SQL = " ".join(
    [
        "CASE WHEN NOT word <=> get(_sorted, _at - 1) THEN 1",
        *(
            f"WHEN word <> get(_sorted, _at - {width}) "
            f"THEN {width} + 1 - array_position(slice(_sorted, _at + 2 - {width}, {width}), word)"
            for width in _SEARCH_WINDOWS
        ),
        "ELSE _at + 2 - array_position(_sorted, word) END",
    ]
)


def tokenize(
    paragraphs: DataFrame, keep: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Return one row per token, with the ``keep`` columns, 0-based ``pos`` and ``word``."""
    return paragraphs.select(*keep, posexplode(words(text)).alias("pos", "word"))


def count_terms(
    paragraphs: DataFrame, terms: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Count the elements of the string array ``terms`` within each row, without a shuffle.

    Returns one row per paragraph and distinct term, with the ``keep`` columns, ``word``, its
    count ``tf`` and the ``paragraph_length`` in terms. A paragraph without terms yields one row
    with a null word. ``ends_paragraph`` is true in exactly one row of every paragraph, so that
    paragraphs can be counted in the same pass as their words.
    """
    return (
        paragraphs.select(*keep, sort_array(terms).alias("_sorted"))
        .selectExpr("*", "posexplode_outer(_sorted) AS (_at, word)")
        .filter("word IS NULL OR NOT word <=> get(_sorted, _at + 1)")
        .select(
            *keep,
            "word",
            expr(f"{_RUN_LENGTH_SQL} AS tf"),
            expr("size(_sorted) AS paragraph_length"),
            expr("word IS NULL OR _at = size(_sorted) - 1 AS ends_paragraph"),
        )
    )


def term_counts(
    paragraphs: DataFrame, keep: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Return one row per paragraph and distinct word, with the ``keep`` columns, ``word`` and ``tf``."""
    counts = count_terms(paragraphs, words(text), keep)
    return counts.filter(col("word").isNotNull()).select(*keep, "word", "tf")


def term_moments(counts: DataFrame) -> DataFrame:
    """Replace ``tf`` with the row's contribution to its word's moments: 1, tf and tf squared."""
    tf = col("tf")
    moment_cols = {
        "doc_count": lit(1).cast("long"),
        "total_count": tf,
        "sum_squares": tf * tf,
    }
    return counts.withColumns(moment_cols).drop("tf")


def word_totals(
    paragraphs: DataFrame, by: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Compute each word's ``total_count`` per group, ignoring paragraph boundaries."""
    tokens = tokenize(paragraphs, by, text)
    return tokens.groupBy(*by, "word").agg(count("*").alias("total_count"))


def word_moments(
    paragraphs: DataFrame, by: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Compute each word's three moments per group, as a mergeable summary."""
    return (
        term_counts(paragraphs, by, text)
        .groupBy(*by, "word")
        .agg(*moment_aggregates("tf"))
    )


def with_mean_and_variance(moments: DataFrame) -> DataFrame:
    """Add the mean and variance of each word's count over the paragraphs that contain it."""
    return moments.withColumns({"mean": mean(), "variance": variance()})


def word_stats(
    paragraphs: DataFrame, by: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Compute all five statistics per group and word, treating each row as a paragraph."""
    return with_mean_and_variance(word_moments(paragraphs, by, text))


def document_word_stats(
    documents: DataFrame, text: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Compute all five statistics per group and word, treating each line of ``text`` as a paragraph."""
    return word_stats(split_lines(documents, text), by, text)


def scattered_word_stats(
    fragments: DataFrame, key: Sequence[str], text: str = "text"
) -> DataFrame:
    """Compute all five statistics per word, treating rows with the same ``key`` as one paragraph.

    Fragments are never concatenated, so heavily skewed keys are safe.
    """
    counts = word_totals(fragments, key, text).withColumnRenamed("total_count", "tf")
    return with_mean_and_variance(counts.groupBy("word").agg(*moment_aggregates("tf")))


def word_moments_with_counters(
    paragraphs: DataFrame, by: Sequence[str] = (), text: str = "text"
) -> DataFrame:
    """Compute moments per group and word, plus the paragraph count that ``counter_aggregates`` needs.

    Paragraphs without words are counted under a null word.
    """
    counts = count_terms(paragraphs, words(text), by)
    paragraph_count = count_if("ends_paragraph").alias("paragraphs_ended")
    return counts.groupBy(*by, "word").agg(*moment_aggregates("tf"), paragraph_count)


def counter_aggregates() -> list[Column]:
    """Return aggregates that count paragraphs, (paragraph, word) pairs and distinct words.

    Apply them to the output of ``word_moments_with_counters``.
    """
    return [
        coalesce(F.sum("paragraphs_ended"), lit(0)).alias("input_documents"),
        coalesce(F.sum("doc_count"), lit(0)).alias("output_words"),
        count("word").alias("input_words"),
    ]


def corpus_counters(paragraphs: DataFrame, text: str = "text") -> DataFrame:
    """Return one row with the three counters that reconcile a run's input with its output."""
    return word_moments_with_counters(paragraphs, text=text).agg(*counter_aggregates())
