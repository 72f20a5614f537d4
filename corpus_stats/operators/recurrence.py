"""Measure the gaps, in lines, between consecutive occurrences of a word within a book.

Sorting all of a word's line numbers would send a large book's most frequent word to a single task.
To avoid this skew, gaps are computed within each section of a book, and then between consecutive
sections using only the word's first and last line in each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lag,
    lit,
    size,
    sort_array,
    zip_with,
)

from corpus_stats.operators.counting import tokenize
from corpus_stats.plans.lookup import LookupTable

LINES_PER_SECTION = 4096


def _section_gap_stats(paragraphs: DataFrame) -> DataFrame:
    """Return each word's ``first`` and ``last`` line, gap count and maximum gap per section."""
    with_section = paragraphs.withColumn(
        "section", expr(f"line_no DIV {LINES_PER_SECTION}")
    )
    is_multi_section = (F.min("section") < F.max("section")).alias("is_long")
    multi_section_books = LookupTable(
        with_section.groupBy("book_id").agg(is_multi_section).filter("is_long"),
        "book_id",
    )

    lines = col("lines")
    inner_gaps = zip_with(
        F.slice(lines, 2, size(lines)), lines, lambda curr, prev: curr - prev
    )
    return (
        tokenize(
            multi_section_books.join(with_section, "left"),
            ["book_id", "is_long", "section", "line_no"],
        )
        .groupBy("word", "book_id", "is_long", "section")
        .agg(sort_array(collect_set("line_no")).alias("lines"))
        # Most words occur on one line of a single-section book and have no gaps, so drop them early.
        .filter(col("is_long") | (size(lines) > 1))
        .select(
            "word",
            "book_id",
            array_min(lines).alias("first"),
            array_max(lines).alias("last"),
            (size(lines) - 1).alias("inner_count"),
            array_max(inner_gaps).alias("inner_max"),
        )
    )


def recurrence_gaps(paragraphs: DataFrame) -> DataFrame:
    """Return the count, mean and maximum of each word's ``line_no`` gaps; gaps never span books."""
    book_window = Window.partitionBy("word", "book_id").orderBy("first")
    first_line = col("first")
    last_line = col("last")
    cross_section_gap = col("bridge")
    gap_count = F.sum("inner_count") + count(cross_section_gap)
    gap_sum = F.sum(
        (last_line - first_line).cast("double") + coalesce(cross_section_gap, lit(0))
    )
    return (
        _section_gap_stats(paragraphs)
        .withColumn("bridge", first_line - lag(last_line).over(book_window))
        .filter(cross_section_gap.isNotNull() | (col("inner_count") > 0))
        .groupBy("word")
        .agg(
            gap_count.alias("gap_count"),
            (gap_sum / gap_count).alias("mean_gap"),
            F.max(greatest("inner_max", cross_section_gap)).alias("max_gap"),
        )
    )
