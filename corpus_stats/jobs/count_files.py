"""Core batch jobs that read text files and write word statistics as text."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from corpus_stats.functions.text import KEY_SEPARATOR
from corpus_stats.operators.counting import (
    counter_aggregates,
    scattered_word_stats,
    word_moments_with_counters,
    with_mean_and_variance,
)
from corpus_stats.operators.paragraphs import number_blocks
from corpus_stats.sources.filesystem import validate_output_path
from corpus_stats.sources.text_files import (
    InputPaths,
    read_keyed_lines,
    read_lines,
    read_numbered_lines,
)
from corpus_stats.sources.text_output import (
    repartition_and_sort,
    format_stats_value,
    write_sorted_lines,
    write_stats_text,
)

_log = logging.getLogger(__name__)


class Counters(NamedTuple):
    """Reconciliation metrics for a run: lines read, (line, word) pairs and distinct words."""

    input_documents: int
    output_words: int
    input_words: int


def write_word_stats(
    paragraphs: DataFrame, output: str, num_files: int | None = None
) -> Counters:
    """Write word statistics for the ``text`` column and return the counters, in a single pass."""
    # Observe metrics in the write stage, where Spark counts each partition once. In an earlier
    # stage, tasks rerun after an executor failure would be double-counted.
    observation = Observation()
    sorted_df = repartition_and_sort(
        word_moments_with_counters(paragraphs), "word", num_files
    )
    moments = sorted_df.observe(observation, *counter_aggregates()).filter(
        col("word").isNotNull()
    )
    write_sorted_lines(
        with_mean_and_variance(moments), "word", format_stats_value(), output
    )
    counters = Counters(**observation.get)
    _log.info("wrote %s: %s", output, counters)
    return counters


def count_text_files(
    spark: SparkSession, inputs: InputPaths, output: str, num_files: int | None = None
) -> Counters:
    """Write word statistics for plain text files, treating each line as a paragraph."""
    validate_output_path(spark, output)
    return write_word_stats(read_lines(spark, inputs), output, num_files)


def count_keyed_files(
    spark: SparkSession,
    inputs: InputPaths,
    output: str,
    separator: str = KEY_SEPARATOR,
    num_files: int | None = None,
) -> Counters:
    """Write word statistics for ``key<separator>text`` files.

    Keys are not tokenized, and lines that share a key remain separate paragraphs.
    """
    validate_output_path(spark, output)
    return write_word_stats(
        read_keyed_lines(spark, inputs, separator), output, num_files
    )


def count_wrapped_files(
    spark: SparkSession, path: str, output: str, num_files: int | None = None
) -> None:
    """Write word statistics for hard-wrapped files with blank lines between paragraphs."""
    validate_output_path(spark, output)
    lines = number_blocks(read_numbered_lines(spark, path))
    write_stats_text(
        scattered_word_stats(lines, ["file_path", "block_no"]), output, num_files
    )
