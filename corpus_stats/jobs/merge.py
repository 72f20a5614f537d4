"""Merge the results of earlier runs without rereading the source text.

Invalid input is never dropped silently: it is written unchanged to a quarantine table along with
the rejection reason. The result is written last, so a complete result implies a complete
quarantine table.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.operators.counting import word_moments
from corpus_stats.operators.runs import merge_runs, get_latest_runs
from corpus_stats.operators.summaries import (
    extend_summary,
    merge_summaries,
    split_valid_stats_lines,
    screen_summary,
)
from corpus_stats.sources.filesystem import qualify_path, validate_output_path
from corpus_stats.sources.tables import save_table, write_table
from corpus_stats.sources.text_files import InputPaths, read_lines
from corpus_stats.sources.text_output import write_stats_text


def merge_stats_folders(
    spark: SparkSession,
    inputs: InputPaths,
    output: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    num_files: int | None = None,
) -> None:
    """Merge folders of statistics lines into a new output folder.

    Invalid lines are written as Parquet to ``quarantine_path`` (default ``<output>-quarantine``).
    If ``strict``, any invalid line fails the job before anything is written.
    """
    validate_output_path(spark, output)
    validated = split_valid_stats_lines(
        read_lines(spark, inputs).select("file_path", "line")
    )
    if strict:
        validated.require_clean()
    else:
        write_table(
            validated.refused,
            quarantine_path or f"{qualify_path(spark, output)}-quarantine",
        )
    write_stats_text(merge_summaries(validated.accepted), output, num_files)


def merge_summary_tables(summaries: Sequence[DataFrame], output: str) -> DataFrame:
    """Merge flat or nested summary tables into ``<output>/stats`` and ``<output>/quarantine``."""
    if not summaries:
        raise ValueError("at least one summary table is required")
    validate_output_path(summaries[0].sparkSession, output)
    valid_dfs, rejected_dfs = zip(*map(screen_summary, summaries))
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    write_table(reduce(union, rejected_dfs), f"{output}/quarantine")
    return save_table(merge_summaries(*valid_dfs), f"{output}/stats")


def merge_newest_runs(runs: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Merge only the latest completed run of each input to avoid double counting.

    Writes ``<output>/stats``, ``<output>/runs`` (the selected runs) and ``<output>/quarantine``.
    """
    validate_output_path(runs.sparkSession, output)
    latest_runs = save_table(get_latest_runs(runs).drop("recency"), f"{output}/runs")
    merged_df, rejected_df = merge_runs(lines, latest_runs)
    write_table(rejected_df, f"{output}/quarantine")
    return save_table(merged_df, f"{output}/stats")


def extend_stored_summary(
    stored: DataFrame, paragraphs: DataFrame, output: str
) -> DataFrame:
    """Merge new paragraphs with a stored summary whose source text is no longer available.

    Writes ``<output>/stats`` and ``<output>/quarantine``. The stored summary is not modified.
    """
    validate_output_path(stored.sparkSession, output)
    valid_df, rejected_df = screen_summary(stored)
    write_table(rejected_df, f"{output}/quarantine")
    return save_table(
        extend_summary(valid_df, word_moments(paragraphs)), f"{output}/stats"
    )
