"""Select, merge and diff logged runs over the same inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, greatest, some, when

from corpus_stats.functions.moments import MOMENT_COLUMNS, sum_moments
from corpus_stats.operators.counting import with_mean_and_variance
from corpus_stats.operators.screening import ValidationResult
from corpus_stats.operators.summaries import add_moments, split_valid_stats_lines
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group


def get_latest_runs(runs: DataFrame, num_runs: int = 1) -> DataFrame:
    """Return the latest ``num_runs`` finished runs per input, with ``recency`` 1 for the newest."""
    finished_runs = runs.filter(col("finished_at").isNotNull())
    order_by = [desc("finished_at"), desc("run_id")]
    return top_n_per_group(finished_runs, ["input_id"], order_by, num_runs, "recency")


def merge_runs(lines: DataFrame, selected_runs: DataFrame) -> ValidationResult:
    """Merge the selected runs' output lines; ``run_count`` is the number of runs with each word."""
    selected_lines = LookupTable(selected_runs.select("run_id"), "run_id").join(
        lines, "semi"
    )
    valid_df, rejected_df = split_valid_stats_lines(selected_lines)
    merged = (
        add_moments(valid_df, by=["run_id"])
        .groupBy("word")
        .agg(count("*").alias("run_count"), *sum_moments())
    )
    return ValidationResult(with_mean_and_variance(merged), rejected_df)


def diff_latest_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the words whose counts differ between the two latest finished runs of each input."""
    runs_to_compare = (
        get_latest_runs(runs, 2)
        .withColumn("finished_runs", count("*").over(Window.partitionBy("input_id")))
        .filter(col("finished_runs") == 2)
        .select("run_id", "input_id", (col("recency") == 1).alias("is_new"))
    )
    valid_df = split_valid_stats_lines(
        LookupTable(runs_to_compare, "run_id").join(lines)
    ).accepted

    sign = when(col("is_new"), 1).otherwise(-1)
    change_type = (
        when(every("is_new"), "added")
        .when(some("is_new"), "changed")
        .otherwise("removed")
    )
    deltas = {f"{name}_delta": F.sum(sign * col(name)) for name in MOMENT_COLUMNS}
    return (
        add_moments(valid_df, by=["input_id", "is_new"])
        .groupBy("input_id", "word")
        .agg(
            change_type.alias("change"),
            *(delta.alias(name) for name, delta in deltas.items()),
        )
        .filter(greatest(*map(F.abs, deltas)) > 0)
    )
