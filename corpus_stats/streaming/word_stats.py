"""Incrementally update word statistics from text files, paragraph streams and other runs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from corpus_stats import schemas
from corpus_stats.functions.dates import SECONDS_PER_DAY, is_late
from corpus_stats.functions.moments import MOMENT_COLUMNS, sum_moments
from corpus_stats.operators.counting import with_mean_and_variance, word_moments
from corpus_stats.operators.distribution import with_written_date
from corpus_stats.operators.screening import ValidationResult
from corpus_stats.operators.summaries import add_moments, parse_stats_lines
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.sources.store import TableSpec
from corpus_stats.streaming.base import StreamJob
from corpus_stats.streaming.deliveries import deduplicate_paragraph_stream


def _build_moments_table_spec(group_col: str, group_type: str) -> TableSpec:
    return TableSpec(
        f"{group_col} {group_type}, {schemas.WORD_MOMENTS}",
        partial(add_moments, by=[group_col]),
    )


class _StatsJob(StreamJob):
    """Base class for jobs that return their ``stats`` table of moments, plus mean and variance."""

    def result(self) -> DataFrame:
        return with_mean_and_variance(self.store.read("stats"))


class FolderWordStats(_StatsJob):
    """Compute statistics per ``folder`` and word from the output of ``read_text_stream``."""

    tables = {"stats": _build_moments_table_spec("folder", "STRING")}

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"stats": word_moments(batch_df, by=["folder"])}


class RunningWordStats(_StatsJob):
    """Compute running statistics per word, deduplicating by ``para_id`` with no watermark."""

    tables = {"stats": TableSpec(schemas.WORD_MOMENTS, add_moments)}

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_paragraph_stream(feed)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"stats": word_moments(batch_df)}


class DailyWordStats(_StatsJob):
    """Compute statistics per word and UTC date of ``written_at``.

    Undated rows and rows received over a day after they were written are quarantined in
    ``set_aside``. Lateness depends only on a row's two timestamps, not on arrival order.
    """

    tables = {
        "stats": _build_moments_table_spec("day", "DATE"),
        "set_aside": TableSpec(f"{schemas.PARAGRAPHS}, reason STRING"),
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        is_late_row = is_late("written_at", "received_at", SECONDS_PER_DAY)
        reason = when(is_late_row.isNull(), "undated").when(is_late_row, "late")
        on_time_df, rejected_df = ValidationResult.by_reason(batch_df, reason)
        stats_df = word_moments(with_written_date(on_time_df), by=["day"])
        return {"stats": stats_df, "set_aside": rejected_df}


def _sum_line_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("line_count").alias("line_count"), *sum_moments()
    )


def _get_max_moment(stats_df: DataFrame) -> int:
    return stats_df.agg(F.max(greatest(*MOMENT_COLUMNS))).first()[0] or 0


class MasterStats(_StatsJob):
    """Merge the statistics lines of all runs marked as finished in ``runs`` into one table.

    Invalid lines and lines from unfinished or unlisted runs go to ``quarantine``. A batch that
    would overflow a 64-bit sum fails and leaves the table unchanged.
    """

    tables = {
        "stats": TableSpec(
            f"word STRING, line_count BIGINT, {schemas.MOMENT_FIELDS}", _sum_line_stats
        ),
        "quarantine": TableSpec(f"{schemas.STATS_LINES}, reason STRING"),
    }

    def __init__(self, spark: SparkSession, path: str, runs: DataFrame) -> None:
        super().__init__(spark, path)
        is_finished = col("finished_at").isNotNull().alias("is_finished")
        folder = self.standing_folder("runs")
        self._runs = LookupTable(
            runs.select("run_id", is_finished), "run_id", folder=folder
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        is_finished = col("is_finished")
        reason = (
            when(is_finished.isNull(), "unlisted_run")
            .when(~is_finished, "unfinished_run")
            .otherwise(col("reason"))
        )
        parsed_df = parse_stats_lines(self._runs.join(batch_df, "left"))
        valid_df, rejected_df = ValidationResult.by_reason(parsed_df, reason)
        line_count = lit(1).cast("long").alias("line_count")
        return {
            "stats": self.for_this_batch(
                _sum_line_stats(valid_df.select("word", line_count, *MOMENT_COLUMNS))
            ),
            "quarantine": rejected_df.select(*batch_df.columns, "reason"),
        }

    def check(self, changes: Mapping[str, DataFrame]) -> Mapping[str, int]:
        """Check for 64-bit overflow by tracking an upper bound on all sums.

        The stored table is read only if no bound has been recorded or the bound would overflow.
        """
        updates_df = changes["stats"]
        previous_bound = self.store.facts().get("ceiling")
        if previous_bound is None:
            previous_bound = _get_max_moment(self.store.read("stats"))
        upper_bound = previous_bound + _get_max_moment(updates_df)
        if upper_bound >= 2**63:
            matched_df = self.store.read("stats").join(updates_df, "word", "semi")
            upper_bound = max(
                previous_bound,
                _get_max_moment(_sum_line_stats(matched_df.unionByName(updates_df))),
            )
        return {"ceiling": upper_bound}
