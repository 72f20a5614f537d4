"""A word statistics table that is updated incrementally by weekly loads of new paragraphs."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from corpus_stats import schemas
from corpus_stats.functions.dates import utc_week
from corpus_stats.functions.moments import STATISTIC_COLUMNS, sum_moments
from corpus_stats.operators.counting import with_mean_and_variance, word_moments
from corpus_stats.operators.paragraphs import deduplicate_paragraphs
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.sources.store import TableSpec, TableStore
from corpus_stats.sources.tables import save_table

WEEK = timedelta(weeks=1)


class ChangedLoadError(ValueError):
    """Raised when a feed's paragraphs for a week differ from those that were already applied."""


def received_in_weeks(weeks: Sequence[date]) -> Column:
    """Build a filter for rows received in the given weeks, using ranges for Parquet pushdown."""
    week_starts = sorted(datetime.combine(monday, time(), UTC) for monday in weeks)
    starts = (start for start in week_starts if start - WEEK not in week_starts)
    ends = (start + WEEK for start in week_starts if start + WEEK not in week_starts)
    received_at = col("received_at")
    return reduce(
        or_, ((received_at >= a) & (received_at < b) for a, b in zip(starts, ends))
    )


def _compute_weekly_checksums(feed: DataFrame) -> dict[date, list[int]]:
    """Return the count and checksum of each week's distinct ids, without reading the text."""
    ids = feed.select(utc_week("received_at").alias("week"), "para_id").distinct()
    totals = ids.groupBy("week").agg(count("*"), bit_xor(xxhash64("para_id")))
    return {week: checksum for week, *checksum in totals.collect()}


def _merge_load_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        *sum_moments(),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


class WeeklyStatsTable:
    """Word statistics with the first and last load that contained each word.

    A load consists of the paragraphs received in one UTC week and is identified by that week's
    Monday. It is applied atomically and exactly once, and cannot be appended to afterwards.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        stats = TableSpec(
            f"{schemas.WORD_MOMENTS}, first_load DATE, last_load DATE",
            _merge_load_stats,
        )
        self.store = TableStore(spark, path, {"stats": stats})

    def applied_loads(self) -> list[date]:
        """Return the weeks that have been loaded into the table."""
        return [date.fromisoformat(load_id) for load_id in self.store.applied_loads()]

    def load(self, feed: DataFrame, closed_before: date = date.max) -> list[date]:
        """Apply the weeks of a paragraph feed that are not yet loaded, and return those weeks.

        A week with any day on or after ``closed_before`` is deferred to a later call, so pass
        today's date for a feed that is still growing. If the feed's paragraphs for an applied week
        have changed, nothing is applied and ``ChangedLoadError`` is raised.

        The text of all new weeks is counted in one pass; the text of applied weeks is skipped.
        """
        checksums = _compute_weekly_checksums(feed)
        applied_checksums = self.store.facts()
        for monday, actual in sorted(checksums.items()):
            expected = applied_checksums.get(monday.isoformat(), actual)
            if expected != actual:
                raise ChangedLoadError(
                    f"the week of {monday} was applied with {expected[0]} paragraphs, "
                    f"but the feed now has a different set of {actual[0]}"
                )
        closed_weeks = {
            monday for monday in checksums if monday + WEEK <= closed_before
        }
        weeks = sorted(closed_weeks.difference(self.applied_loads()))
        if not weeks:
            return []
        week = col("week")
        pending = feed.filter(received_in_weeks(weeks)).withColumn(
            "week", utc_week("received_at")
        )
        moments = word_moments(deduplicate_paragraphs(pending, "week"), by=["week"])
        # Sort by week so that each load below reads only its own Parquet pages.
        sorted_moments = moments.sortWithinPartitions(week)
        staged = save_table(sorted_moments, new_scratch_path(self.store.spark, "loads"))
        for monday in weeks:
            rows = staged.filter(week == monday).withColumns(
                {"first_load": week, "last_load": week}
            )
            name = monday.isoformat()
            self.store.upsert(
                {"stats": rows.drop("week")}, name, facts={name: checksums[monday]}
            )
        return weeks

    def read(self) -> DataFrame:
        """Return the word statistics across all applied loads."""
        stats = with_mean_and_variance(self.store.read("stats"))
        return stats.select("word", *STATISTIC_COLUMNS, "first_load", "last_load")
