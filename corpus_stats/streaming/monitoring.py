"""Monitor a paragraph stream for ingest volume, new and trending words, and outliers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    window,
)

from corpus_stats.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_late,
    period_start,
)
from corpus_stats.functions.outliers import (
    has_positive_variance,
    min_outlier_count,
    z_score,
)
from corpus_stats.functions.text import words
from corpus_stats.operators.counting import count_terms, term_counts, word_totals
from corpus_stats.operators.summaries import add_moments, screen_summary
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group
from corpus_stats.sources.store import TableSpec
from corpus_stats.sources.tables import BucketedTable
from corpus_stats.streaming.base import StreamJob, get_batch_partitions
from corpus_stats.streaming.deliveries import deduplicate_paragraph_stream

_HOURLY_COUNTERS = ("input_documents", "output_words", "input_words", "late_rows")


def _format_sql_list(numbers: list[int]) -> str:
    """Format numbers for a SQL IN clause, avoiding the JVM call per element that ``isin`` makes."""
    return ", ".join(map(str, numbers)) or "NULL"


def _sort_by_hour(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("hour_no")


def _sum_hourly_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_COUNTERS)
    )


class IngestCounters(StreamJob):
    """Count rows, (row, word) pairs, distinct words and late rows per UTC hour of arrival.

    Distinct counts are not additive, so ``hour_words`` stores the words already seen in each hour,
    and each batch counts only the words that are new for that hour.
    """

    tables = {
        "counters": TableSpec(
            ", ".join(
                [
                    "hour_start TIMESTAMP",
                    *(f"{name} BIGINT" for name in _HOURLY_COUNTERS),
                ]
            ),
            _sum_hourly_counters,
        ),
        "hour_words": TableSpec("hour_no BIGINT, word STRING", _sort_by_hour),
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        hour_no = col("hour_no")
        ends_paragraph = col("ends_paragraph")
        paragraphs_df = batch_df.select(
            "text",
            floor(unix_seconds("received_at") / SECONDS_PER_HOUR).alias("hour_no"),
            is_late("written_at", "received_at", SECONDS_PER_DAY).alias("is_late"),
        )
        counts_df = (
            count_terms(paragraphs_df, words("text"), keep=["hour_no", "is_late"])
            .groupBy("hour_no", "word")
            .agg(
                count_if(ends_paragraph).alias("input_documents"),
                count("word").alias("output_words"),
                count_if(ends_paragraph & col("is_late")).alias("late_rows"),
            )
        )
        # Files are sorted by hour, so predicate pushdown can skip hours outside this batch.
        hours = [
            row.hour_no for row in paragraphs_df.select(hour_no).distinct().collect()
        ]
        seen_df = self.store.read("hour_words").filter(
            f"hour_no IN ({_format_sql_list(hours)})"
        )
        is_new = col("word").isNotNull() & col("seen").isNull()
        counts_df = self.for_this_batch(
            counts_df.join(
                seen_df.withColumn("seen", lit(True)), ["hour_no", "word"], "left"
            )
        )
        counters_df = counts_df.withColumns(
            {
                "hour_start": timestamp_seconds(hour_no * SECONDS_PER_HOUR),
                "input_words": is_new.cast("long"),
            }
        )
        return {
            "counters": _sum_hourly_counters(counters_df),
            "hour_words": _sort_by_hour(
                counts_df.filter(is_new).select("hour_no", "word")
            ),
        }

    def result(self) -> DataFrame:
        return self.store.read("counters")


def _get_first_occurrences(rows: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_seen", "para_id", "book_id")).alias("sighting")
    return rows.groupBy("word").agg(earliest).select("word", "sighting.*")


class NewWords(StreamJob):
    """Track the first occurrence of each word that is not in the ``word`` column of ``known_df``.

    Occurrences are ordered by ``received_at``, then ``para_id``, so a later batch can replace a
    stored occurrence with an earlier one.
    """

    tables = {
        "sightings": TableSpec(
            "word STRING, first_seen TIMESTAMP, para_id BIGINT, book_id BIGINT",
            _get_first_occurrences,
        )
    }

    def __init__(self, spark: SparkSession, path: str, known_df: DataFrame) -> None:
        super().__init__(spark, path)
        # Bucket the vocabulary so that only the batch side of the join is shuffled.
        folder = self.standing_folder("known-words")
        vocabulary = BucketedTable(
            spark, folder, "word STRING", "word", get_batch_partitions(spark)
        )
        vocabulary.append(known_df.select("word").distinct())
        self._known = vocabulary.read()

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        df = batch_df.withColumnRenamed("received_at", "first_seen")
        # Aggregate to one row per word first to avoid skew in the join.
        earliest_df = _get_first_occurrences(
            term_counts(df, ["first_seen", "para_id", "book_id"])
        )
        return {"sightings": earliest_df.join(self._known, "word", "anti")}

    def result(self) -> DataFrame:
        return self.store.read("sightings")


def _sum_window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "word").agg(
        F.sum("total_count").alias("total_count")
    )


class TrendingWords(StreamJob):
    """Rank words by growth over one-day arrival-time windows that slide every six hours."""

    window_seconds = SECONDS_PER_DAY
    slide_seconds = 6 * SECONDS_PER_HOUR
    # Added to both counts in the growth ratio, so that rare words do not rank highly by chance.
    smoothing = 10
    words_per_window = 10

    tables = {
        "window_counts": TableSpec(
            "window_start TIMESTAMP, word STRING, total_count BIGINT",
            _sum_window_counts,
        )
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        # Pre-aggregate per slide so that only the counts are replicated across overlapping windows.
        slides_df = batch_df.withColumn(
            "slide", period_start("received_at", self.slide_seconds)
        )
        duration = f"{self.window_seconds} seconds"
        slide = f"{self.slide_seconds} seconds"
        start = window("slide", duration, slide).start
        counts_df = word_totals(slides_df, by=["slide"]).withColumn(
            "window_start", start
        )
        return {"window_counts": _sum_window_counts(counts_df)}

    def result(self) -> DataFrame:
        return self._rank(self.store.read("window_counts"))

    def result_since(self, since: datetime) -> DataFrame:
        """Return results for windows starting at or after ``since``, pruning before ranking."""
        start = col("window_start")
        lookback_start = since.timestamp() - self.window_seconds
        in_range = start >= timestamp_seconds(lit(lookback_start))
        return self._rank(self.store.read("window_counts").filter(in_range)).filter(
            start >= since
        )

    def _rank(self, counts_df: DataFrame) -> DataFrame:
        previous_window = (
            Window.partitionBy("word")
            .orderBy(unix_seconds("window_start"))
            .rangeBetween(-self.window_seconds, -self.window_seconds)
        )
        curr = col("total_count")
        prev = col("previous_count")
        previous_count = coalesce(F.sum(curr).over(previous_window), lit(0))
        lag_df = counts_df.withColumn("previous_count", previous_count)
        growth_df = lag_df.withColumn(
            "growth", (curr + self.smoothing) / (prev + self.smoothing)
        )
        order = [desc("growth"), "word"]
        top_df = top_n_per_group(
            growth_df, ["window_start"], order, self.words_per_window, "word_rank"
        )
        return top_df.select("window_start", "word", "word_rank", curr, prev, "growth")


class WordCountAnomalies(StreamJob):
    """Alert on each (paragraph, word) count over three standard deviations above the word's mean.

    Baseline means and standard deviations come from ``summary_df``, which may be flat or nested.
    """

    tables = {
        "alerts": TableSpec("para_id BIGINT, word STRING, tf BIGINT, z_score DOUBLE")
    }

    def __init__(self, spark: SparkSession, path: str, summary_df: DataFrame) -> None:
        super().__init__(spark, path)
        baseline_df = add_moments(screen_summary(summary_df).accepted).filter(
            has_positive_variance()
        )
        thresholds_df = baseline_df.withColumn("unusual_from", min_outlier_count())
        self._usual = LookupTable(
            thresholds_df, "word", folder=self.standing_folder("usual-counts")
        )
        self._least_unusual = (
            self._usual.table.agg(F.min("unusual_from")).first()[0] or 2**31
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_paragraph_stream(feed)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        candidates_df = term_counts(batch_df, ["para_id"]).filter(
            col("tf") >= self._least_unusual
        )
        counts_df = self._usual.join(self.for_this_batch(candidates_df))
        alerts_df = counts_df.filter(col("tf") >= col("unusual_from"))
        return {
            "alerts": alerts_df.select(
                "para_id", "word", "tf", z_score("tf").alias("z_score")
            )
        }

    def result(self) -> DataFrame:
        return self.store.read("alerts")
