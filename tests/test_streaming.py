"""Streaming jobs give the same result regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds

from corpus_stats import schemas
from corpus_stats.plans.lineage import get_checkpoint_dir
from corpus_stats.sources.feeds import read_parquet_stream, read_text_stream
from corpus_stats.streaming.monitoring import (
    IngestCounters,
    NewWords,
    TrendingWords,
    WordCountAnomalies,
)
from corpus_stats.streaming.word_stats import (
    DailyWordStats,
    FolderWordStats,
    MasterStats,
    RunningWordStats,
)
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    reference_word_stats,
    collect_sorted_rows,
    snapshot_mtimes,
    write_files,
)
from tests.odd_tables import timestamp_at
from tests.stops import crash_after_commit, crash_before_commit


def make_paragraph_row(para_id, text, written_at, received_at):
    return (para_id, 100 + para_id, 1, None, text, written_at, received_at)


DUPLICATE_PARAGRAPH = make_paragraph_row(1, "a a b", timestamp_at(23), timestamp_at(24))
INPUT_BATCHES = [
    [
        DUPLICATE_PARAGRAPH,
        DUPLICATE_PARAGRAPH,
        make_paragraph_row(2, None, None, timestamp_at(24)),
    ],
    [
        make_paragraph_row(3, "a a b", timestamp_at(0), timestamp_at(24)),
        make_paragraph_row(4, "late", timestamp_at(0), timestamp_at(24, 1)),
    ],
    [
        DUPLICATE_PARAGRAPH,
        make_paragraph_row(5, "b a", timestamp_at(24), timestamp_at(0)),
    ],
]


def run_with_crashes(
    spark, tmp_path, job_factory, batches=INPUT_BATCHES, schema=schemas.PARAGRAPHS
):
    """Process three batches, crashing the job once before a commit and once right after one."""
    crashes = [None, crash_before_commit(), crash_after_commit()]
    for n, (rows, crash) in enumerate(zip(batches, crashes, strict=True)):
        make_df(spark, rows, schema).coalesce(1).write.parquet(f"{tmp_path}/feed/{n}")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/feed", schema, files_per_batch=1
        )
        if crash:
            with crash, pytest.raises(StreamingQueryException):
                job_factory(spark, f"{tmp_path}/store").run(stream_df)
        else:
            job_factory(spark, f"{tmp_path}/store").run(stream_df)
    job = job_factory(spark, f"{tmp_path}/store")
    job.run(stream_df)
    return job


def hours_since_start(column):
    return (unix_seconds(column) - timestamp_at(0).timestamp()) / 3600


def test_running_stats_deduplicate_paragraphs(spark, tmp_path):
    job = run_with_crashes(spark, tmp_path, RunningWordStats)
    assert collect_by_key(job.result()) == reference_word_stats(
        ["a a b", "a a b", "late", "b a"]
    )


def test_deduplication_state_survives_batch_replay(spark, tmp_path):
    batches = [INPUT_BATCHES[0], INPUT_BATCHES[1], INPUT_BATCHES[1]]
    job = run_with_crashes(spark, tmp_path, RunningWordStats, batches)
    assert collect_by_key(job.result()) == reference_word_stats(
        ["a a b", "a a b", "late"]
    )


def test_late_and_undated_rows_are_quarantined(spark, tmp_path):
    job = run_with_crashes(spark, tmp_path, DailyWordStats)
    for day, texts in {"2024-03-04": ["a a b"] * 4, "2024-03-05": ["b a"]}.items():
        assert collect_by_key(
            job.result().filter(col("day") == day).drop("day")
        ) == reference_word_stats(texts)
    quarantine_df = job.store.read("set_aside").select("para_id", "reason")
    assert collect_sorted_rows(quarantine_df) == [(2, "undated"), (4, "late")]


def test_hourly_distinct_word_count_spans_batches(spark, tmp_path):
    counters = run_with_crashes(spark, tmp_path, IngestCounters).result()
    assert collect_sorted_rows(
        counters.withColumn("hour_start", hours_since_start("hour_start"))
    ) == [
        (0, 1, 2, 2, 0),
        (24, 6, 9, 3, 1),
    ]


def test_earlier_occurrence_updates_first_seen(spark, tmp_path):
    vocabulary_df = make_df(spark, [("b",), ("LATE",), (None,)], "word STRING")
    first_seen_df = run_with_crashes(
        spark, tmp_path, lambda *args: NewWords(*args, vocabulary_df)
    ).result()
    assert collect_sorted_rows(
        first_seen_df.withColumn("first_seen", hours_since_start("first_seen"))
    ) == [
        ("a", 0, 5, 105),
        ("late", 24, 4, 104),
    ]


def test_growth_compares_window_with_previous_day(spark, tmp_path):
    job = run_with_crashes(spark, tmp_path, TrendingWords)
    trends = job.result()
    assert collect_sorted_rows(
        job.result_since(timestamp_at(6))
    ) == collect_sorted_rows(trends.filter(hours_since_start("window_start") >= 6))
    assert collect_sorted_rows(
        trends.filter(hours_since_start("window_start") == 6).drop("window_start")
    ) == [
        ("a", 1, 8, 1, 18 / 11),
        ("b", 2, 4, 1, 14 / 11),
        ("late", 3, 1, 0, 11 / 10),
    ]
    window_starts = {
        row[0] for row in trends.select(hours_since_start("window_start")).collect()
    }
    assert window_starts == set(range(-18, 25, 6))


def test_alert_is_raised_once_and_only_above_three_sigma(spark, tmp_path):
    # Both words have mean 1.1. For "b", a count of 2 is exactly three standard deviations above it.
    summary = make_df(
        spark, [("a", 100, 110, 125), ("b", 10, 11, 13)], schemas.WORD_MOMENTS
    )
    batches = [
        *INPUT_BATCHES[:2],
        [
            DUPLICATE_PARAGRAPH,
            make_paragraph_row(6, "b b", timestamp_at(0), timestamp_at(0)),
        ],
    ]
    job = run_with_crashes(
        spark, tmp_path, lambda *args: WordCountAnomalies(*args, summary), batches
    )
    assert collect_sorted_rows(job.result()) == [(1, "a", 2, 4.5), (3, "a", 2, 4.5)]


def test_only_valid_lines_of_finished_runs_are_merged(spark, tmp_path):
    runs = [(1, 1, timestamp_at(0), timestamp_at(1)), (2, 1, timestamp_at(0), None)]
    runs_df = make_df(spark, runs, schemas.INPUT_TABLES["stats_runs"])
    # The malformed line is synthetic test data.
    batches = [
        [(1, 1, 0, "w\t1,2,4"), (2, 2, 0, "w\t1,1,1")],
        [(3, 1, 0, "w\t1.0,1,1,1.0,0.0"), (4, 1, 0, "w\t1,")],
        [(5, 3, 0, "w\t1,1,1")],
    ]
    job = run_with_crashes(
        spark,
        tmp_path,
        lambda *args: MasterStats(*args, runs_df),
        batches,
        schemas.STATS_LINES,
    )
    assert collect_by_key(job.result()) == {"w": (2, 2, 3, 5, 1.5, 0.25)}
    assert collect_sorted_rows(
        job.store.read("quarantine").select("line_id", "reason")
    ) == [
        (2, "unfinished_run"),
        (4, "field_count"),
        (5, "unlisted_run"),
    ]


def test_overflowing_batch_fails_and_leaves_master_table_readable(spark, tmp_path):
    runs_df = make_df(
        spark,
        [(1, 1, timestamp_at(0), timestamp_at(1))],
        schemas.INPUT_TABLES["stats_runs"],
    )
    job = MasterStats(spark, f"{tmp_path}/store", runs_df)
    line_df = make_df(spark, [(1, 1, 0, f"w\t1,1,{2**62}")], schemas.STATS_LINES)
    line_df.write.parquet(f"{tmp_path}/feed/1")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/feed", schemas.STATS_LINES)
    job.run(stream_df)
    line_df.write.parquet(f"{tmp_path}/feed/2")
    with pytest.raises(StreamingQueryException, match="does not fit in 64 bits"):
        job.run(stream_df)
    assert collect_by_key(job.store.read("stats")) == {"w": (1, 1, 1, 2**62)}


def test_single_line_batch_writes_one_row_despite_large_stored_counts(spark, tmp_path):
    runs_df = make_df(
        spark,
        [(1, 1, timestamp_at(0), timestamp_at(1))],
        schemas.INPUT_TABLES["stats_runs"],
    )
    job = MasterStats(spark, f"{tmp_path}/store", runs_df)
    for n, words in enumerate([range(500), ["new"]]):
        lines = [(0, 1, 0, f"{word}\t1,1,{2**62}") for word in words]
        make_df(spark, lines, schemas.STATS_LINES).write.parquet(f"{tmp_path}/feed/{n}")
        job.run(read_parquet_stream(spark, f"{tmp_path}/feed", schemas.STATS_LINES))
    batch_dirs = sorted((tmp_path / "store" / "stats").iterdir())
    assert [spark.read.parquet(str(batch_dir)).count() for batch_dir in batch_dirs] == [
        500,
        1,
    ]


@pytest.mark.parametrize("job_type", [IngestCounters, NewWords, WordCountAnomalies])
def test_stream_does_not_leak_checkpoints_or_cached_data(
    spark, tmp_path, without_broadcasts, job_type
):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    paths_before = snapshot_mtimes(checkpoint_dir).keys()
    summary = make_df(spark, [("a", 100, 110, 125)], schemas.WORD_MOMENTS)
    job = job_type(
        spark, f"{tmp_path}/store", *[summary] * (job_type is not IngestCounters)
    )
    make_df(spark, INPUT_BATCHES[1], schemas.PARAGRAPHS).write.parquet(
        f"{tmp_path}/feed"
    )
    job.run(read_parquet_stream(spark, f"{tmp_path}/feed", schemas.PARAGRAPHS))
    assert not job.result().isEmpty()
    assert snapshot_mtimes(checkpoint_dir).keys() <= paths_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_anomaly_job_reads_batch_once_without_broadcasts(
    spark, tmp_path, without_broadcasts
):
    summary = make_df(spark, [("a", 100, 110, 125)], schemas.WORD_MOMENTS)
    make_df(spark, INPUT_BATCHES[1], schemas.PARAGRAPHS).write.parquet(
        f"{tmp_path}/feed"
    )
    job = WordCountAnomalies(spark, f"{tmp_path}/store", summary)
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/feed", schemas.PARAGRAPHS)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        INPUT_BATCHES[1]
    )


def test_known_vocabulary_is_not_shuffled(spark, tmp_path, without_broadcasts):
    job = NewWords(spark, str(tmp_path), make_df(spark, [("a",)], "word STRING"))
    first_seen_df = job.changes(make_df(spark, INPUT_BATCHES[1], schemas.PARAGRAPHS))[
        "sightings"
    ]
    plan = get_physical_plan(first_seen_df)
    vocabulary_plan_lines = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert "Bucketed: true" in plan and not any(
        "Exchange" in line for line in vocabulary_plan_lines
    )


@pytest.mark.parametrize("pattern", ["", "/", "/*", "/{press,archive}"])
def test_nested_files_are_grouped_by_top_level_folder(spark, tmp_path, pattern):
    landing_dir = write_files(
        tmp_path / "in", {"press/2024/x.txt": "a", "archive/2024/x.txt": "a"}
    )
    job = FolderWordStats(spark, f"{tmp_path}/store")
    job.run(read_text_stream(spark, landing_dir + pattern))
    assert collect_sorted_rows(job.result().select("folder", "doc_count")) == [
        ("archive", 1),
        ("press", 1),
    ]


def test_empty_summary_raises_no_alerts(spark, tmp_path):
    summary = make_df(spark, [], schemas.WORD_MOMENTS)
    job = run_with_crashes(
        spark, tmp_path, lambda *args: WordCountAnomalies(*args, summary)
    )
    assert job.result().isEmpty()


def test_incoming_text_files_are_counted_exactly_once(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"old notes/1": "a a\n", "old notes/_draft": "no"}
    )
    job = FolderWordStats(spark, f"{tmp_path}/store")
    query = job.start(read_text_stream(spark, landing_dir), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    write_files(tmp_path / "in", {"old notes/2": "a", "a+b/3": "b"})
    job.run(read_text_stream(spark, landing_dir, files_per_batch=1))
    assert collect_sorted_rows(job.result()) == [
        ("a+b", "b", 1, 1, 1, 1.0, 0.0),
        ("old notes", "a", 2, 3, 5, 1.5, 0.25),
    ]
