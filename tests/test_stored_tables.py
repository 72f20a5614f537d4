"""Tests for stored tables updated by incremental loads, edits and per-source overwrites."""

from datetime import date
from itertools import permutations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error, when

from corpus_stats import merge_summaries, schemas
from corpus_stats.jobs.edits import EditableStatsTable
from corpus_stats.jobs.shard_summaries import SourceSummaries
from corpus_stats.jobs.weekly_loads import (
    ChangedLoadError,
    WeeklyStatsTable,
    received_in_weeks,
)
from corpus_stats.operators.summaries import add_moments
from corpus_stats.sources import filesystem
from corpus_stats.sources.store import TableSpec, TableStore
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    reference_word_stats,
    collect_sorted_rows,
    snapshot_mtimes,
    make_texts_df,
)
from tests.odd_tables import timestamp_at
from tests.stops import SimulatedCrash, crash_before_commit


def test_loads_are_compacted_into_fewer_directories(spark, tmp_path):
    store = TableStore(
        spark, str(tmp_path), {"stats": TableSpec(schemas.WORD_MOMENTS, add_moments)}
    )
    assert store.read("stats").isEmpty()
    batch_df = make_df(spark, [("a", 1, 2, 4)], schemas.WORD_MOMENTS).coalesce(1)
    for batch_id in range(18):
        assert store.upsert({"stats": batch_df}, "feed", batch_id)
    assert not store.upsert({"stats": batch_df}, "feed", 3)

    stats_df = store.read("stats")
    unused_dirs = store.unused_folders()
    assert collect_sorted_rows(stats_df) == [("a", 18, 36, 72)]
    assert len(unused_dirs) == 15
    assert not any(
        directory in file for directory in unused_dirs for file in stats_df.inputFiles()
    )


def test_reader_sees_new_commits_without_relisting_manifests(spark, tmp_path):
    writer, reader = (TableStore(spark, str(tmp_path), {}) for _ in range(2))
    writer.upsert({}, "first")
    assert reader.applied_loads() == ["first"]
    with patch.object(filesystem, "last_match", side_effect=AssertionError):
        writer.upsert({}, "second", facts={"size": 1})
        writer.upsert({}, "third")
        assert reader.applied_loads() == ["first", "second", "third"]
        assert reader.facts() == {"size": 1}


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.publish_small_file(spark, f"{tmp_path}/manifest", "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_small_file(spark, f"{tmp_path}/manifest", "second")
    assert filesystem.read_small_file(spark, f"{tmp_path}/manifest") == "first"


WEEKS = [date(2024, 2, 26), date(2024, 3, 4), date(2024, 3, 11)]
FEED_ROWS = [
    (1, "a a", timestamp_at(0, -1)),
    (2, "a b", timestamp_at(0)),
    (2, "a b", timestamp_at(0)),
    (3, "b b b", timestamp_at(168)),
]
EXPECTED_ALL_WEEKS_STATS = {
    "a": (2, 3, 5, 1.5, 0.25, WEEKS[0], WEEKS[1]),
    "b": (2, 4, 10, 2.0, 1.0, WEEKS[1], WEEKS[2]),
}


def make_feed_df(spark, rows):
    return make_df(spark, rows, "para_id BIGINT, text STRING, received_at TIMESTAMP")


def test_weekly_loads_are_order_independent_and_idempotent(spark, tmp_path):
    table = WeeklyStatsTable(spark, str(tmp_path))
    assert table.load(make_feed_df(spark, FEED_ROWS[3:])) == WEEKS[2:]
    assert table.load(make_feed_df(spark, FEED_ROWS)) == WEEKS[:2]
    mtimes_before = snapshot_mtimes(tmp_path)
    unreadable_df = make_feed_df(spark, FEED_ROWS).withColumn(
        "text", raise_error("recount").cast("string")
    )
    assert table.load(unreadable_df) == []
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_by_key(table.read()) == EXPECTED_ALL_WEEKS_STATS


@pytest.mark.parametrize(
    "replay",
    [
        [FEED_ROWS[1], (4, "friday", timestamp_at(96))],
        [(4, "friday", timestamp_at(96))],
    ],
)
def test_replayed_week_with_changed_data_is_rejected(spark, tmp_path, replay):
    table = WeeklyStatsTable(spark, str(tmp_path))
    table.load(make_feed_df(spark, FEED_ROWS[1:3]))
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(ChangedLoadError, match="2024-03-04"):
        table.load(make_feed_df(spark, [*replay, FEED_ROWS[3]]))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_week_is_not_loaded_until_closed(spark, tmp_path):
    table = WeeklyStatsTable(spark, str(tmp_path))
    feed_df = make_feed_df(spark, FEED_ROWS)
    assert table.load(feed_df, closed_before=date(2024, 3, 17)) == WEEKS[:2]
    assert table.load(feed_df, closed_before=date(2024, 3, 18)) == WEEKS[2:]
    assert collect_by_key(table.read()) == EXPECTED_ALL_WEEKS_STATS


def test_week_filter_is_pushed_down_to_scan(spark, tmp_path):
    make_feed_df(spark, FEED_ROWS).write.parquet(f"{tmp_path}/feed")
    filtered_df = spark.read.parquet(f"{tmp_path}/feed").filter(
        received_in_weeks(WEEKS[::2])
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(received_at" in get_physical_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df.select("para_id")) == [(1,), (3,)]


def test_crash_during_load_preserves_last_committed_state(spark, tmp_path):
    with crash_before_commit(number=2), pytest.raises(SimulatedCrash):
        WeeklyStatsTable(spark, str(tmp_path)).load(make_feed_df(spark, FEED_ROWS))
    recovered_table = WeeklyStatsTable(spark, str(tmp_path))
    assert recovered_table.applied_loads() == WEEKS[:1]
    assert collect_by_key(recovered_table.read()) == {
        "a": (1, 2, 4, 2.0, 0.0, WEEKS[0], WEEKS[0])
    }
    assert recovered_table.load(make_feed_df(spark, FEED_ROWS)) == WEEKS[1:]
    assert collect_by_key(recovered_table.read()) == EXPECTED_ALL_WEEKS_STATS


EDIT_BATCHES = [
    [
        (1, 0, False, "first rewrite", timestamp_at(1), timestamp_at(1)),
        (2, 1, True, "ignored", timestamp_at(1), timestamp_at(1)),
    ],
    [
        (3, 0, True, None, timestamp_at(2), timestamp_at(2)),
        (4, 9, False, "added kept", timestamp_at(2), timestamp_at(2)),
    ],
    [(5, 0, False, "last last kept", timestamp_at(2), timestamp_at(0))],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_edits_are_order_independent_and_idempotent(spark, tmp_path, order):
    paragraphs_df = make_texts_df(
        spark, ["old old kept", "withdrawn kept", "kept kept"]
    )
    table = EditableStatsTable(spark, str(tmp_path))
    table.create(paragraphs_df)
    schema = schemas.INPUT_TABLES["paragraph_edits"]
    batch_dfs = [make_df(spark, EDIT_BATCHES[n], schema) for n in order]
    # Alter the unedited paragraph so that recounting it would introduce unexpected words.
    altered_text = when(col("para_id") == 2, "never counted").otherwise(col("text"))
    for batch_df in batch_dfs:
        table.apply_edits(batch_df, paragraphs_df.withColumn("text", altered_text))
    table.create(paragraphs_df)
    assert not table.apply_edits(batch_dfs[0], paragraphs_df)
    assert collect_by_key(table.read()) == reference_word_stats(
        ["last last kept", "kept kept", "added kept"]
    )


def test_source_partitions_are_read_and_replaced_independently(spark, tmp_path):
    rows = [("s", "old shared"), ("", "empty shared"), (None, "null shared")]
    summaries = SourceSummaries(spark, str(tmp_path))
    summaries.add(make_df(spark, rows, "source STRING, text STRING"))
    summaries.replace("s", make_texts_df(spark, ["new shared shared"]))
    summaries.replace("", make_texts_df(spark, []))

    assert collect_sorted_rows(summaries.read(["s"])) == [
        ("s", "new", 1, 1, 1),
        ("s", "shared", 1, 2, 4),
    ]
    assert collect_by_key(
        merge_summaries(summaries.read([None, ""]))
    ) == reference_word_stats(["null shared"])
    merged_stats = collect_by_key(merge_summaries(summaries.read()))
    assert merged_stats == reference_word_stats(["new shared shared", "null shared"])
    assert "PartitionFilters: []" not in get_physical_plan(summaries.read(["s"]))
