"""Test exact deduplication against known results and SQL, and the persisted index across loads."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from corpus_stats.llm import queries
from corpus_stats.llm.exact_duplicates import (
    DigestIndex,
    digest_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_matches_sql
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, sort_rows


def collect_dedup_results(spark, rows, *options):
    result_df = find_exact_duplicates(documents(spark, rows), *options)
    return collect_sorted_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    )


@pytest.mark.parametrize("loads", [1, 3])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(
    spark, without_broadcasts, loads
):
    cases = [
        (1, "ab", 2, 4, False),
        (2, "a\v\fb", 2, 4, True),
        (3, "\ta\nb", 2, 4, False),
        (None, " ab\r", 2, 4, False),
        (4, "a\xa0b", 4, 1, True),
        (5, "AB", 5, 1, True),
        (6, None, 8, 3, False),
        (7, "", 8, 3, False),
        (8, " ", 8, 3, True),
        (9, "twice", 9, 2, True),
        (9, "twice", 9, 2, False),
        (None, "alone", None, 1, True),
        (10, "xy" * 10**6, 11, 2, False),
        (11, "x y" * 10**6, 11, 2, True),
        *((n, "hot", 100, 300, n == 100) for n in range(100, 400)),
    ]
    actual = collect_dedup_results(spark, [case[:2] for case in cases], None, loads)
    assert actual == sort_rows((doc_id, *expected) for doc_id, _, *expected in cases)


def test_index_persists_across_instances_and_replays_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    collect_dedup_results(
        spark, [(5, "old"), (6, "short")], DigestIndex(spark, path, buckets=3)
    )
    index = DigestIndex(spark, path)
    next_batch = [(7, "old"), (8, "sh ort"), (9, "new")]
    for _ in range(2):
        assert collect_dedup_results(spark, next_batch, index) == [
            (7, 5, 1, False),
            (8, 8, 1, True),
            (9, 9, 1, True),
        ]
        assert collect_sorted_rows(index.entries().select("doc_id")) == [
            (5,),
            (6,),
            (8,),
            (9,),
        ]
    assert collect_sorted_rows(index.keepers().select("doc_id")) == [(5,), (8,), (9,)]
    assert index.buckets == 3 and not spark.catalog.listTables(pattern="digest_index*")


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    digests_df = digest_documents(documents(spark, [(n, str(n)) for n in range(50)]))
    index.append(digests_df)
    plan = get_physical_plan(index.unseen(digests_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    index_side = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert not any("Exchange" in line for line in index_side) and "Python" not in plan
    for part_file in (tmp_path / "index").glob("part-*"):
        stored_digests = [
            row.digest for row in spark.read.parquet(str(part_file)).collect()
        ]
        assert stored_digests == sorted(stored_digests)


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, None),
    ]


def test_incremental_load_drops_duplicates_of_earlier_loads(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=2)

    def load_batch(rows):
        return collect_sorted_rows(
            drop_exact_duplicates(documents(spark, rows), index).select("doc_id")
        )

    assert load_batch([(1, "same text")]) == [(1,)]
    for _ in range(2):
        assert load_batch(
            [(2, "same  text"), (3, "new"), (4, "ne w"), (5, "n e w")]
        ) == [(5,)]


def test_compaction_writes_one_file_per_bucket_and_drops_superseded_entries(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start_id, separator in (0, ""), (100, " "):
        rows = [(start_id + n, f"text{separator}{n}") for n in range(20)]
        index.append(digest_documents(documents(spark, rows)))
    compacted = index.compact(str(tmp_path / "new"))
    assert collect_sorted_rows(compacted.entries().select("doc_id")) == [
        (n,) for n in range(100, 120)
    ]
    assert [len(list(tmp_path.glob(f"{name}/part-*"))) for name in ("old", "new")] == [
        4,
        2,
    ]


def test_report_matches_python_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé😀 \t\n\v\f\r\xa0", k=rng.randint(0, 6)))
        for _ in range(500)
    ]
    rows = list(zip(rng.sample(range(10**12), 501), [*texts, None]))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.exact_duplicates(spark, str(tmp_path))
    ) == sort_rows(
        (
            n,
            min(group)[1],
            len(group),
            n == min(group)[1],
            sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, n in group
    )


def test_report_matches_sql_reference(spark, data_dir):
    report_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(report_df, queries.EXACT_DUPLICATES_SQL, data_dir)
