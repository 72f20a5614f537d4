"""Tests for repeated passage removal and the run-length index against brute-force references."""

import hashlib
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_stats.llm import buckets, queries
from corpus_stats.llm.batches import flatten_bytes
from corpus_stats.llm.repeated_passages import remove_repeated_passages
from corpus_stats.llm.run_length_index import RunLengthIndex
from corpus_stats.llm.segments import CHUNK_BYTES
from tests.helpers import collect_by_key, collect_sorted_rows, read_table_rows
from tests.llm.corpora import documents, sort_rows, random_text


def reference_repeated_passages(rows, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", removed_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removed_mask) if not is_removed),
        )
    return results


def flatten_collections(collections):
    strings = [string for collection in collections for string in collection]
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    collection_ids = [
        index for index, collection in enumerate(collections) for _ in collection
    ]
    return data, np.diff(offsets), np.array(collection_ids)


BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(BYTE_STRING_LISTS, BYTE_STRING_LISTS), min_size=1, max_size=3),
    st.integers(1, 45),
)
def test_matching_statistics_returns_longest_matches_within_each_collection(
    pairs, max_length
):
    indexed_collections, query_collections = zip(*pairs)
    expected = [
        max(
            n
            for n in range(min(max_length, len(pattern) - start) + 1)
            if any(pattern[start : start + n] in string for string in strings)
        )
        for strings, patterns in pairs
        for pattern in patterns
        for start in range(len(pattern))
    ]
    index = RunLengthIndex(*flatten_collections(indexed_collections))
    assert (
        index.matching_statistics(
            *flatten_collections(query_collections), max_length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("shortest", [0, 100])
def test_match_lengths_are_exact_beyond_block_size(shortest):
    text = random_text(random.Random(8), 70, "ab").encode()
    strings = [text[:300] + b"x", b"y" + text[100:]]
    patterns = [
        text,
        text[20:290],
        text[:150] + b"!" + text[150:],
        b"y" + text[100:299],
    ]
    expected = np.array(
        [
            sum(
                any(window[:n] in string for string in strings)
                for n in range(1, len(window) + 1)
            )
            for pattern in patterns
            for window in (
                pattern[start : start + 250] for start in range(len(pattern))
            )
        ]
    )
    index = RunLengthIndex(*flatten_collections([strings]))
    actual = index.matching_statistics(*flatten_collections([patterns]), 250, shortest)
    assert (actual == expected)[expected >= shortest].all() and (
        actual <= expected
    ).all()


def test_duplicate_texts_do_not_increase_index_run_count():
    text = random_text(random.Random(1), 40).encode()
    assert (
        RunLengthIndex(*flatten_collections([[text] * 50])).runs
        == RunLengthIndex(*flatten_collections([[text]])).runs
    )


def test_removes_only_later_occurrences_of_at_least_100_bytes(spark):
    rng = random.Random(2)
    passage = random_text(rng, 30)[:100]
    short_passage = random_text(rng, 30)[:99]
    rows = [
        (5, f"<{passage}>{short_passage}."),
        (-3, f"[{passage}]{short_passage}!"),
        (6, passage[:60]),
        (7, passage[60:]),
        (8, "x" * 101),
        (9, "y" * 100),
        (10, "é" * 80),
        (11, None),
        (12, ""),
        (13, random_text(rng, 60_000) + passage + "ab" * 40_000),
    ]
    actual = collect_by_key(remove_repeated_passages(documents(spark, rows)))
    assert actual[5] == (202, [(1, 101)], f"<>{short_passage}.".encode())
    assert actual[8] == (101, [(1, 101)], b"x")
    assert actual == reference_repeated_passages(rows, 100)


@pytest.mark.parametrize(("min_bytes", "max_rivals"), [(100, 16), (24, 1), (6, 3)])
def test_shared_and_edited_fragments_match_reference(spark, min_bytes, max_rivals):
    rng = random.Random(min_bytes)
    boilerplate = [random_text(rng, rng.randint(2, 40), "abñ") for _ in range(12)]

    def make_fragment():
        text = rng.choice(
            [
                *boilerplate,
                boilerplate[0],
                random_text(rng, 1, "ab") * rng.randint(1, 40),
            ]
        )
        offset = rng.randrange(len(text))
        return (
            text[:offset]
            + rng.choice(["", "", "#"])
            + text[offset:]
            + random_text(rng, rng.randint(0, 2))
        )

    ids = rng.sample(range(10**12), 300)
    rows = [
        (doc_id, "".join(make_fragment() for _ in range(rng.randint(0, 5))))
        for doc_id in ids
    ]
    docs = documents(spark, rows).repartition(5)
    actual = collect_by_key(remove_repeated_passages(docs, min_bytes, max_rivals))
    assert actual == reference_repeated_passages(rows, min_bytes)


def test_detects_repeats_across_chunk_boundaries(spark):
    rng = random.Random(5)
    text = random_text(rng, 50_000)
    boundary_passages = [
        text[start : start + 100] for start in (CHUNK_BYTES - 1, CHUNK_BYTES)
    ]
    rows = [
        (1, text[CHUNK_BYTES - 99 : CHUNK_BYTES + 1]),
        (2, text),
        *enumerate(boundary_passages, 3),
    ]
    rows.append((5, "=" * (3 * CHUNK_BYTES + 50)))
    assert collect_by_key(
        remove_repeated_passages(documents(spark, rows))
    ) == reference_repeated_passages(rows, 100)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(random.Random(3), 50)
    other_partition_df = documents(spark, [(4, text)])
    docs = (
        documents(spark, [(None, text), (4, text), (4, text)])
        .coalesce(1)
        .union(other_partition_df)
    )
    unchanged_row = 4, len(text), [], text.encode()
    expected = [
        unchanged_row,
        unchanged_row,
        unchanged_row,
        (None, len(text), [(0, len(text))], b""),
    ]
    assert collect_sorted_rows(remove_repeated_passages(docs)) == sort_rows(expected)


def test_shared_passage_is_kept_once_for_distinct_texts_with_same_id(spark):
    passage = random_text(random.Random(4), 50)
    result_df = remove_repeated_passages(
        documents(spark, [(1, passage + "1"), (1, passage + "2")])
    )
    assert sorted(len(row.kept) for row in result_df.collect()) == [1, len(passage) + 1]


def test_oversized_bucket_is_matched_in_batches(spark):
    rng = random.Random(6)
    passage = random_text(rng, 19)
    rows = [(n, f"{random_text(rng, n % 2)}{passage}") for n in range(400)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        with patch.object(buckets, "_HELD_BYTES", 3_000):
            actual = collect_by_key(remove_repeated_passages(documents(spark, rows)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == reference_repeated_passages(rows, 100)


def test_removes_nothing_when_index_reports_no_matches(spark):
    docs = documents(spark, enumerate([random_text(random.Random(7), 300)] * 5))
    with patch.object(
        RunLengthIndex, "matching_statistics", lambda _, data, *args: 0 * data
    ):
        actual = remove_repeated_passages(docs).collect()
    assert [row.spans for row in actual] == [[]] * 5


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_report_on_generated_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_by_key(queries.repeated_passages(spark, sample_dir)) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in reference_repeated_passages(
            rows, 100
        ).items()
    }
