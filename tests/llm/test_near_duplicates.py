"""Tests for near-duplicate detection against an all-pairs connected components reference."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from corpus_stats.llm import linking, near_duplicates, queries
from corpus_stats.llm.linking import link_within_groups
from corpus_stats.llm.minhash import JaccardSimilarity
from corpus_stats.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import collect_by_key, collect_sorted_rows, read_table_rows
from tests.llm.corpora import documents, sort_rows, random_text, random_words

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        n: (len(shingles[n]), min(components[n]), min(components[n]) == n)
        for n in shingles
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = word
    return " ".join(words)


def test_threshold_transitive_links_short_texts_and_whitespace(spark):
    rng = random.Random(1)
    a, b, c, long_doc_words = (
        random_words(rng, count) for count in (104, 104, 200, 150_000)
    )
    rows = [
        (1, " ".join(a)),
        (2, " ".join(a[:79])),
        (3, " ".join(b)),
        (4, " ".join(b[:78])),
        *((20 - n, " ".join(c[10 * n :][:100])) for n in range(10)),
        (30, "One two"),
        (31, "\x0b ONE\t\r\ntwo\x0c"),
        (32, "one\xa0two"),
        (33, "É"),
        (34, "é"),
        (35, None),
        (36, ""),
        (37, " \n"),
        (38, "la " * 50),
        (39, "la " * 5),
        (40, "la " * 4),
        (41, " ".join(long_doc_words)),
        (42, apply_random_edits(rng, long_doc_words, 100)),
    ]
    actual = collect_by_key(
        find_near_duplicates(documents(spark, rows)).select(RESULT_COLUMNS)
    )
    assert [actual[n][1] for n in (2, 4, 20, 31, 34, 36, 39, 42)] == [
        1,
        4,
        11,
        30,
        34,
        36,
        38,
        41,
    ]
    assert actual == reference_near_duplicates(rows)


@pytest.mark.parametrize("tile_size", [512, 6])
def test_large_loosely_connected_clusters_match_reference(
    spark, without_broadcasts, tile_size
):
    rng = random.Random(2)
    original = random_words(rng, 120)
    passage = random_text(rng, 90)
    texts = [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(90)]
    texts += [f"{passage} {random_text(rng, rng.randint(10, 40))}" for _ in range(60)]
    texts += [random_text(rng, 30)] * 70
    rows = list(zip(rng.sample(range(10**15), len(texts)), texts))
    result_df = find_near_duplicates(documents(spark, rows), tile_size=tile_size)
    assert collect_by_key(
        result_df.select(RESULT_COLUMNS)
    ) == reference_near_duplicates(rows)


def test_templated_texts_match_reference_with_bounded_replication(spark):
    rng = random.Random(6)
    template = [random_words(rng, 2 if n % 10 == 5 else 1) for n in range(200)]
    rows = [(n, " ".join(map(rng.choice, template))) for n in range(150)]
    with patch.object(linking, "_links_in_cells", wraps=linking._links_in_cells) as spy:
        result_df = find_near_duplicates(documents(spark, rows), tile_size=4)
    assert collect_by_key(
        result_df.select(RESULT_COLUMNS)
    ) == reference_near_duplicates(rows)
    passes = [
        (dict(call.args[0].dtypes)["payload"], call.args[0])
        for call in spy.call_args_list
    ]
    assert sum(
        cells_df.count()
        for payload_type, cells_df in passes
        if payload_type == "string"
    ) <= 3 * len(rows)
    assert sum(payload_type.startswith("struct") for payload_type, _ in passes) == 2


def test_shared_passage_does_not_create_oversized_candidate_groups(spark):
    rng = random.Random(5)
    passage = random_text(rng, 100)
    rows = [(n, f"{passage} {random_text(rng, 50)}") for n in range(400)]
    rows.append((400, f"{rows[7][1]} and more"))
    with patch.object(
        near_duplicates, "link_within_groups", wraps=link_within_groups
    ) as spy:
        result_df = find_near_duplicates(documents(spark, rows), tile_size=4)
    assert collect_sorted_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(400, 7)]
    group_sizes_df = spy.call_args_list[0].args[0].groupBy("group").count()
    assert group_sizes_df.filter("count > 4").isEmpty()


def test_minhash_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    rng = random.Random(3)
    similarity = JaccardSimilarity()
    for _ in range(300):
        words = random_words(rng, 204)
        texts = pa.array(" ".join(words[:count]) for count in (204, 154, 44))
        signatures = similarity.signatures(texts)
        full_bands, prefix_bands, _ = signatures.field("bands").to_pylist()
        assert np.equal(full_bands, prefix_bands).any()
        assert similarity.alike_by_sketch(signatures.field("sketch"))[0].tolist() == [
            True,
            True,
            False,
        ]


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    text_a = random_text(rng, 54)
    text_b = random_text(rng, 54)
    text_c = random_text(rng, 54)
    docs = documents(
        spark, [(None, text_a), (7, text_a), (7, text_a), (7, text_b), (None, text_c)]
    )
    expected = [(None, 50, 7, False), (None, 50, None, True), *[(7, 50, 7, True)] * 3]
    assert collect_sorted_rows(
        find_near_duplicates(docs).select(RESULT_COLUMNS)
    ) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_deduped = [(7, text_a), (7, text_b), (None, text_c)]
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        expected_deduped
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_report_on_generated_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_by_key(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_near_duplicates(rows)
