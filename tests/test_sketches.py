"""Tests that sketch and sampling estimates stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from corpus_stats.operators.sketches import CountMinSketch, frequent_words, sample_rows
from corpus_stats.queries import sketches
from corpus_stats.session import default_settings
from tests import odd_tables
from tests.helpers import (
    collect_by_key,
    get_physical_plan,
    reference_word_stats,
    plain_words,
    collect_sorted_rows,
    read_table_rows,
    make_texts_df,
)


def exact_word_counts(data_dir):
    rows = read_table_rows(data_dir, "paragraphs")
    return Counter(word for row in rows for word in plain_words(row["text"]))


def test_approx_vocabulary_size_is_within_tolerance_at_every_grain(spark, data_dir):
    words_by_group = defaultdict(set)
    for row in read_table_rows(data_dir, "paragraphs"):
        corpus = row["corpus"]
        day = row["received_at"].date()
        for word in plain_words(row["text"]):
            for group in (
                ("day", corpus, day),
                ("corpus", corpus, None),
                ("all", None, None),
            ):
                words_by_group[group].add(word)
    estimates = sketches.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(words_by_group.keys())
    for row in estimates:
        assert row.distinct_words == pytest.approx(
            len(words_by_group[row[:3]]), rel=0.05, abs=3
        )


def assert_frequent_words(actual, exact_counts, share, error):
    num_tokens = exact_counts.total()
    assert actual.keys() >= {
        word for word, count in exact_counts.items() if count > share * num_tokens
    }
    for word, (estimate, token_total) in actual.items():
        assert token_total == num_tokens
        assert (
            (share - error) * num_tokens
            <= estimate
            <= exact_counts[word]
            <= estimate + error * num_tokens
        )


def test_approx_frequent_words_stay_within_error_bounds(spark, data_dir):
    actual = collect_by_key(sketches.approx_frequent_words(spark, data_dir))
    assert_frequent_words(
        actual, exact_word_counts(data_dir), share=0.001, error=0.0001
    )


def test_frequent_words_stay_within_error_bounds_when_summaries_overflow(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.3))}" for _ in range(30_000)]
    texts = [" ".join(words[start : start + 30]) for start in range(0, len(words), 30)]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = collect_by_key(
            frequent_words(make_texts_df(spark, texts), share=0.03, error=0.02)
        )
    assert actual["w1"][0] < words.count("w1")
    assert_frequent_words(actual, Counter(words), share=0.03, error=0.02)


def test_approx_word_lookup_never_underestimates_and_rarely_exceeds_error_bound(
    spark, data_dir
):
    exact_counts = exact_word_counts(data_dir)
    search_terms = {
        w
        for row in read_table_rows(data_dir, "searches")
        for w in plain_words(row["phrase"])
    }
    actual = collect_by_key(sketches.approx_word_lookup(spark, data_dir))
    assert actual.keys() == search_terms
    assert all(
        token_total == exact_counts.total() for _, token_total in actual.values()
    )
    errors = [estimate - exact_counts[word] for word, (estimate, _) in actual.items()]
    assert all(error >= 0 for error in errors)
    assert sum(
        error > 0.00002 * exact_counts.total() for error in errors
    ) <= 0.01 * len(actual)


def test_count_min_sketch_is_fixed_size_and_mergeable(spark):
    sketch = CountMinSketch(depth=3, width=16)
    texts = [f"w{n} w{n % 7}" for n in range(300)]
    first_df, second_df, full_df = (
        sketch.build(make_texts_df(spark, subset))
        for subset in (texts[:100], texts[100:], texts)
    )
    assert collect_sorted_rows(
        sketch.merge(first_df.union(second_df))
    ) == collect_sorted_rows(full_df)
    assert full_df.count() == 3 * 16


def test_count_min_sketch_is_built_without_shuffling_words(spark):
    plan = get_physical_plan(
        CountMinSketch().build(make_texts_df(spark, ["a b", "b", "c"]))
    )
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(layer" in exchanges[0]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return collect_sorted_rows(
            sample_rows(
                spark.range(5000, numPartitions=num_partitions), ["id"], 0.1, seed
            )
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    num_rows = 10_000
    duplicate_rows = [(1, 1, 1, None, "a a", None, odd_tables.MONDAY)] * num_rows
    data_dir = odd_tables.write(tmp_path, {"paragraphs": duplicate_rows})
    sample_size, *stats = collect_by_key(sketches.sampled_word_stats(spark, data_dir))[
        "a"
    ]
    assert sample_size == pytest.approx(num_rows / 10, abs=1.5 * math.sqrt(num_rows))
    assert stats == [sample_size, 2 * sample_size, 4 * sample_size, 2.0, 0.0]


def test_ten_percent_sample_estimates_common_words_within_error_bound(spark, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(12)) for _ in range(5000)]
    rows = [
        (n, 1, n, None, text, None, odd_tables.MONDAY) for n, text in enumerate(texts)
    ]
    data_dir = odd_tables.write(tmp_path, {"paragraphs": rows})
    actual = collect_by_key(sketches.sampled_word_stats(spark, data_dir))
    exact_stats = reference_word_stats(texts)
    within_bound = [
        max(
            abs(10 * actual[word][1] - num_paragraphs),
            abs(10 * actual[word][2] - total),
        )
        <= 12 * math.sqrt(sum_squares)
        for word, (num_paragraphs, total, sum_squares, *_) in exact_stats.items()
    ]
    assert sum(within_bound) >= 0.95 * len(exact_stats)


def test_full_sample_counts_every_row_and_word(spark, data_dir):
    actual = collect_by_key(sketches.sampled_word_stats(spark, data_dir, fraction=1.0))
    num_rows = len(read_table_rows(data_dir, "paragraphs"))
    expected = {
        word: (num_rows, total) for word, total in exact_word_counts(data_dir).items()
    }
    assert {word: (stats[0], stats[2]) for word, stats in actual.items()} == expected
