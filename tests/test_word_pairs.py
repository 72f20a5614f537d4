"""Tests for word co-occurrence counts: agreement with a Python reference, and shuffle volume."""

import random
from collections import Counter

import pytest

from corpus_stats.operators.associations import cooccurrence_lift
from corpus_stats.operators.word_pairs import CooccurrenceCounts
from tests.helpers import plain_words, collect_sorted_rows, make_texts_df
from tests.shuffles import shuffles


def random_texts(num_texts, words_per_text, vocab_size):
    rng = random.Random(6)
    return [
        " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(words_per_text))
        for _ in range(num_texts)
    ]


def reference_pair_counts(texts, max_distance):
    return Counter(
        tuple(sorted(pair, key=str.encode))
        for words in map(plain_words, texts)
        for distance in range(1, max_distance + 1)
        for pair in zip(words, words[distance:])
        if pair[0] != pair[1]
    )


def test_pair_counting_avoids_per_pair_shuffle(spark, tmp_path):
    texts = random_texts(600, 100, 500)
    pair_counts = reference_pair_counts(texts, 5)
    with shuffles(spark, tmp_path / "log") as shuffle_metrics:
        actual = collect_sorted_rows(
            cooccurrence_lift(make_texts_df(spark, texts)).drop("lift")
        )
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 5
    )
    assert 0 < shuffle_metrics.rows < len(pair_counts) / 10


@pytest.mark.parametrize(
    "texts",
    [["a a a", "b", None], [*random_texts(30, 9, 20), "", "é z \U0001d44e ￥ z"]],
)
def test_small_blocks_count_every_pair_in_byte_order(spark, texts):
    pairs = CooccurrenceCounts(
        make_texts_df(spark, texts), reach=5, tokens_per_block=16
    ).table()
    actual = sorted(collect_sorted_rows(pairs.select("word_a", "word_b", "pair_count")))
    assert actual == sorted(
        (*pair, n) for pair, n in reference_pair_counts(texts, 5).items()
    )
