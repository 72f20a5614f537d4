"""Tests for closed frequent word sets against hand-computed values and two Python references."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from corpus_stats.operators.word_sets import mine_closed_word_sets
from corpus_stats.queries.associations import frequent_word_sets
from tests.helpers import collect_by_key, plain_words, read_table_rows, make_texts_df


def closed_sets_by_paragraph_intersection(texts, min_count):
    """Find closed frequent itemsets by intersecting the paragraphs' word sets."""
    baskets, closed_sets = [frozenset(plain_words(text)) for text in texts], set()
    for basket in baskets:
        closed_sets |= {basket} | {basket & other for other in closed_sets}
    counts = {
        itemset: sum(itemset <= basket for basket in baskets)
        for itemset in closed_sets
        if len(itemset) > 1
    }
    return {
        " ".join(sorted(itemset)): count
        for itemset, count in counts.items()
        if count >= min_count
    }


def closed_sets_by_word_intersection(texts, min_count):
    """Find closed frequent itemsets by intersecting per-word bitsets of paragraph indices."""
    word_bitsets = defaultdict(int)
    for index, text in enumerate(texts):
        for word in plain_words(text):
            word_bitsets[word] |= 1 << index
    word_bitsets = {
        word: bits
        for word, bits in word_bitsets.items()
        if bits.bit_count() >= min_count
    }
    tidsets = set()
    for bits in word_bitsets.values():
        tidsets |= {bits} | {
            intersection
            for other in tidsets
            if (intersection := other & bits).bit_count() >= min_count
        }
    closed_sets = {}
    for tidset in tidsets:
        itemset = sorted(
            word for word, bits in word_bitsets.items() if bits & tidset == tidset
        )
        support = tidset.bit_count()
        max_word_support = max(word_bitsets[word].bit_count() for word in itemset)
        if len(itemset) > 1:
            closed_sets[" ".join(itemset)] = (
                len(itemset),
                support,
                support / max_word_support,
            )
    return closed_sets


def test_closed_sets_match_hand_computed_values(spark):
    texts = ["b a A", "a, b", "a b 𝔠 ｃ", "ｃ 𝔠 b a", "a", "x y", None, "", "?", "..."]
    actual_df = mine_closed_word_sets(
        make_texts_df(spark, texts), min_count=1, min_share=Fraction(1, 9)
    )
    assert collect_by_key(actual_df) == {"a b": (2, 4, 0.8), "a b ｃ 𝔠": (4, 2, 0.4)}


def test_long_boilerplate_line_yields_one_closed_set(spark):
    line = " ".join(f"w{n:03}" for n in range(300))
    texts = [f"{line} page{n}" for n in range(12)] + ["w000 w299"] * 3
    assert collect_by_key(mine_closed_word_sets(make_texts_df(spark, texts))) == {
        line: (300, 12, 0.8),
        "w000 w299": (2, 15, 1.0),
    }


def test_chunked_counting_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        " ".join(["always", *rng.sample("abcdefgh", rng.randrange(5))])
        for _ in range(150)
    ]
    actual_df = mine_closed_word_sets(
        make_texts_df(spark, texts), min_count=3, piece_items=120
    )
    assert collect_by_key(actual_df.select("words", "doc_count")) == {
        words: (count,)
        for words, count in closed_sets_by_paragraph_intersection(texts, 3).items()
    }


def test_frequent_word_sets_query_matches_brute_force(spark, data_dir):
    texts = {
        row["para_id"]: row["text"] for row in read_table_rows(data_dir, "paragraphs")
    }
    expected = closed_sets_by_word_intersection(
        texts.values(), max(10, math.ceil(len(texts) / 200))
    )
    assert collect_by_key(frequent_word_sets(spark, data_dir)) == expected


def test_zero_min_count_is_rejected(spark):
    with pytest.raises(ValueError, match="positive"):
        mine_closed_word_sets(make_texts_df(spark, []), min_count=0)
