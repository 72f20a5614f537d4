"""Tests for search, concordance and spelling against brute-force or hand-computed results."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_stats.operators.retrieval import concordance, search
from corpus_stats.operators.spelling import suggest_spellings
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    plain_words,
    collect_sorted_rows,
    make_texts_df,
)


def make_searches_df(spark, phrases):
    return make_df(spark, enumerate(phrases), "search_id BIGINT, phrase STRING")


def reference_search(texts, phrase):
    term_freqs = [Counter(plain_words(text)) for text in texts]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    scores = Counter()
    for word in set(plain_words(phrase)):
        postings = [(n, tf) for n, tf in enumerate(term_freqs) if word in tf]
        idf = math.log(
            1 + (len(term_freqs) - len(postings) + 0.5) / (len(postings) + 0.5)
        )
        for n, tf in postings:
            scores[n] += (
                idf * 2.2 * tf[word] / (tf[word] + 0.3 + 0.9 * tf.total() / mean_length)
            )
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))[:10]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for n, y in enumerate(b):
            row.append(min(prev_row[n] + (x != y), prev_row[n + 1] + 1, row[n] + 1))
    return row[-1]


def test_search_matches_brute_force_bm25(spark, without_broadcasts):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(
            f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(0, max_words))
        )

    texts = [generate_text(12) for _ in range(300)] + ["tied"] * 15 + [None]
    phrases = [generate_text(4) for _ in range(40)] + [
        "tied",
        "absent",
        "absent TIED w1",
        None,
    ]
    result_df = search(make_texts_df(spark, texts), make_searches_df(spark, phrases))
    assert re.findall(r"hashpartitioning\((\w+)", get_physical_plan(result_df)) == [
        "search_id"
    ]
    assert {row[:3]: row.score for row in result_df.collect()} == {
        (search_id, para_id, rank): pytest.approx(score)
        for search_id, phrase in enumerate(phrases)
        for rank, (para_id, score) in enumerate(reference_search(texts, phrase), 1)
    }


def test_concordance_returns_overlapping_matches_with_five_word_context(
    spark, without_broadcasts
):
    paragraphs_df = make_texts_df(
        spark, ["1 2 3 4 5 6 La, la la 7 8 9 10 11", "la", "end la", None]
    )
    searches_df = make_searches_df(spark, ["la LA", "end la", "end--la", "?", None])
    result_df = concordance(paragraphs_df, searches_df)
    assert "hashpartitioning" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [
        (0, 0, 6, "2 3 4 5 6", "la 7 8 9 10"),
        (0, 0, 7, "3 4 5 6 la", "7 8 9 10 11"),
        (1, 2, 0, "", ""),
        (2, 2, 0, "", ""),
    ]


def test_spelling_suggestions_match_all_pairs_comparison(spark):
    rng, counts = random.Random(2), {}
    # Generate synthetic words and misspellings.
    for length in [1, 2, 3, 4, 5, 6, 9, 22, 23, 24, 25, 26, 27, 60] * 2:
        word = "".join(rng.choices("ab😀", k=length))
        counts[word] = rng.choice([9, 10, 20, 100])
        for num_edits in [1, 2, 2, 2, 3]:
            typo = word
            for _ in range(num_edits):
                pos = rng.randint(0, len(typo))
                typo = (
                    typo[:pos] + rng.choice(["", "x"]) + typo[pos + rng.randint(0, 1) :]
                    or "x"
                )
            counts.setdefault(typo, rng.choice([1, 1, 2]))
    expected = {}
    for word, count in counts.items():
        candidates = (other for other in counts if counts[other] >= 10 * count)
        distance, _, suggestion = min(
            (
                (edit_distance(word, other), -counts[other], other)
                for other in candidates
            ),
            default=(3, 0, None),
        )
        if distance <= 2 and 2 * distance < len(word):
            expected[word] = (suggestion, distance, count, counts[suggestion])
    texts = [f"{word} " * count for word, count in counts.items()]
    assert collect_by_key(suggest_spellings(make_texts_df(spark, texts))) == expected
