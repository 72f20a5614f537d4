"""Tests for book segmentation against hand-computed values and a pure-Python reference."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from corpus_stats.operators.sections import label_sections, summarize_sections
from tests.helpers import make_df, plain_words

PARAGRAPHS_SCHEMA = "book_id BIGINT, line_no BIGINT, para_id BIGINT, text STRING"


def collect_sections(spark, rows, **options):
    labelled_df = label_sections(make_df(spark, rows, PARAGRAPHS_SCHEMA), **options)
    return sorted(map(tuple, summarize_sections(labelled_df).collect()))


def reference_sections(rows, block_size):
    tokenized_rows = sorted(
        (*row[:3], plain_words(row[3])) for row in rows if plain_words(row[3])
    )
    doc_freqs = Counter(word for row in tokenized_rows for word in set(row[3]))

    def compute_normalized_tf_idf(paragraphs):
        counts = Counter(word for row in paragraphs for word in row[3])
        weights = {
            w: n * (1 + math.log(len(tokenized_rows) / doc_freqs[w]))
            for w, n in counts.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    for book_id, group in groupby(tokenized_rows, lambda row: row[0]):
        book, cohesions = list(group), {}
        for gap in range(block_size, len(book) - block_size + 1):
            left, right = compute_normalized_tf_idf(
                book[gap - block_size : gap]
            ), compute_normalized_tf_idf(book[gap : gap + block_size])
            cohesions[gap] = sum(
                weight * right.get(word, 0) for word, weight in left.items()
            )
        rounded_scores = {
            gap: round(cohesion, 9) for gap, cohesion in cohesions.items()
        }
        boundaries = [
            gap
            for gap, score in rounded_scores.items()
            if score < round(sum(cohesions.values()) / len(cohesions), 9)
            if gap
            == min(
                (other for other in rounded_scores if abs(other - gap) <= block_size),
                key=rounded_scores.get,
            )
        ]
        for section_no, (start, end) in enumerate(
            pairwise([0, *boundaries, len(book)]), 1
        ):
            cohesion = pytest.approx(cohesions[start]) if start else None
            yield book_id, section_no, book[start][1], book[end - 1][
                1
            ], end - start, cohesion


def test_section_boundaries_match_hand_computed_values(spark):
    books = {
        1: ["Sea, ship"] * 6 + [None, "", "--"] + ["farm cow"] * 7,
        # Three consecutive gaps have zero cohesion; only the first becomes a boundary.
        2: ["a"] * 6 + ["b", "c"] + ["d"] * 6,
        3: ["all the same"] * 14,
        4: ["too short", "to cut"],
        # A single gap's cohesion equals the mean, so it is not a boundary.
        5: ["x"] * 5 + ["y"] * 5,
        6: [None, "?"],
    }
    rows = [
        (book_id, line_no, 100 * book_id + line_no, text)
        for book_id, texts in books.items()
        for line_no, text in enumerate(texts, 1)
    ]
    assert collect_sections(spark, rows) == [
        (1, 1, 1, 6, 6, None),
        (1, 2, 10, 16, 7, 0.0),
        (2, 1, 1, 6, 6, None),
        (2, 2, 7, 14, 8, 0.0),
        (3, 1, 1, 14, 14, None),
        (4, 1, 1, 2, 2, None),
        (5, 1, 1, 10, 10, None),
    ]


@pytest.mark.parametrize(("block", "stretch"), [(5, 3), (2, 16)])
def test_skewed_book_with_duplicate_line_numbers_matches_reference_across_chunk_sizes(
    spark, block, stretch
):
    rng = random.Random(block)
    rows = [
        (rng.choice([-7, 1, 1, 1, 2**40]), n // 40, n, " ".join(words))
        for n in range(400)
        for words in [
            [f"w{n // 30 + rng.randrange(6)}" for _ in range(rng.randrange(6))]
        ]
    ]
    rng.shuffle(rows)
    expected = list(reference_sections(rows, block))
    assert len(expected) > 15
    assert collect_sections(spark, rows, block=block, stretch=stretch) == expected


def test_zero_block_size_is_rejected(spark):
    with pytest.raises(ValueError, match="positive"):
        label_sections(make_df(spark, [], PARAGRAPHS_SCHEMA), block=0)
