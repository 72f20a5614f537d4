"""Test weighted PageRank against dense power iteration and check shuffle cost per iteration."""

import numpy as np
import pytest

from corpus_stats.operators.graph import weighted_pagerank
from tests.helpers import collect_by_key, make_texts_df
from tests.shuffles import shuffles
from tests.test_word_pairs import reference_pair_counts, random_texts


@pytest.mark.parametrize(
    "texts", [["a b"], [*random_texts(30, 9, 41), "alone alone", None]]
)
def test_pagerank_with_small_tiles_matches_dense_power_iteration(spark, texts):
    pair_counts = reference_pair_counts(texts, 1)
    words = sorted(set().union(*pair_counts))
    weights = np.array(
        [[pair_counts[a, b] + pair_counts[b, a] for a in words] for b in words]
    )
    strengths, scores = weights.sum(axis=0), np.full(len(words), 1 / len(words))
    for _ in range(3):
        scores = 0.15 / len(words) + 0.85 * weights @ (scores / strengths)
    actual = collect_by_key(
        weighted_pagerank(make_texts_df(spark, texts), iterations=3, links_per_tile=16)
    )
    assert actual == {
        word: pytest.approx(row) for word, row in zip(words, zip(strengths, scores))
    }


def test_pagerank_iteration_does_not_shuffle_one_row_per_word(spark, tmp_path):
    paragraphs_df = make_texts_df(spark, random_texts(100, 100, 3000))
    shuffle_row_counts = []
    for iterations in 1, 3:
        with shuffles(spark, tmp_path / str(iterations)) as shuffle_metrics:
            weighted_pagerank(paragraphs_df, iterations).collect()
        shuffle_row_counts.append(shuffle_metrics.rows)
    assert 0 < shuffle_row_counts[1] - shuffle_row_counts[0] < 300
