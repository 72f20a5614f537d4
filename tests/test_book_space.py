"""Tiled book matrix products match dense products and keep shuffle volume low."""

import numpy as np
import pytest

from corpus_stats.models.book_clusters import cluster_books
from corpus_stats.models.latent_axes import compute_word_vectors
from corpus_stats.sources.tables import read_table
from tests.shuffles import shuffles
from tests.test_models import make_books_df

LARGE_VOCAB_BOOKS = [
    " ".join(f"b{book}w{n}" for n in range(2000)) + " all" * book for book in range(12)
]
NUM_WORDS = 12 * 2000


def test_compute_word_vectors_does_not_shuffle_vocabulary_every_iteration(
    spark, tmp_path
):
    with shuffles(spark, tmp_path / "log") as shuffle_metrics:
        _, singular_values = compute_word_vectors(
            make_books_df(spark, LARGE_VOCAB_BOOKS)
        )
    assert len(singular_values) == 10
    assert 0 < shuffle_metrics.rows < 6 * NUM_WORDS


def test_clustering_shuffles_centroids_only_for_word_lookup(spark, tmp_path):
    with shuffles(spark, tmp_path / "log") as shuffle_metrics:
        assignments_df, _ = cluster_books(make_books_df(spark, LARGE_VOCAB_BOOKS))
    assert {row.cluster_no for row in assignments_df.collect()} == set(range(8))
    assert 0 < shuffle_metrics.rows < 6 * NUM_WORDS


def test_clustering_does_not_shuffle_one_row_per_book_word_pair(
    spark, tmp_path, without_broadcasts
):
    texts = [" ".join(f"w{n}" for n in range(book, book + 1000)) for book in range(200)]
    num_nonzeros = 200 * 1000
    with shuffles(spark, tmp_path / "log") as shuffle_metrics:
        assignments_df, _ = cluster_books(make_books_df(spark, texts), clusters=2)
    assert assignments_df.count() == 200
    assert 0 < shuffle_metrics.rows < num_nonzeros / 2
    assert shuffle_metrics.bytes < 15 * num_nonzeros
