"""The topic model is transferred once per group of blocks and is independent of block size."""

import numpy as np
import pyarrow as pa
import pytest

from corpus_stats.models.topics import fit_topic_model
from tests.helpers import make_texts_df
from tests.shuffles import shuffles
from tests.test_models import generate_topic_texts


def collect_values_by_key(df):
    return {row[:2]: row[2] for row in df.collect()}


def test_iteration_avoids_per_word_shuffle(spark, tmp_path):
    paragraphs = make_texts_df(
        spark, [" ".join(f"w{n}" for n in range(3000))] * 6
    ).repartition(6)
    shuffled_row_counts = []
    for iterations in 1, 3:
        with shuffles(spark, tmp_path / str(iterations)) as shuffle_metrics:
            fit_topic_model(paragraphs, topics=2, iterations=iterations)
        shuffled_row_counts.append(shuffle_metrics.rows)
    assert 0 < shuffled_row_counts[1] - shuffled_row_counts[0] < 300


def test_topics_are_independent_of_block_size(spark):
    paragraphs = make_texts_df(
        spark, [*generate_topic_texts(60, 3)[0], "alone " * 900, None]
    )
    large_block_model, small_block_model = (
        fit_topic_model(paragraphs, 3, 3, tokens_per_block=size)
        for size in (10_000, 50)
    )
    for expected_df, actual_df in zip(large_block_model, small_block_model):
        assert collect_values_by_key(actual_df) == pytest.approx(
            collect_values_by_key(expected_df), rel=1e-3
        )
