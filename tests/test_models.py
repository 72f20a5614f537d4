"""Test models against dense single-machine references or synthetic data with known ground truth."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_stats.models.book_clusters import cluster_books
from corpus_stats.models.latent_axes import compute_word_vectors
from corpus_stats.models.mixture import fit_count_mixtures
from corpus_stats.models.naive_bayes import GenreModel
from corpus_stats.models.topics import fit_topic_model
from corpus_stats.operators.counting import word_totals
from tests.helpers import (
    collect_by_key,
    make_df,
    plain_words,
    read_table_rows,
    make_texts_df,
)


def make_books_df(spark, texts):
    return make_texts_df(spark, texts).withColumnRenamed("para_id", "book_id")


def generate_topic_texts(num_texts, num_topics):
    """Return texts that each mix common words with words from one topic, and their topic labels."""
    rng = random.Random(4)
    labels = [rng.randrange(num_topics) for _ in range(num_texts)]
    texts = [
        " ".join(
            f"common{rng.randrange(5)} theme{label}w{rng.randrange(20)}"
            for _ in range(15)
        )
        for label in labels
    ]
    return texts, labels


def build_dense_book_matrix(data_dir):
    counts = defaultdict(Counter)
    for row in read_table_rows(data_dir, "paragraphs"):
        for word in plain_words(row["text"]):
            counts[row["book_id"]][word] += 1
    books = sorted(counts)
    words = sorted(set().union(*counts.values()))
    matrix = np.array(
        [[counts[book][word] for word in words] for book in books], dtype=float
    )
    matrix = matrix.reshape(len(books), len(words))
    matrix *= 1 + np.log(len(books) / (matrix > 0).sum(axis=0))
    return books, words, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def reference_mixture_fit(counts):
    burst_weight = 0.1
    base_rate = counts.mean() / 2
    burst_rate = counts[counts > 0].mean()
    for _ in range(20):
        burst_log_score = (
            np.log(burst_weight) + counts * np.log(burst_rate) - burst_rate
        )
        base_log_score = (
            np.log(1 - burst_weight) + counts * np.log(base_rate) - base_rate
        )
        posterior = np.exp(
            burst_log_score - np.logaddexp(burst_log_score, base_log_score)
        )
        burst_weight = posterior.mean()
        base_rate, burst_rate = (
            max(np.average(counts, weights=w), 1e-9) for w in (1 - posterior, posterior)
        )
    return burst_weight, base_rate, burst_rate


def test_mixture_fit_handles_probability_underflow(spark):
    texts = ["once " + "always " * 5000] * 24 + ["once " * 50_000 + "always " * 5000]
    fits = collect_by_key(fit_count_mixtures(make_texts_df(spark, texts)))
    assert fits["once"] == pytest.approx((1 / 25, 1.0, 50_000.0))
    assert fits["always"] == pytest.approx((1.0, 1e-9, 5000.0))


def test_book_clusters_recover_ground_truth_topics(spark):
    texts, labels = generate_topic_texts(90, 3)
    assignments = collect_by_key(
        cluster_books(make_books_df(spark, texts), clusters=3).assignments
    )
    assert (
        len({(label, assignments[book][0]) for book, label in enumerate(labels)}) == 3
    )


def test_identical_books_leave_no_cluster_empty(spark):
    assignments = collect_by_key(
        cluster_books(make_books_df(spark, ["same text"] * 10 + [None])).assignments
    )
    assert assignments == {book: (book % 8, pytest.approx(1.0)) for book in range(10)}


def test_component_count_is_capped_at_matrix_rank(spark):
    _, singular_values = compute_word_vectors(
        make_books_df(spark, ["a b"] * 16 + ["c"] * 9 + ["c c"] * 16 + ["..."])
    )
    assert singular_values == pytest.approx([5.0, 4.0])


def test_recovers_small_singular_values_despite_dominant_component(spark):
    rare_counts = np.arange(1, 31) ** 2 // 30 + 1
    texts = [
        "x " * 50_000 + f"w{book} " * count for book, count in enumerate(rare_counts)
    ]
    matrix = np.column_stack(
        [np.full(30, 50_000), np.diag(rare_counts * (1 + np.log(30)))]
    )
    expected = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )
    _, singular_values = compute_word_vectors(make_books_df(spark, texts))
    assert singular_values == pytest.approx(expected[:10].tolist(), rel=0.02)


@pytest.mark.parametrize("repeats", [2_000, 200_000])
def test_two_near_duplicate_books_yield_two_orthonormal_components(spark, repeats):
    matrix = np.array([[repeats, 1], [repeats + 1, 1]])
    expected = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )
    vectors_df, singular_values = compute_word_vectors(
        make_books_df(spark, ["x " * n + "y" for n, _ in matrix])
    )
    components = np.array([row.vec for row in vectors_df.collect()])
    assert components.T @ components == pytest.approx(np.eye(2), abs=1e-9)
    assert singular_values == pytest.approx(expected.tolist(), rel=0.02, abs=0)


def test_genre_model_handles_high_cardinality_labels(spark):
    num_genres = 10_001
    texts = [f"w{n} w{n}" for n in range(num_genres)]
    book_words_df = word_totals(
        make_books_df(spark, [*texts, "w7 unseen", "unseen"]), by=["book_id"]
    )
    labels_df = make_df(
        spark, [(n, f"g{n}") for n in range(num_genres)], "book_id BIGINT, genre STRING"
    )
    predictions_df = GenreModel.train(book_words_df, labels_df).predict(book_words_df)
    expected = {n: (f"g{n}",) for n in range(num_genres)} | {
        num_genres: ("g7",),
        num_genres + 1: ("g0",),
    }
    assert collect_by_key(predictions_df.drop("log_score")) == expected


def test_smoothing_allows_predicting_small_genre_without_word_overlap(spark):
    book_words_df = word_totals(
        make_books_df(spark, ["a " * 99 + "b", "c", "b"]), by=["book_id"]
    )
    labels_df = make_df(
        spark, [(0, "long"), (1, "short")], "book_id BIGINT, genre STRING"
    )
    predictions = collect_by_key(
        GenreModel.train(book_words_df, labels_df).predict(book_words_df)
    )
    assert predictions[2] == ("short", pytest.approx(np.log(1 / 2 * 1 / 4)))


def test_genre_model_classifies_held_out_books(spark):
    texts, labels = generate_topic_texts(60, 3)
    book_words_df = word_totals(
        make_books_df(spark, [*texts, "unseen"]), by=["book_id"]
    )
    training_rows = [(book, str(label)) for book, label in enumerate(labels[:30])]
    model = GenreModel.train(
        book_words_df, make_df(spark, training_rows, "book_id BIGINT, genre STRING")
    )
    predictions = collect_by_key(model.predict(book_words_df))
    assert [int(predictions[book][0]) for book in range(30, 60)] == labels[30:]
    majority_label, num_books = min(
        Counter(labels[:30]).items(), key=lambda item: (-item[1], item[0])
    )
    assert predictions[60] == (
        str(majority_label),
        pytest.approx(np.log(num_books / 30)),
    )


def test_genre_model_returns_no_predictions_without_labelled_books(spark):
    book_words_df = word_totals(make_books_df(spark, ["a b"]), by=["book_id"])
    books_df = make_df(spark, [(0, None)], "book_id BIGINT, genre STRING")
    assert GenreModel.train(book_words_df, books_df).predict(book_words_df).isEmpty()


def test_topic_model_generalizes_to_held_out_paragraphs(spark):
    texts, labels = generate_topic_texts(400, 3)
    training_texts = [f"{texts[0]} rarity", *texts[1:300], "spam " * 50_000, None]
    model = fit_topic_model(make_texts_df(spark, training_texts), topics=3)
    weights = defaultdict(lambda: np.zeros(3))
    for topic_no, word, weight in model.word_weights.collect():
        weights[word][topic_no] = weight

    predicted_topics = [
        sum(np.log(weights[word]) for word in text.split()).argmax() for text in texts
    ]
    topic_by_label = dict(zip(labels[:300], predicted_topics))
    assert len(set(topic_by_label.values())) == 3
    assert predicted_topics[300:] == [topic_by_label[label] for label in labels[300:]]
    assert weights["rarity"].argmax() == topic_by_label[labels[0]]
    dominant_topics = dict(
        model.paragraph_mixes.filter("share > 0.5").drop("share").collect()
    )
    assert (
        weights["spam"].max() < 0.01
        and dominant_topics.pop(300) == weights["spam"].argmax()
    )
    assert dominant_topics == {
        n: topic_by_label[label] for n, label in enumerate(labels[:300])
    }


def test_topic_model_recovers_topic_with_only_rare_words(spark):
    rng = random.Random(5)
    texts, labels = generate_topic_texts(200, 2)
    rare_word_texts = [
        " ".join(f"rare{n}" for n in rng.sample(range(400), 300)) for _ in range(4)
    ]
    paragraphs_df = make_texts_df(spark, texts + rare_word_texts).repartition(5)
    topic_mixtures_df = fit_topic_model(
        paragraphs_df, topics=3, iterations=20
    ).paragraph_mixes
    dominant_topics = dict(
        topic_mixtures_df.filter("share > 0.5").drop("share").collect()
    )
    label_topic_pairs = {
        (label, dominant_topics[n]) for n, label in enumerate(labels + [2] * 4)
    }
    assert sorted(topic for _, topic in label_topic_pairs) == [0, 1, 2]


def test_topic_model_does_not_truncate_large_vocabulary(spark):
    texts = [" ".join(f"p{n}w{k}" for k in range(700)) for n in range(100)] + [
        "x" * 1000
    ]
    model = fit_topic_model(
        make_texts_df(spark, texts), topics=2, tokens_per_block=10_000
    )
    assert model.word_weights.count() == 2 * 70_001
    assert model.paragraph_mixes.filter("share > 0.9").count() == len(texts)
