"""Tests for language identification on synthetic languages and held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, concat

from corpus_stats.llm import language, queries, viterbi
from corpus_stats.llm.batches import mix_hash64
from corpus_stats.llm.corpus import read_documents
from corpus_stats.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from corpus_stats.llm.scripts import NUM_FEATURES
from tests.helpers import collect_by_key, make_df, collect_sorted_rows, read_table_rows
from tests.llm.corpora import documents, random_text, with_clashing_columns

ALPHABETS = {"aa": "aeiklmnst", "oo": "aourbdgnz", "el": "αβγδεζηθ", "hi": "कखगचजि"}


def make_labelled_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "lang STRING, text STRING"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 400, letters))
        for lang, letters in ALPHABETS.items()
        for _ in "123"
    ]
    rows += [
        ("aa", random_text(rng, 400, ALPHABETS["aa"])),
        (None, "привет"),
        ("xx", None),
        ("yy", "12"),
    ]
    return train_language_model(make_labelled_df(spark, rows))


def reference_viterbi(scores, penalty):
    """Return the best label path for one text using standard Viterbi with backpointers."""
    totals = np.zeros(scores.shape[1])
    backpointers = []
    for row in scores:
        keeps_label = totals >= totals.max() - penalty
        backpointers.append(np.where(keeps_label, np.arange(len(row)), totals.argmax()))
        totals = np.maximum(totals, totals.max() - penalty) + row
    path = [totals.argmax()]
    for prev_labels in reversed(backpointers):
        path.append(prev_labels[path[-1]])
    return path[-2::-1]


def decode_labels_in_lanes(scores, word_counts, penalty, lane_words):
    span_starts, labels = viterbi.decode_best_spans(
        scores, np.arange(len(scores)), word_counts, penalty, lane_words
    )
    return np.repeat(labels, np.diff(span_starts, append=len(scores))).tolist()


@pytest.mark.parametrize("lane_words", [1, 2, 256])
@pytest.mark.parametrize("penalty", [0, 1_500, 100_000])
def test_viterbi_matches_exhaustive_search(penalty, lane_words):
    word_counts = np.array([3, 0, 6, 1, 6, 4])
    scores = (
        1000 * np.random.default_rng(2).normal(size=(word_counts.sum(), 3))
    ).astype(np.int32)
    expected = []
    for text_scores in np.split(scores, np.cumsum(word_counts)[:-1]):
        path_scores = {
            path: sum(text_scores[n, label] for n, label in enumerate(path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(text_scores))
        }
        expected += max(path_scores, key=path_scores.get)
    assert decode_labels_in_lanes(scores, word_counts, penalty, lane_words) == expected


@pytest.mark.parametrize("penalty", [2, 30, 10**6])
def test_lane_decoding_matches_reference_on_near_ties(penalty):
    word_counts = np.array([900, 5, 0, 1_400])
    scores = np.random.default_rng(3).integers(-4, 1, (word_counts.sum(), 4), np.int32)
    scores_per_text = np.split(scores, np.cumsum(word_counts)[:-1])
    expected = [
        label
        for text_scores in scores_per_text
        for label in reference_viterbi(text_scores, penalty)
    ]
    assert (
        decode_labels_in_lanes(scores, word_counts, penalty, lane_words=16) == expected
    )


def test_long_text_is_decoded_in_few_sweep_steps(model):
    text = random_text(random.Random(7), 100_000, ALPHABETS["oo"])
    sweep = viterbi._Trellis.sweep
    with patch.object(
        viterbi._Trellis, "sweep", autospec=True, side_effect=sweep
    ) as spy:
        assert model.label(pa.array([text]))[0]["lang"].as_py() == "oo"
    assert sum(call.args[2].max() for call in spy.call_args_list) < 1_000


def test_segments_mixed_language_text_into_spans(spark, model):
    rng = random.Random(3)
    aa_text = random_text(rng, 20, "eiklmst")
    oo_text = random_text(rng, 40, "ourbdgz")
    rows = [
        (1, f"😀 {aa_text}. {oo_text.upper()}, αβ!"),
        (2, f"{aa_text} dog {aa_text}"),
        (3, "कि जिक"),
    ]
    actual = collect_by_key(identify_languages(documents(spark, rows), model))
    aa_end = len(aa_text) + 2
    oo_end = len(aa_text) + len(oo_text) + 4
    assert actual[1][0] == "oo" and 0.55 < actual[1][1] < 0.75
    assert actual[1][2] == [
        ("aa", 2, aa_end),
        ("oo", aa_end + 2, oo_end),
        ("el", oo_end + 2, oo_end + 4),
    ]
    assert actual[2][2] == [("aa", 0, 2 * len(aa_text) + 5)]
    assert actual[3] == ("hi", 1.0, [("hi", 0, 6)], 1.0)


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(4), 60_000, ALPHABETS["oo"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 ..."),
        (4, "привет"),
        *[(5, "ω")] * 2,
        (None, long_text),
    ]
    docs = documents(spark, rows)
    result_df = identify_languages(docs, model).selectExpr(
        "doc_id", "lang", "round(score)"
    )
    assert collect_sorted_rows(result_df) == [
        *((n, "und", 0) for n in (1, 2, 3)),
        (4, "aa", 0),
        *[(5, "el", 1)] * 2,
        (None, "oo", 1),
    ]
    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(5,), (5,), (None,)]
    null_result_df = identify_languages(documents(spark, [(1, None)]), model)
    assert collect_sorted_rows(null_result_df) == [(1, "und", 0, [], 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    model = train_language_model(make_labelled_df(spark, [(None, "text")]))
    docs = documents(spark, [(1, "text"), (2, "42")])
    result_df = identify_languages(docs, model).drop("spans")
    assert collect_sorted_rows(result_df) == [(1, "und", 0, 0), (2, "und", 0, 0)]
    assert collect_sorted_rows(
        filter_known_languages(docs, model).select("doc_id")
    ) == [(1,)]


def get_language_weights(model, lang):
    lang_index = model.languages.index(lang)
    [block] = [block for block in model.blocks if lang_index in block.languages]
    weights = language.NgramWeights(*block.weights.value)
    return weights.rows[weights.row_of_feature, block.languages.index(lang_index)]


def test_weights_are_independent_of_other_languages_in_same_script(spark):
    rng = random.Random(5)
    vocabularies = [random_text(rng, 300).split() for _ in range(70)]
    rows = [(f"l{n}", " ".join(words * 2)) for n, words in enumerate(vocabularies)]
    model, monolingual_model = (
        train_language_model(make_labelled_df(spark, subset))
        for subset in (rows, rows[:1])
    )
    assert np.array_equal(
        get_language_weights(model, "l0"), get_language_weights(monolingual_model, "l0")
    )
    assert max(len(block.languages) for block in model.blocks) <= 8
    docs = documents(
        spark, enumerate(" ".join(rng.sample(words, 5)) for words in vocabularies)
    )
    assert all(
        row.lang == f"l{row.doc_id}"
        for row in identify_languages(docs, model).collect()
    )


def test_training_rejects_too_many_distinct_labels(spark):
    with patch.object(language, "MAX_WRITTEN_LANGUAGES", 2), pytest.raises(ValueError):
        train_language_model(
            make_labelled_df(spark, [(lang, "text") for lang in "abc"])
        )


def test_filter_with_similar_labels_drops_only_noise_and_unknown_scripts(
    spark, sample_dir
):
    docs = read_documents(spark, sample_dir)
    regional_df = docs.withColumn("lang", concat("lang", col("doc_id") % 4))
    model = train_language_model(regional_df)
    assert len(model.languages) == 16
    assert filter_known_languages(regional_df, model).count() == docs.count()
    text_by_lang = {
        row["lang"]: row["text"][:300]
        for row in read_table_rows(sample_dir, "documents")
    }
    noise = random_text(random.Random(8), 300, "abcdefghijklmnopqrstuvwxyz")
    texts = [" ".join(text_by_lang.values()), "никто не учил этот язык", noise]
    filtered_df = filter_known_languages(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(0,)]


def test_report_matches_reference_classifier(spark, sample_dir):
    @cache
    def hash_ngram(ngram):
        prefix_hash = hash_ngram(ngram[:-1]) if len(ngram) > 1 else 0
        return mix_hash64(
            np.array([(prefix_hash + ord(ngram[-1])) % 2**64], np.uint64)
        ).item()

    @cache
    def extract_features(word):
        ngrams = (
            f" {word}   "[start : start + n]
            for start in range(len(word) + 1)
            for n in (1, 2, 3, 4)
        )
        return [hash_ngram(ngram) % NUM_FEATURES for ngram in ngrams]

    rows = read_table_rows(sample_dir, "documents")
    counts = defaultdict(Counter)
    words = {
        row["doc_id"]: regex.findall(r"\p{L}+", row["text"].lower()) for row in rows
    }
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2:
            counts[row["lang"]].update(
                n for word in words[row["doc_id"]] for n in extract_features(word)
            )
    totals = dict(
        Counter(
            {lang: lang_counts.total() for lang, lang_counts in counts.items()}
        ).most_common()
    )

    @cache
    def score_word(word):
        rates = (
            [counts[lang][n] / totals[lang] for n in extract_features(word)]
            for lang in totals
        )
        return [
            sum(round(16 * math.log1p(20 * NUM_FEATURES * r)) for r in lang_rates)
            for lang_rates in rates
        ]

    for row in queries.document_languages(spark, sample_dir).collect():
        scores = np.array([score_word(word) for word in words[row.doc_id]])
        path, support = reference_viterbi(scores, 25 * 64), np.zeros(len(totals))
        for word, label, word_scores in zip(words[row.doc_id], path, scores):
            support[label] += (
                len(word) / np.exp((word_scores - word_scores[label]) / 64).sum()
            )
        assert row.lang_pred == list(totals)[support.argmax()]
        assert row.score == pytest.approx(
            support.max() / sum(map(len, words[row.doc_id]))
        )
        assert row.n_spans == 1 + sum(a != b for a, b in pairwise(path))


def test_held_out_accuracy_on_generated_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (
            n,
            random_text(rng, 30),
            "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen",
        )
        for n in range(20)
    ]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.document_languages(spark, str(tmp_path))
    assert {row.lang_pred for row in report_df.collect()} == {"seen"}
