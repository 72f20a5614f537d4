"""Tests for repetition metrics against a Python reference, and filter decisions against labels."""

import random
import re
from collections import Counter

import pytest

from corpus_stats.llm import queries
from corpus_stats.llm.quality import (
    MAX_DUP_NGRAM_PERCENTS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    apply_quality_rules,
)
from tests.helpers import (
    collect_by_key,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm.corpora import documents, random_text, random_words


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]

    def get_dup_ngram_words(length, include_first):
        ngrams = [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]
        counts = Counter(ngrams)
        first_seen = {}
        positions = set()
        for n, ngram in enumerate(ngrams):
            if first_seen.setdefault(ngram, n) < n or (
                include_first and counts[ngram] > 1
            ):
                positions.update(range(n, n + length))
        return [words[position] for position in positions]

    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(get_dup_ngram_words(3, True)),
        "n_lines": len(lines),
        "dup_line_chars": len(
            re.findall(r"[^\x20\x09-\x0D]", "".join(duplicate_lines))
        ),
        **{
            f"dup_{n}gram_chars": sum(map(len, get_dup_ngram_words(n, False)))
            for n in MAX_DUP_NGRAM_PERCENTS
        },
    }


def assert_matches_reference(result_df, texts):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        metrics = reference_quality_metrics(texts[row.doc_id])
        base_failed = (
            metrics["n_words"] < 50
            or 100 * metrics["n_repeat_words"] > 50 * metrics["n_words"]
        )
        limits = {
            f"dup_{n}gram_chars": percent
            for n, percent in MAX_DUP_NGRAM_PERCENTS.items()
        }
        limits |= {"dup_line_chars": 20, "n_symbols": 10}
        within_limits = all(
            100 * metrics[name] <= percent * metrics["word_chars"]
            for name, percent in limits.items()
        )
        expected = metrics | {
            "base_failed": base_failed,
            "kept": within_limits and not base_failed,
        }
        assert {name: row[name] for name in expected} == expected, texts[row.doc_id]


def test_random_texts_with_small_vocabulary_and_mixed_whitespace(spark):
    rng = random.Random(1)
    fragments = [*"ab é😀#\n\n\t\r\v\f\xa0\x85\x1c\0", " a b c", "\na b\n", "  ", "A"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 30, 300])))
        for _ in range(600)
    ]
    texts = dict(
        enumerate([*texts, None, "\n", "a", "a", "a a", "a a a", "a a a a", "b\nb"])
    )
    assert_matches_reference(assess_quality(documents(spark, texts.items())), texts)


def test_very_long_texts_are_not_truncated(spark):
    long_text = random_text(random.Random(2), 200_000)
    texts = {
        1: f"{long_text} {long_text[:600]}",
        2: "la " * 30_000,
        3: "é" * 10**6,
        4: "x y\n" * 9_000,
    }
    assert_matches_reference(assess_quality(documents(spark, texts.items())), texts)


def test_reports_failed_rules_and_accepts_texts_at_threshold(spark):
    words = [f"w{n:03}" for n in range(100)]
    texts = [
        " ".join(words[:49]),
        " ".join(words[:50]),
        " ".join(words[:90] + words[:10]),
        " ".join(words[:89] + words[:11]),
        " ".join(words) + "\nmenu" * 3,
        " ".join(f"#{word}" for word in words),
        "\n".join([*words, "z" * 200, "z" * 200]),
    ]
    quality_df = assess_quality(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        quality_df.select("doc_id", "base_failed", "kept", "faults")
    ) == [
        (0, True, False, ["too_short"]),
        (1, False, True, []),
        (2, False, True, []),
        (3, False, False, ["dup_10gram_chars"]),
        (4, False, True, []),
        (5, False, False, ["symbols"]),
        (6, False, False, ["dup_line_chars"]),
    ]
    lenient_rules = QualityRules(min_words=1, ngram_percents={10: 11})
    filtered_df = apply_quality_rules(quality_df, lenient_rules).filter("kept")
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(n,) for n in range(5)]


def test_supports_custom_ngram_lengths(spark):
    rules = QualityRules(ngram_percents={1: 100, 12: 100})
    phrase = " ".join("abcdefghijkl")
    quality_df = assess_quality(
        documents(spark, [(1, f"{phrase} zz {phrase} zz a")]), rules
    )
    assert collect_sorted_rows(
        quality_df.select("dup_1gram_chars", "dup_12gram_chars")
    ) == [(15, 15)]
    with pytest.raises(ValueError):
        QualityRules(ngram_percents={0: 1})


def test_filter_ignores_cross_row_duplicates_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(3), 80))
    docs = documents(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, f"{text} {text}")]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,), (1,), (None,)]
    plan = get_physical_plan(drop_low_quality(docs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "", 2: " \n "}])
def test_empty_table_and_null_or_blank_texts(spark, texts):
    assert_matches_reference(assess_quality(documents(spark, texts.items())), texts)


def test_report_on_generated_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    report_df = queries.repetition_quality(spark, sample_dir)
    assert_matches_reference(report_df, texts)
    kept_by_id = collect_by_key(
        report_df.filter("NOT base_failed").select("doc_id", "kept")
    )
    high_quality_ids = [
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    ]
    kept_flags = [
        kept_by_id[doc_id][0] for doc_id in high_quality_ids if doc_id in kept_by_id
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags) > 0
