"""Tests for periodic runs and longest common extensions against brute-force references."""

import hashlib
import random
import re
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_stats.llm.extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    LongestCommonExtensions,
)
from corpus_stats.llm.periodicity import PeriodicRunRule, find_periodic_runs
from corpus_stats.llm.queries import periodic_run_report
from tests.helpers import collect_by_key, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, random_text


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        min_matches = max(min_words, min_repeats * period) - period
        for match in re.finditer(b"\1{%d,}" % min_matches, match_mask):
            run = word_ids[match.start() : match.end() + period]
            if not any(
                (run[:-shift] == run[shift:]).all() for shift in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    return sorted(runs)


def remove_repeated_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def report_by_brute_force(words):
    runs = reference_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    kept_words = remove_repeated_runs(words, runs)
    hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        kept_words
    )
    digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
    return len(runs), *top_run_stats, *digests, len(words), len(words) - len(kept_words)


def fibonacci_words(count):
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return list(current[:count])


PERIODIC_WORD_LISTS = st.recursive(
    st.lists(st.sampled_from(["a", "b", "é"]), max_size=6),
    lambda inner: st.builds(
        lambda x, y, n: (x + y) * n, inner, inner, st.integers(1, 7)
    ),
    max_leaves=6,
).map(lambda words: words[:700])


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@settings(max_examples=150, deadline=None)
@given(PERIODIC_WORD_LISTS)
def test_extensions_match_common_prefixes_and_sort_only_sampled_suffixes(words):
    sequence = [*map(ord, words), 0]
    extensions = LongestCommonExtensions(np.array(sequence))
    samples = [n for n in range(len(sequence)) if n % MODULUS in DIFFERENCE_COVER]
    assert extensions.sorted_samples.tolist() == sorted(
        samples, key=lambda n: sequence[n:]
    )
    pairs = np.random.default_rng(0).integers(len(sequence), size=(2, 300))
    left, right = pairs[:, pairs[0] != pairs[1]]
    expected = [
        len(commonprefix([sequence[a:], sequence[b:]])) for a, b in zip(left, right)
    ]
    assert extensions.lengths(left, right).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PERIODIC_WORD_LISTS, min_size=1, max_size=4),
    st.sampled_from([(24, 3), (1, 2), (9, 4)]),
)
def test_finds_each_run_once_with_minimal_period(texts, thresholds):
    actual = (
        PeriodicRunRule(*thresholds)
        .apply(pa.array(map(" ".join, texts), pa.string()))
        .to_pylist()
    )
    for words, row in zip(texts, actual, strict=True):
        runs = reference_periodic_runs(words, *thresholds)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["text"].decode() == " ".join(remove_repeated_runs(words, runs))


def test_collapsing_runs_preserves_remaining_whitespace(spark):
    rows = [
        (1, " Intro\n\n" + "buy\tnow\n" * 12 + "buy  the end\n"),
        (2, "x " * 23),
        *[(3, "x\v" * 24)] * 2,
        (4, "x\xa0" * 99),
        (5, ""),
        (None, None),
    ]
    result_df = find_periodic_runs(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [
        (1, 28, 23, [(1, 25, 2)], " Intro\n\nbuy\tnow  the end\n"),
        (2, 23, 0, [], "x " * 23),
        *[(3, 24, 23, [(0, 24, 1)], "x\v")] * 2,
        (4, 1, 0, [], "x\xa0" * 99),
        (5, 0, 0, [], ""),
        (None, 0, 0, [], ""),
    ]
    assert find_periodic_runs(documents(spark, [])).isEmpty()


def test_very_long_texts(spark):
    rng = random.Random(1)
    passage = random_text(rng, 70_000)
    prefix = random_text(rng, 200_000)
    rows = [(1, "la " * 300_000), (2, f"{passage} " * 3), (3, prefix + " x y" * 12)]
    assert collect_by_key(
        find_periodic_runs(documents(spark, rows)).select("doc_id", "runs", "text")
    ) == {
        1: ([(0, 300_000, 1)], "la "),
        2: ([(0, 210_000, 70_000)], f"{passage} "),
        3: ([(200_000, 24, 2)], f"{prefix} x y"),
    }


def test_report_on_nested_overlapping_and_tied_runs(spark):
    def make_run(period, length, prefix):
        return [f"{prefix}{n % period}" for n in range(length)]

    texts = [
        fibonacci_words(3_000),
        (["a"] * 30 + ["b"]) * 4,
        make_run(9, 27, "x") + make_run(8, 24, "y"),
        make_run(1_002, 3_007, "x") + make_run(1_001, 3_004, "y"),
        make_run(9, 26, "x"),
        [],
    ]
    docs = documents(
        spark, enumerate(" \r\n".join(["", *words, ""]) for words in texts)
    )
    report = collect_by_key(periodic_run_report(docs))
    assert report[2][:5] == (2, 0, 27, 9, 3_000)
    assert report[3][:5] == (2, 3_007, 3_004, 1_001, 3_000)
    assert report == dict(enumerate(map(report_by_brute_force, texts)))
