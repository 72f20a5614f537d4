"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
import tracemalloc
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_stats.llm import queries
from corpus_stats.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_candidate_spans,
    find_mentions,
    find_seed_spans,
)
from corpus_stats.llm.personal_data import find_personal_data
from tests.helpers import collect_by_key, collect_sorted_rows, read_table_rows
from tests.llm.corpora import documents

CARD_NUMBER = "4111 1111-1111 1111"


def reference_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number):
        doubled = (
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(number))
        )
        return sum(map(int, "".join(doubled))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(IDENTIFIER_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_results(spark, texts, **options):
    result = find_personal_data(documents(spark, enumerate(texts)), **options)
    discovered = {
        (row.doc_id, span.kind, texts[row.doc_id][span.start : span.end])
        for row in result.documents.collect()
        for span in row.discovered
    }
    return discovered, collect_by_key(result.patterns)


TEXT_FRAGMENTS = [
    *"@.- +(a0😀٣",
    "b.c",
    "a@b",
    "255",
    "256",
    "0001",
    "1.2.",
    "555 0100",
    CARD_NUMBER,
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_regex_reference(text):
    assert find_seed_spans(text) == reference_pii_spans(text)


def test_candidates_of_any_length_exclude_surrounding_punctuation():
    text = "ab-123... ab-12... letters 12 34 56, 12  34 56 a1 7 -ab-123 -word x/y@z.9-"
    expected = [
        "ab-123",
        "ab-12",
        "12 34 56",
        "12",
        "34 56",
        "a1 7",
        "ab-123",
        "x/y@z.9",
    ]
    assert [text[start:end] for start, end in find_candidate_spans(text)] == expected


@pytest.mark.parametrize("unit", ["a1", "1 1a"])
def test_very_long_token_uses_bounded_memory_and_short_key(unit):
    text = unit * 250_000
    tracemalloc.start()
    try:
        mentions = find_mentions(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(start, end, len(key)) for _, start, end, key, _ in mentions] == [
        (0, len(text), 16)
    ]
    assert peak_bytes < 10 * len(text)


def test_bootstraps_new_identifiers_from_seed_contexts(spark, without_broadcasts):
    texts = [f"Please ring us on +1 202 555 01{n:02} today" for n in range(60)]
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts += [f"Ring us on {number}, or fax {number}" for number in local_numbers]
    texts += [
        "or fax 0555/0199",
        *(f"Order 555-90{n} ships on 20{n}-01-01" for n in range(10, 90)),
    ]
    expected_first_iteration = {
        (60 + n, "phone", number) for n, number in enumerate(local_numbers)
    }

    discovered, patterns = collect_pii_results(spark, texts, max_iterations=1)
    assert discovered == expected_first_iteration
    assert patterns["us on *"] == ("phone", 60 / 74, 72) and "or fax *" not in patterns

    discovered, patterns = collect_pii_results(spark, texts)
    assert discovered == expected_first_iteration | {(72, "phone", "0555/0199")}
    assert "or fax *" in patterns


def test_high_confidence_patterns_discover_identifiers_without_digits(spark):
    texts = [f"write to user{n}@example.com" for n in range(40)]
    unseen = [
        "jane@localhost",
        "jane+work@localhost",
        "jane@exämple.com",
        "jane@exa\u0308mple.org",
    ]
    unseen += ["@jane_doe", "@jo", "j@ne", "jane.doe", "jane_doe"]
    texts += [f"Write to {token}." for token in [*unseen, "everybody"]]
    expected = {(40 + n, "email", token) for n, token in enumerate(unseen)}
    assert collect_pii_results(spark, texts)[0] == expected


def test_ignores_duplicate_seeds_ambiguous_contexts_and_incidental_matches(spark):
    texts = ["host is 192.0.2.1"] * 50 + ["host is unit-42"]
    texts += [f"see 192.0.2.{n} see page-{n}0" for n in range(20)]
    texts += [f"write to user{n}@example.com" for n in range(20)]
    texts += ["write to room-101", "near room-101", "beside room-101"]
    assert collect_pii_results(spark, texts)[0] == set()


def test_bootstrapping_converges_or_stops_at_max_iterations(spark):
    texts = [f"alpha +1 202 555 0{n}" for n in range(100, 160)]
    for step, (prev_word, next_word) in enumerate(
        pairwise("alpha bravo carl delta echo fox golf".split())
    ):
        texts += [
            f"{word} {step}-{n}" for n in range(60) for word in (prev_word, next_word)
        ]
    docs = documents(spark, enumerate(texts))
    for limit, expected in (2, (2, False, 240)), (None, (7, True, 720)):
        result = find_personal_data(docs, min_confidence=0.01, max_iterations=limit)
        num_flagged_docs = result.documents.filter("size(discovered) > 0").count()
        assert (result.iterations, result.converged, num_flagged_docs) == expected


def test_ties_resolve_to_alphabetically_last_kind(spark):
    texts = [
        text
        for n in range(9)
        for text in (f"at 192.0.2.{n}", f"at user{n}@example.com")
    ]
    discovered, patterns = collect_pii_results(
        spark, [*texts, "at x-1"], min_confidence=0.4
    )
    assert discovered == {(18, "ip", "x-1")}
    assert patterns == {"at *": ("ip", pytest.approx((9 + 9 / 21) / 21), 19)}


def test_report_includes_short_identifiers_unless_common_in_non_pii_contexts(
    spark, tmp_path
):
    texts = [
        "Ring us on 55012",
        "Ring us on 7",
        "Take 7",
        "Add 7",
        "ID 55012 is a@example.com",
    ]
    texts += [f"Ring us on +1 202 555 01{n:02}" for n in range(20)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.personal_data_spans(spark, str(tmp_path)).filter("doc_id <= 5")
    assert collect_sorted_rows(
        report_df.select("doc_id", "n_phone", "n_discovered", "spans")
    ) == [
        (0, 0, 1, "phone:11:16"),
        *((n, 0, 0, "") for n in (1, 2, 3)),
        (4, 0, 1, "email:12:25,phone:3:8"),
        (5, 1, 0, "phone:11:26"),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 me@example.com"
    rows = [(1, None), (2, ""), (3, CARD_NUMBER), (3, CARD_NUMBER), (None, long_text)]
    assert collect_sorted_rows(
        find_personal_data(documents(spark, rows)).documents
    ) == [
        (1, [], []),
        (2, [], []),
        *[(3, [(0, 19, "card")], [])] * 2,
        (None, [(len(long_text) - 14, len(long_text), "email")], []),
    ]
    assert find_personal_data(documents(spark, [])).documents.isEmpty()


def test_report_on_generated_documents(spark, sample_dir):
    actual = collect_by_key(queries.personal_data_spans(spark, sample_dir))
    for row in read_table_rows(sample_dir, "documents"):
        spans = reference_pii_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual.pop(row["doc_id"]) == (*counts, digest, serialized_spans, 0)
    assert not actual
