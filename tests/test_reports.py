"""Tests for report queries on small synthetic tables with hand-computed expected values."""

import math
from datetime import date
from itertools import combinations

import pytest

from corpus_stats.queries import (
    associations,
    counting,
    distribution,
    retrieval,
    summaries,
    vectors,
    vocabulary,
)
from tests import odd_tables
from tests.helpers import collect_sorted_rows
from tests.odd_tables import timestamp_at


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Each paragraph is a string or a dict of column overrides."""

    def run_query(query, *paragraphs, output=None, **tables):
        rows = []
        for n, paragraph in enumerate(paragraphs):
            row = {
                "para_id": n,
                "book_id": 1,
                "line_no": n,
                "corpus": "c",
                "text": None,
            }
            row |= {"written_at": timestamp_at(0), "received_at": timestamp_at(0)}
            row |= paragraph if type(paragraph) is dict else {"text": paragraph}
            rows.append(tuple(row.values()))
        data_dir = odd_tables.write(tmp_path, {"paragraphs": rows, **tables})
        return collect_sorted_rows(query(spark, data_dir, *filter(None, [output])))

    return run_query


def approx_rows(*rows):
    return [
        tuple(pytest.approx(value) if type(value) is float else value for value in row)
        for row in sorted(rows, key=repr)
    ]


def make_text_rows(column, *pairs):
    return [{column: value, "text": text} for value, text in pairs]


def test_term_moments_use_64_bit_squares_and_deduplicate_paragraphs(run):
    rows = make_text_rows(
        "para_id", (1, "a b a"), (1, "a b a"), (2, "a " * 50_000), (3, None)
    )
    expected = [
        (1, "a", 1, 2, 4),
        (1, "b", 1, 1, 1),
        (2, "a", 1, 50_000, 2_500_000_000),
    ]
    assert run(counting.term_moments, *rows) == expected


def test_lines_are_grouped_into_paragraphs_by_exact_key(run):
    lines = ["k\ta a", "k\ta", "K\ta", "k \ta", "\ta\tb", "\ta", "a"]
    multi_file_rows = [(n, str(n), line) for n, line in enumerate(lines)]
    actual = run(counting.word_stats_by_key, keyed_lines=multi_file_rows)
    assert actual == [("a", 4, 7, 15, 1.75, 0.6875), ("b", 1, 1, 1, 1.0, 0.0)]


def test_bigrams_overlap_preserve_order_and_do_not_span_paragraphs(run):
    assert run(associations.bigram_stats, "a a a b", "b, A a", "a") == [
        ("a", "a", 2, 3, 5, 1.5, 0.25),
        ("a", "b", 1, 1, 1, 1.0, 0.0),
        ("b", "a", 1, 1, 1, 1.0, 0.0),
    ]


def test_cooccurrence_uses_five_word_window_and_min_count_of_five(run):
    # a co-occurs five times with x, never with b (distance 6). T = 14, m(a) = m(b) = 5, m(x) = 10.
    actual = run(associations.word_cooccurrence, "a x x x x x b", *["p q"] * 4)
    assert actual == approx_rows(("a", "x", 5, 2.8), ("b", "x", 5, 2.8))


def test_correlation_includes_zero_counts_and_is_null_for_zero_variance(run):
    assert run(
        associations.word_count_correlation, "a a b k", "b k", "k", "k"
    ) == approx_rows(
        ("a", "b", 1, 0.25, 1 / math.sqrt(3)),
        ("a", "k", 1, 0.0, None),
        ("b", "k", 2, 0.0, None),
    )


def test_correlation_uses_top_200_words_by_document_frequency(run):
    words = [f"w{n:03}" for n in range(201)]
    actual = run(
        associations.word_count_correlation, " ".join(words) + " w199" * 9, "w200"
    )
    assert [row[:2] for row in actual] == list(combinations(words[:199] + ["w200"], 2))


def test_pagerank_of_star_graph_after_exactly_twenty_iterations(run):
    rank_hub, rank_a, rank_b = 1 / 3, 1 / 3, 1 / 3
    for _ in range(20):
        rank_hub, rank_a, rank_b = (
            0.05 + 0.85 * contrib
            for contrib in (rank_a + rank_b, rank_hub * 2 / 3, rank_hub / 3)
        )
    actual = run(associations.word_graph_rank, "a hub a", "hub b b", "alone alone")
    assert actual == approx_rows(
        ("a", 2, rank_a), ("b", 1, rank_b), ("hub", 3, rank_hub)
    )


def test_association_requires_three_cooccurrences_and_ten_percent_of_occurrences(run):
    texts = ["z y x", "e f", "g h"] * 3 + ["p q"] * 2 + ["f " * 24, "h " * 25]
    assert run(associations.word_association_groups, *texts) == [
        *((word, "e", 2) for word in "ef"),
        *((word, "x", 3) for word in "xyz"),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    rows = make_text_rows("book_id", (1, "a"), (2, "a a a"), (9, "a a"))
    books = [(1, "", "l", "g"), (2, "", "l", None)]
    assert run(distribution.word_stats_rollup, *rows, books=books) == approx_rows(
        ("genre", "l", "g", "a", 1, 1, 1, 1.0, 0.0),
        ("genre", "l", None, "a", 1, 3, 9, 3.0, 0.0),
        ("genre", None, None, "a", 1, 2, 4, 2.0, 0.0),
        ("lang", "l", None, "a", 2, 4, 10, 2.0, 1.0),
        ("lang", None, None, "a", 1, 2, 4, 2.0, 0.0),
        ("all", None, None, "a", 3, 6, 14, 2.0, 2 / 3),
    )


def test_rolling_window_includes_six_preceding_utc_days(run):
    texts = {
        timestamp_at(0): "a",
        timestamp_at(168, -1): "a a",
        timestamp_at(168): "a " * 4,
        None: "a",
    }
    rows = make_text_rows("written_at", *texts.items())
    assert run(distribution.rolling_word_stats, *rows) == approx_rows(
        ("a", date(2024, 3, 4), 1, 1, 1, 1.0, 0.0),
        ("a", date(2024, 3, 10), 2, 3, 5, 1.5, 0.25),
        ("a", date(2024, 3, 11), 2, 6, 20, 3.0, 1.0),
    )


def test_burstiness_includes_empty_paragraphs(run):
    actual = run(distribution.word_burstiness, "a a a a b", "b", "", None)
    assert actual == [("a", 0.25, 1.0, 3.0, 3.0), ("b", 0.5, 0.5, 0.25, 0.5)]


def test_percentiles_use_nearest_rank_method(run):
    texts = ["a " * n + "b " * n for n in range(1, 11)] + ["b " * 50]
    actual = run(distribution.word_count_percentiles, *texts)
    assert actual == [("a", 10, 5, 9, 10, 10), ("b", 11, 6, 10, 50, 50)]


def test_length_quantiles_include_empty_paragraphs_and_null_corpus(run):
    rows = make_text_rows("corpus", *(("c", "a " * n) for n in range(7)), (None, None))
    assert run(distribution.approx_length_quantiles, *rows) == approx_rows(
        *(
            ("c", pct, 7, length)
            for pct, length in {25: 1, 50: 3, 75: 5, 90: 6, 99: 6}.items()
        ),
        *((None, pct, 1, 0) for pct in (25, 50, 75, 90, 99)),
    )


def test_compare_corpora_returns_t_score_or_null_if_undefined(run):
    rows = make_text_rows(
        "corpus", ("x", "a a a k"), ("x", "a k"), ("y", "k"), ("z", "a k"), (None, "a")
    )
    assert run(distribution.compare_corpora, *rows) == approx_rows(
        ("x", "a", 2.0, 0.5, 1.5 / math.sqrt(1.25)),
        ("z", "a", 1.0, 4 / 3, None),
        *((corpus, "k", 1.0, 1.0, None) for corpus in "xyz"),
    )


def test_book_profiles_include_unmatched_rows_from_both_tables(run):
    rows = make_text_rows("book_id", (1, "a a b"), (1, "b c"), (1, None), (3, "..."))
    books = [(1, "One", None, None), (2, "Two", None, None)]
    assert run(distribution.book_profiles, *rows, books=books) == [
        (1, True, "One", 3, 5, 3, 1, 3),
        (2, True, "Two", 0, 0, 0, 0, 0),
        (3, False, None, 1, 0, 0, 0, 0),
    ]


def test_top_words_are_limited_to_fifty_with_ties_in_byte_order(run):
    tied_words = [f"w{n:02}" for n in range(48)] + ["！", "😀"]
    rows = make_text_rows("corpus", ("c", " ".join(tied_words) + " zz zz"), (None, "a"))
    assert [
        row[:3] for row in run(vocabulary.top_words_per_corpus, *rows)
    ] == approx_rows(
        (None, "a", 1),
        *(("c", word, rank) for rank, word in enumerate(["zz", *tied_words[:-1]], 1)),
    )


def test_vocabulary_ranks_break_ties_by_byte_order(run):
    assert run(vocabulary.vocabulary_ranks, "é z b", "B") == [
        ("b", 2, 1, 2, 0.5),
        ("z", 1, 2, 3, 0.75),
        ("é", 1, 3, 4, 1.0),
    ]


def test_frequency_spectrum_per_language(run):
    documents = [(1, "a b\nc", "l", None), (2, "c c", "l", None), (3, "c", None, None)]
    assert run(vocabulary.frequency_spectrum, documents=documents) == approx_rows(
        ("l", 1, 2, 2 / 3, 0.4), ("l", 3, 1, 1 / 3, 0.6), (None, 1, 1, 1.0, 1.0)
    )


def test_zipf_fit_recovers_power_law_and_skips_uniform_corpus(run):
    rows = make_text_rows(
        "corpus", (None, "a " * 6 + "b " * 3 + "c c"), ("flat", "a b")
    )
    assert run(vocabulary.zipf_fit, *rows) == approx_rows(
        (None, 3, -1.0, math.log(6), 1.0)
    )


def test_vocabulary_growth_includes_days_without_words(run):
    rows = make_text_rows(
        "written_at",
        (timestamp_at(0), "a a b"),
        (timestamp_at(24), ""),
        (timestamp_at(72), "b c"),
        (None, "z"),
    )
    assert run(vocabulary.vocabulary_growth, *rows) == [
        (date(2024, 3, 4), 3, 2, 2, 3, 2),
        (date(2024, 3, 5), 0, 0, 0, 3, 2),
        (date(2024, 3, 7), 2, 2, 1, 5, 3),
    ]


def test_vocabulary_overlap_includes_disjoint_corpora(run):
    texts = {"x": "a a a b b b b", "y": "b", "z": "c", "wordless": "", None: "a"}
    assert run(
        vocabulary.vocabulary_overlap, *make_text_rows("corpus", *texts.items())
    ) == approx_rows(
        ("x", "y", 1, 0.5, 0.8), ("x", "z", 0, 0.0, 0.0), ("y", "z", 0, 0.0, 0.0)
    )


def test_variants_require_leading_or_trailing_punctuation(run):
    actual = run(vocabulary.punctuation_variants, "dog dog dog! (it's) it-is !! é")
    assert actual == approx_rows(("dog!", "dog", 1, 2), ("(it's)", "it's", 1, 0))


def test_tf_idf_counts_distinct_paragraphs_with_or_without_words(run):
    rows = make_text_rows(
        "para_id", (1, "a a b"), (1, "a a b"), (2, "b"), (3, None), (4, "")
    )
    weight_a = 2 * (1 + math.log(4))
    weight_b = 1 + math.log(2)
    norm = math.hypot(weight_a, weight_b)
    assert run(retrieval.tf_idf_weights, *rows) == approx_rows(
        (1, "a", 2, 1, weight_a / norm),
        (1, "b", 1, 2, weight_b / norm),
        (2, "b", 1, 2, 1.0),
    )


def test_book_keywords_returns_top_ten_by_score_then_byte_order(run):
    rows = make_text_rows(
        "book_id", (1, "a b c d e f g h i j z z the the the"), (2, "the"), (3, "")
    )
    assert run(retrieval.book_keywords, *rows) == approx_rows(
        (1, "z", 1, 2, 1, math.log(4)),
        *(
            (1, word, rank, 1, 1, math.log(2))
            for rank, word in enumerate("abcdefghi", 2)
        ),
        (2, "the", 1, 1, 2, 0.0),
    )


def test_diff_compares_latest_two_finished_runs(run):
    end_times = {1: timestamp_at(2), 2: timestamp_at(2), 3: timestamp_at(1), 4: None}
    runs = [(n, 7, timestamp_at(0), end) for n, end in end_times.items()] + [
        (5, 8, timestamp_at(0), timestamp_at(9))
    ]
    lines_by_run = {
        1: ["gone\t1,2,4", "same\t2,2,2", "more\t1,1,1"],
        2: [
            "same\t1.0,1,1,9,9",
            "same\t1,1,1",
            "more\t1,2,4",
            "new\t1,1,1",
            "broken\t0,1,1",
        ],
        **dict.fromkeys([3, 4, 5], ["other\t1,1,1"]),
    }
    rows = [
        (0, run_id, 0, line) for run_id, lines in lines_by_run.items() for line in lines
    ]
    assert run(summaries.diff_stats_runs, stats_runs=runs, stats_lines=rows) == [
        (7, "gone", "removed", -1, -2, -4),
        (7, "more", "changed", 0, 1, 3),
        (7, "new", "added", 1, 1, 1),
    ]


def test_extend_stats_labels_origin_and_quarantines_invalid_records(
    spark, run, tmp_path
):
    stored_counts = [
        ("a", [1, 3, 9]),
        ("A", [1, 1, 1]),
        (None, [1, 1, 1]),
        ("b", [1, 0, 1]),
        ("b", [1]),
    ]
    records = [
        (n, "s", word, (counts, None)) for n, (word, counts) in enumerate(stored_counts)
    ]
    tables = {"stats_records": records, "keyed_lines": [(1, "f", "key\tA b")]}
    assert run(
        summaries.extend_stats_with_new_text, output=f"{tmp_path}/out", **tables
    ) == [
        ("A", "stored", 1, 1, 1, 1.0, 0.0),
        ("a", "both", 2, 4, 10, 2.0, 1.0),
        ("b", "new", 1, 1, 1, 1.0, 0.0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "record_id", "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "no_word"),
        (3, "bad_counts"),
        (4, "bad_counts"),
    ]


def test_audit_reports_first_failed_check_per_record(run):
    large_count = 2**40
    cases = [
        (None, [0, 0], None, "no_word"),
        *(
            ("w", counts, None, "bad_counts")
            for counts in (None, [1, 1], [1, None, 1], [1, 0, 1])
        ),
        *(
            ("w", counts, [], "impossible")
            for counts in ([2, 1, 1], [1, 2, 1], [2, 2, 5])
        ),
        ("w", [2, 4, 7], [], "impossible"),
        ("w", [large_count, large_count + 1, large_count + 2], None, "impossible"),
        ("w", [large_count, large_count + 1, large_count + 3], None, None),
        *(
            ("w", [2, 4, 10], stats, "bad_stats")
            for stats in ([2.0], [2.0, None], [math.inf, 1.0])
        ),
        *(("w", [2, 4, 10], stats, "stale") for stats in ([2.1, 1.0], [2.0, 1 + 6e-9])),
        *(("w", [2, 4, 10], stats, None) for stats in ([], [2.0, 1 + 4e-9])),
    ]
    records = [
        (n, "s", word, (counts, stats))
        for n, (word, counts, stats, _) in enumerate(cases)
    ]
    expected = ((n, "s", problem) for n, (*_, problem) in enumerate(cases) if problem)
    assert run(summaries.audit_stats_records, stats_records=records) == approx_rows(
        *expected
    )


def test_position_stats_skip_invalid_elements_without_shifting_indices(run):
    rows = [(1, [1.0, math.nan, 5.0], 0), (2, [3.0, None], 0), (3, None, 0)]
    rows.append((4, [math.inf, 2.0], None))
    assert run(vectors.vector_position_stats, embeddings=rows) == [
        (0, 0, 2, 2.0, 1.0),
        (0, 2, 1, 5.0, 0.0),
        (None, 1, 1, 2.0, 0.0),
    ]
