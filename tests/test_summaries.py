"""Tests for validating, reshaping, saving and merging summaries."""

import re
from fractions import Fraction
from math import isqrt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from corpus_stats import schemas, word_stats
from corpus_stats.functions.outliers import exceeds_three_sigma
from corpus_stats.jobs.merge import merge_summary_tables
from corpus_stats.operators.counting import word_moments
from corpus_stats.operators.summaries import (
    audit_records,
    flatten_records,
    nest_records,
    parse_stats_lines,
)
from corpus_stats.sources.tables import load_stats_table, save_stats_table
from tests.helpers import (
    collect_by_key,
    make_df,
    reference_word_stats,
    collect_sorted_rows,
    make_texts_df,
)


def reference_parse_count(field):
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?(E[0-9]+)?", field):
        return "not_a_number"
    value = Fraction(field)
    if value.denominator != 1:
        return "not_whole"
    return int(value) if 1 <= value < 2**63 else "out_of_range"


_COUNT_STRINGS = st.from_regex(
    r"-?[0019]{0,21}(\.[009]{0,21})?(E[012]{0,2})?", fullmatch=True
)


@settings(max_examples=10, deadline=None)
@given(st.lists(_COUNT_STRINGS, min_size=40, max_size=40))
def test_count_parsing_matches_exact_fraction_reference(spark, fields):
    lines = make_df(spark, [(f"w\t1,{field},1",) for field in fields], "line STRING")
    parsed = [
        row.reason or row.total_count for row in parse_stats_lines(lines).collect()
    ]
    assert parsed == [reference_parse_count(field) for field in fields]


def test_invalid_line_reports_first_applicable_rejection_reason(
    spark, either_ansi_mode
):
    # Synthetic malformed lines.
    cases = {
        "w 1,1,1": "no_tab",
        "\tx": "empty_word",
        "w\tx,1": "field_count",
        "w\t0,1.5,x": "not_a_number",
        "w\t0,1.5,1": "not_whole",
        f"w\t1,1,{2**63}": "out_of_range",
        "w\t1,1,1,x,": None,
    }
    lines = make_df(spark, [(line,) for line in cases], "line STRING")
    assert {row.line: row.reason for row in parse_stats_lines(lines).collect()} == cases


def test_flat_and_nested_summaries_merge_by_counts_not_means(spark, tmp_path):
    texts = ["the the", "the the the", "the cat", "cat cat"]
    invalid_df = make_df(
        spark, [("cat", 0, 1, 1), (None, 1, 1, 1)], schemas.WORD_MOMENTS
    )
    summaries = [
        word_stats(make_texts_df(spark, texts[:2])).withColumn("mean", lit(99.0)),
        word_moments(make_texts_df(spark, texts[2:3])).union(invalid_df),
        nest_records(word_stats(make_texts_df(spark, texts[3:]))),
    ]
    assert collect_by_key(
        merge_summary_tables(summaries, f"{tmp_path}/out")
    ) == reference_word_stats(texts)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "word", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("cat", "bad_counts"),
        (None, "no_word"),
    ]


def test_nesting_and_flattening_are_inverses(spark):
    stats = word_stats(make_texts_df(spark, ["Red red", "red"]))
    nested = nest_records(stats)
    assert nested.first().rec.asDict() == {"counts": [2, 3, 5], "stats": [1.5, 0.25]}
    assert audit_records(nested).isEmpty()
    assert collect_sorted_rows(flatten_records(nested)) == [
        ("red", 2, 3, 5, 1.5, 0.25, True)
    ]
    assert collect_sorted_rows(
        nest_records(flatten_records(nested))
    ) == collect_sorted_rows(nested)


def test_stats_table_round_trips_and_is_never_overwritten(spark, tmp_path):
    texts = ["null 007 nan nan", "nan", "nan"]
    stats = word_stats(make_texts_df(spark, texts))
    save_stats_table(stats, f"{tmp_path}/stats")
    assert collect_by_key(
        load_stats_table(spark, f"{tmp_path}/stats")
    ) == reference_word_stats(texts)
    with pytest.raises(FileExistsError):
        save_stats_table(stats, f"{tmp_path}/stats")


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (variance)"],
        ["*", "1 AS extra"],
        ["* EXCEPT (variance)", "float(variance) AS variance"],
    ],
)
def test_load_stats_table_rejects_schema_mismatch(spark, tmp_path, columns):
    word_stats(make_texts_df(spark, ["a"])).selectExpr(*columns).write.parquet(
        f"{tmp_path}/stats"
    )
    with pytest.raises(ValueError, match="not a statistics table"):
        load_stats_table(spark, f"{tmp_path}/stats")


def test_three_sigma_check_is_exact_at_boundary(spark):
    rows = []
    for n in (10, 1000, 10**9 + 7, 10**15, 10**18, 7 * 10**18):
        for total, tf in ((n + n // 10, 2), (n + 1, 2), (n + isqrt(n), 3)):
            boundary = ((n * tf - total) ** 2 + 9 * total**2) // (9 * n)
            rows += [
                (n, total, q, tf)
                for q in range(boundary - 1, boundary + 2)
                if q < 2**63
            ]
    df = make_df(spark, rows, f"{schemas.MOMENT_FIELDS}, tf BIGINT")
    outlier_flags = [row[0] for row in df.select(exceeds_three_sigma("tf")).collect()]
    assert outlier_flags == [
        0 < 9 * (n * q - s * s) < (n * tf - s) ** 2 for n, s, q, tf in rows
    ]
