"""Tests for summing and comparing vectors."""

import math

import pytest
from pyspark.errors import PySparkException

from corpus_stats.jobs.vectors import export_vectors, write_vector_sums
from corpus_stats.operators.screening import InvalidInputError
from corpus_stats.operators.vectors import (
    compare_vector_tables,
    sum_all_vectors,
    sum_vectors,
)
from tests.helpers import make_df, read_part_files, collect_sorted_rows


def make_vectors_df(spark, vectors, element_type="BIGINT"):
    rows = [("k", vector) for vector in vectors]
    return make_df(spark, rows, f"vec_key STRING, vec ARRAY<{element_type}>")


def test_rejected_rows_are_quarantined_with_reasons(spark, tmp_path):
    rejected_rows = [
        ("k", None, "null_vector"),
        ("k", [None], "null_element"),
        ("m", [1], "mixed_lengths"),
        ("m", [], "mixed_lengths"),
        (None, [1, 2], "null_key"),
        (None, [1], "null_key"),
    ]
    rows = [("k", [1, 2]), ("k", [1, 3]), *(row[:2] for row in rejected_rows)]
    vectors = make_df(spark, rows, "vec_key STRING, vec ARRAY<BIGINT>")
    sums = write_vector_sums(vectors, f"{tmp_path}/out")
    assert collect_sorted_rows(sums) == [("k", 0, 2, 2), ("k", 1, 5, 2)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"))
        == rejected_rows
    )


@pytest.mark.parametrize("faulty", [None, [1, None], [1]])
def test_strict_sum_fails_on_any_rejected_row(spark, faulty):
    with pytest.raises(InvalidInputError):
        sum_vectors(make_vectors_df(spark, [[1, 2], faulty]), strict=True)


def test_sum_fails_on_64_bit_overflow(spark, either_ansi_mode):
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        sum_vectors(make_vectors_df(spark, [[2**63 - 1], [1]])).accepted.collect()


def test_overflow_is_ignored_for_rejected_key(spark):
    assert (
        sum_vectors(
            make_vectors_df(spark, [[2**63 - 1], [1], [1, 2]])
        ).accepted.collect()
        == []
    )


def test_finite_sum_of_doubles_avoids_intermediate_overflow(spark):
    rows = [[1.5e308, 1.5e308], [1.5e308, 1.5e308], [-1.5e308, -math.inf]]
    total = sum_all_vectors(make_vectors_df(spark, rows, "DOUBLE").coalesce(1)).accepted
    assert total.first().vec == [1.5e308, -math.inf]


@pytest.mark.parametrize(
    ("vectors", "element_type", "expected"),
    [
        ([[1, 2, 4], [1, 3, 9], None], "BIGINT", [2, 5, 13]),
        ([[0.5, 1.25], [1.5, -0.25]], "DOUBLE", [2.0, 1.0]),
        ([[], []], "BIGINT", []),
        ([], "BIGINT", []),
        ([], "DOUBLE", []),
    ],
)
def test_sum_all_vectors_returns_single_vector(spark, vectors, element_type, expected):
    total = sum_all_vectors(make_vectors_df(spark, vectors, element_type)).accepted
    assert collect_sorted_rows(total) == [(expected,)]


def test_sum_all_vectors_fails_on_mixed_lengths(spark):
    with pytest.raises(PySparkException, match="mixed_lengths"):
        sum_all_vectors(make_vectors_df(spark, [[1], []])).accepted.collect()


@pytest.mark.parametrize(
    ("after", "element_type", "equal"),
    [([1], "BIGINT", True), ([1.0], "DOUBLE", False)],
)
def test_integers_never_equal_doubles(spark, after, element_type, equal):
    tables = make_vectors_df(spark, [[1]]), make_vectors_df(
        spark, [after], element_type
    )
    assert collect_sorted_rows(compare_vector_tables(*tables)) == [("k", 1, 1, equal)]


def test_nan_and_null_compare_unequal_and_signed_zeros_compare_equal(spark):
    cases = {
        "empty": ([], [], True),
        "infinite": ([math.inf], [math.inf], True),
        "last bit": ([1.0], [math.nextafter(1.0, 2.0)], False),
        "longer": ([1.0], [1.0, 0.0], False),
        "nan": ([1.0, math.nan], [1.0, math.nan], False),
        "null element": ([None], [None], False),
        "null vector": (None, None, False),
        "order": ([1.0, 2.0], [2.0, 1.0], False),
        "zeros": ([0.0, -0.0], [-0.0, 0.0], True),
    }
    rows_by_side = (
        [(key, case[side]) for key, case in cases.items()] for side in range(2)
    )
    tables = (
        make_df(spark, rows, "vec_key STRING, vec ARRAY<DOUBLE>")
        for rows in rows_by_side
    )
    expected = [(key, 1, 1, equal) for key, (*_, equal) in cases.items()]
    assert collect_sorted_rows(compare_vector_tables(*tables)) == expected


def test_each_hot_key_is_exported_to_separate_file(spark, tmp_path):
    keys = ["hot"] * 300 + ["warm"] * 200 + [f"k{n}" for n in range(400)]
    rows = [(key, [n]) for n, key in enumerate(keys)]
    vectors = make_df(spark, rows, "vec_key STRING, vec ARRAY<BIGINT>")
    files = read_part_files(export_vectors(vectors, f"{tmp_path}/out"))
    keys_by_file = [[line.partition("\t")[0] for line in lines] for lines in files]
    assert ["hot"] * 300 in keys_by_file and ["warm"] * 200 in keys_by_file
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert sorted(sum(files, [])) == sorted(f"{key}\t{n}" for key, (n,) in rows)
