"""Tests for reading and writing text files."""

import gzip
import math

import pytest

from corpus_stats import word_stats
from corpus_stats.jobs.vectors import export_vectors
from corpus_stats.session import default_settings
from corpus_stats.sources.filesystem import split_path_list
from corpus_stats.sources.text_files import read_lines, read_numbered_lines
from corpus_stats.sources.text_output import (
    read_stats_text,
    read_vectors_text,
    write_stats_text,
)
from tests.helpers import (
    collect_by_key,
    make_df,
    read_part_files,
    get_physical_plan,
    collect_sorted_rows,
    make_texts_df,
    write_files,
)


def read_sorted_texts(spark, inputs):
    return sorted(row.text for row in read_lines(spark, inputs).collect())


def test_split_path_list_ignores_braced_and_escaped_commas():
    assert split_path_list(r"a,{b,{c,d}}/*.txt,e\,f") == [
        "a",
        "{b,{c,d}}/*.txt",
        r"e\,f",
    ]


def test_read_lines_handles_line_endings_bom_and_malformed_bytes(spark, tmp_path):
    # The malformed bytes are synthetic test data.
    files = {
        "ends": "a\r\nb\rc\n\nd",
        "mark": b"\xef\xbb\xbfe\n",
        "bad": b"f\xffg",
        "empty": "",
    }
    expected = ["", "a", "b", "c", "d", "e", "f\N{REPLACEMENT CHARACTER}g"]
    assert read_sorted_texts(spark, write_files(tmp_path, files)) == expected


def test_directories_are_read_recursively_skipping_hidden_files(spark, tmp_path):
    hidden = dict.fromkeys(["_x", "_k=v", ".y"], "hidden")
    files = {"a/b/c": "deep", "z.gz": gzip.compress(b"zipped"), **hidden}
    assert read_sorted_texts(spark, write_files(tmp_path, files)) == ["deep", "zipped"]


def test_file_is_read_once_per_matching_input_path(spark, tmp_path):
    root = write_files(tmp_path, {"x/a.txt": "a", "x/b.TXT": "b", "y/c.txt": "c"})
    inputs = f"{root}/x,{root}/x/,{root}/x/a.txt,{root}/{{x,y}}/*.txt"
    assert read_sorted_texts(spark, inputs) == ["a", "a", "a", "a", "b", "b", "c"]


def test_sibling_directories_share_one_file_scan(spark, tmp_path):
    root = write_files(tmp_path, {f"{n}/file": "a" for n in range(5)})
    lines = read_lines(spark, [f"{root}/{n}" for n in range(5)])
    assert get_physical_plan(lines).count("FileScan") == 1


@pytest.mark.parametrize("entry", ["missing", "*.log"])
def test_unmatched_input_path_raises_file_not_found(spark, tmp_path, entry):
    root = write_files(tmp_path, {"a.txt": "a"})
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{root}/a.txt,{root}/{entry}")


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_lines_are_numbered_across_file_splits(spark, tmp_path, broadcast_bytes):
    line_endings = ["\n", "\r\n", "\r"]
    content = "".join(f"line {n}{line_endings[n % 3]}" for n in range(1, 3001))
    root = write_files(tmp_path, {"long": content, "short": "line 1\nline 2"})
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with default_settings(spark, settings):
        assert read_lines(spark, root).rdd.getNumPartitions() > 10
        rows = read_numbered_lines(spark, root).collect()
    assert len(rows) == 3002
    assert all(row.text == f"line {row.line_no}" for row in rows)


def test_output_is_partitioned_by_word_and_sorted_in_byte_order(spark, tmp_path):
    words = ["a", "a\x01", "a!", "z", "é", "ｚ", "😀", *(f"w{n}" for n in range(50))]
    write_stats_text(
        word_stats(make_texts_df(spark, words * 2)), f"{tmp_path}/out", num_files=3
    )
    words_by_file = [
        [line.split("\t")[0] for line in part]
        for part in read_part_files(tmp_path / "out")
    ]
    assert len(words_by_file) == 3
    assert all(
        file_words == sorted(file_words, key=str.encode) for file_words in words_by_file
    )
    assert sorted(
        word for file_words in words_by_file for word in file_words
    ) == sorted(words)


def test_first_word_with_leading_bom_round_trips(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    stats = word_stats(make_texts_df(spark, [f"{bom}a {bom}b", f"{bom}a " * 3]))
    write_stats_text(stats, f"{tmp_path}/out [1]", num_files=1)
    assert collect_by_key(
        read_stats_text(spark, f"{tmp_path}/out [1]")
    ) == collect_by_key(stats)


def test_exported_doubles_round_trip_and_rejected_rows_are_quarantined(spark, tmp_path):
    doubles = [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1,
        2e23,
    ]
    valid_rows = [("", []), ("k", doubles), ("k", doubles)]
    rejected_rows = [("a\tb", [1.0], "unwritable_key"), ("k", None, "null_vector")]
    rows = valid_rows + [row[:2] for row in rejected_rows]
    vectors = make_df(spark, rows, "vec_key STRING, vec ARRAY<DOUBLE>")
    export_path = export_vectors(vectors, f"{tmp_path}/out")
    assert repr(
        collect_sorted_rows(read_vectors_text(spark, export_path, "double"))
    ) == repr(valid_rows)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"))
        == rejected_rows
    )
    with pytest.raises(FileExistsError):
        export_vectors(vectors, f"{tmp_path}/out")
