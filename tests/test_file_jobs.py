"""End-to-end tests for file-based jobs, run through the CLI where a command exists."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from corpus_stats.cli import main
from corpus_stats.jobs.count_files import count_text_files
from corpus_stats.jobs.folder_runs import FolderRuns
from corpus_stats.sources.tables import load_stats_table
from corpus_stats.sources.text_output import read_stats_text
from tests.helpers import (
    collect_by_key,
    make_df,
    read_part_files,
    reference_word_stats,
    collect_sorted_rows,
    snapshot_mtimes,
    write_files,
)

FILES = {
    "first/a.txt": "The cat, the hat.\nTHE dog--the cat; the end[1]\n",
    "second/b.txt": "\nthe dog? Dog!\n",
}
EXPECTED_STATS = reference_word_stats("".join(FILES.values()).splitlines())


@pytest.fixture
def corpus(spark, tmp_path):
    return write_files(tmp_path / "corpus", FILES)


def test_count_writes_sorted_lines_and_reports_counters(corpus, tmp_path, capsys):
    assert (
        main(
            ["count", f"{corpus}/first,{corpus}/s*", f"{tmp_path}/out", "--files", "1"]
        )
        == 0
    )
    assert read_part_files(tmp_path / "out") == [
        [
            "[1]\t1,1,1,1.0,0.0",
            "cat\t2,2,2,1.0,0.0",
            "dog\t2,2,2,1.0,0.0",
            "dog!\t1,1,1,1.0,0.0",
            "end\t1,1,1,1.0,0.0",
            "hat\t1,1,1,1.0,0.0",
            "the\t3,6,14,2.0,0.666666666666667",
        ]
    ]
    assert (tmp_path / "out" / "_SUCCESS").exists()
    counters = json.loads(capsys.readouterr().out)
    assert counters == {"input_documents": 4, "output_words": 11, "input_words": 7}


@pytest.mark.parametrize(("content", "lines"), [("", 0), ("\n.\n", 2)])
def test_input_without_words_writes_empty_output_with_success_marker(
    spark, tmp_path, content, lines
):
    input_dir = write_files(tmp_path / "in", {"file": content})
    assert count_text_files(spark, input_dir, f"{tmp_path}/out") == (lines, 0, 0)
    assert (tmp_path / "out" / "_SUCCESS").exists()
    assert read_stats_text(spark, f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize("command", ["count", "count-keyed", "merge"])
def test_invalid_arguments_fail_before_any_write(corpus, tmp_path, command):
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(SystemExit):
        main([command, corpus])
    assert main([command, f"{corpus}/missing", f"{tmp_path}/out"]) == 1
    assert main([command, f"{corpus},", f"{tmp_path}/out"]) == 1
    assert main([command, f"{corpus}/first", f"{corpus}/second"]) == 1
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("separator", "options"), [("\t", []), ("|", ["--separator", "|"])]
)
def test_count_keyed_ignores_keys_and_counts_lines_separately(
    spark, tmp_path, separator, options
):
    lines = "k1\tRed red blue\nk1\tred green\nno tab here\n\tblue\n".replace(
        "\t", separator
    )
    input_dir = write_files(tmp_path / "in", {"keyed": lines})
    assert main(["count-keyed", input_dir, f"{tmp_path}/out", *options]) == 0
    assert collect_by_key(read_stats_text(spark, f"{tmp_path}/out")) == {
        "blue": (2, 2, 2, 1.0, 0.0),
        "green": (1, 1, 1, 1.0, 0.0),
        "red": (2, 3, 5, 1.5, 0.25),
    }


def test_blocks_can_span_line_ranges(spark, tmp_path):
    blocks = ["a a\nb", "a\n" * 70_000 + "b", "a"]
    input_dir = write_files(
        tmp_path / "in", {"long": "\n \t\n".join(blocks), "short": "a\r\na"}
    )
    assert main(["count-blocks", input_dir, f"{tmp_path}/out"]) == 0
    assert collect_by_key(
        read_stats_text(spark, f"{tmp_path}/out")
    ) == reference_word_stats([*blocks, "a a"])


def test_staged_merge_matches_single_run(spark, corpus, tmp_path):
    for name in ("first", "second"):
        main(["count", f"{corpus}/{name}", f"{tmp_path}/{name}"])
    main(["merge", f"{tmp_path}/first", f"{tmp_path}/stage", "--strict"])
    main(
        [
            "merge",
            f"{tmp_path}/stage",
            f"{tmp_path}/second",
            f"{tmp_path}/out",
            "--strict",
        ]
    )
    assert collect_by_key(read_stats_text(spark, f"{tmp_path}/out")) == EXPECTED_STATS


def test_merge_quarantines_invalid_lines_or_fails_in_strict_mode(spark, tmp_path):
    # The malformed lines are synthetic test data.
    run_dir = write_files(
        tmp_path / "run", {"part": "big\t1.0E7,1E7,10000000\nfrac\t1.5,2,4\n no tab"}
    )
    assert main(["merge", run_dir, f"{tmp_path}/out", "--strict"]) == 1
    assert not (tmp_path / "out").exists()
    assert main(["merge", run_dir, f"{tmp_path}/out"]) == 0
    assert read_part_files(tmp_path / "out") == [
        ["big\t10000000,10000000,10000000,1.0,0.0"]
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out-quarantine").select(
        "line", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (" no tab", "no_tab"),
        ("frac\t1.5,2,4", "not_whole"),
    ]


def test_overflow_raises_and_writes_no_success_marker(either_ansi_mode, tmp_path):
    run_dir = write_files(tmp_path / "run", {"part": f"w\t1,1,{2**63 - 1}\nw\t1,1,1\n"})
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="does not fit in 64 bits"
    ):
        main(["merge", run_dir, f"{tmp_path}/out"])
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_restart_skips_completed_folders_and_reprocesses_incomplete_ones(
    spark, corpus, tmp_path
):
    work_dir = tmp_path / "work"
    args = ["count-folders", corpus, str(work_dir), f"{tmp_path}/out"]
    assert main([*args, "--stop-after", "1"]) == 0
    with pytest.raises(RuntimeError, match="second"):
        FolderRuns(spark, corpus, str(work_dir)).merge(f"{tmp_path}/out")
    # Simulate partial output from a run interrupted mid-write.
    write_files(work_dir, {"second/attempt-1/part-0": "the\t99,99,99,1.0,0.0\ndo"})
    completed_mtimes = snapshot_mtimes(work_dir / "first")

    assert main(args) == 0
    assert snapshot_mtimes(work_dir / "first") == completed_mtimes
    folder_counts = {"the": 2, "dog": 2}
    merged = collect_by_key(spark.read.parquet(f"{tmp_path}/out"))
    assert merged == {
        word: (folder_counts.get(word, 1), *stats)
        for word, stats in EXPECTED_STATS.items()
    }
    assert FolderRuns(spark, corpus, str(work_dir)).run() == {}


def test_tables_are_counted_and_merged(spark, tmp_path):
    stats_paths = []
    for n, body in enumerate(FILES.values()):
        make_df(spark, [(body,)], "body STRING").write.parquet(f"{tmp_path}/table-{n}")
        stats_paths.append(f"{tmp_path}/stats-{n}")
        main(
            [
                "count-table",
                f"{tmp_path}/table-{n}",
                stats_paths[-1],
                "--text-column",
                "body",
            ]
        )
    assert main(["merge-tables", *stats_paths, f"{tmp_path}/out"]) == 0
    assert (
        collect_by_key(load_stats_table(spark, f"{tmp_path}/out/stats"))
        == EXPECTED_STATS
    )


def test_vector_tables_are_summed_and_exported(spark, tmp_path):
    table_path = f"{tmp_path}/vectors"
    rows = [("k", [1, -2]), ("k", [3, 4]), ("k", None)]
    make_df(spark, rows, "vec_key STRING, vec ARRAY<INT>").write.parquet(table_path)
    assert main(["sum-vectors", table_path, f"{tmp_path}/out", "--strict"]) == 1
    assert main(["sum-vectors", table_path, f"{tmp_path}/out"]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/sums")) == [
        ("k", 0, 4, 2),
        ("k", 1, 2, 2),
    ]
    assert main(["export-vectors", table_path, f"{tmp_path}/text", "--files", "1"]) == 0
    assert sorted(*read_part_files(tmp_path / "text" / "lines")) == [
        "k\t1,-2",
        "k\t3,4",
    ]


def test_named_query_writes_result_and_retains_store_tables(spark, odd_dir, tmp_path):
    output_args = [f"{tmp_path}/out", "--store", f"{tmp_path}/store"]
    assert main(["query", "tokenize", odd_dir, *output_args]) == 1
    assert main(["query", "merge_latest_runs", odd_dir, *output_args]) == 0
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/out"))["the"] == (
        2,
        8,
        8,
        8,
        1.0,
        0.0,
    )
    runs_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/store/{n}") for n in ("runs", "quarantine")
    )
    assert collect_sorted_rows(runs_df.select("run_id")) == [(2,), (6,)]
    assert collect_sorted_rows(quarantine_df.select("run_id").distinct()) == [
        (2,),
        (6,),
    ]


def test_watch_exports_its_result(spark, corpus, tmp_path):
    store_dir = f"{tmp_path}/store"
    export_dir = f"{tmp_path}/export"
    assert main(["watch", "new-words", corpus, store_dir]) == 1
    assert (
        main(["watch", "folder-stats", corpus, store_dir, "--export", export_dir]) == 0
    )
    second_folder_df = (
        spark.read.parquet(export_dir).filter("folder = 'second'").drop("folder")
    )
    assert collect_by_key(second_folder_df) == reference_word_stats(["the dog? Dog!"])
