"""Command-line interface. Run ``python -m corpus_stats --help`` to list the available jobs."""

import argparse
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from corpus_stats import schemas
from corpus_stats.functions.text import KEY_SEPARATOR
from corpus_stats.jobs.count_files import (
    count_keyed_files,
    count_text_files,
    count_wrapped_files,
)
from corpus_stats.jobs.folder_runs import FolderRuns
from corpus_stats.jobs.merge import merge_stats_folders, merge_summary_tables
from corpus_stats.jobs.vectors import export_vectors, write_vector_sums
from corpus_stats.operators.counting import document_word_stats
from corpus_stats.queries.catalog import all_queries, accepts_output_dir
from corpus_stats.session import build_session
from corpus_stats.sources.feeds import read_parquet_stream, read_text_stream
from corpus_stats.sources.filesystem import validate_output_path, split_path_list
from corpus_stats.sources.tables import (
    save_stats_table,
    repartition_if_needed,
    write_table,
)
from corpus_stats.streaming import monitoring, word_stats

Command = Callable[[SparkSession, Namespace], None]

# Maps each streaming job name to its class, its source schema (None for text files) and a
# description of the static table it requires, if any.
_STREAM_JOBS = {
    "folder-stats": (word_stats.FolderWordStats, None, None),
    "word-stats": (word_stats.RunningWordStats, schemas.PARAGRAPHS, None),
    "daily-stats": (word_stats.DailyWordStats, schemas.PARAGRAPHS, None),
    "master-stats": (word_stats.MasterStats, schemas.STATS_LINES, "the log of runs"),
    "counters": (monitoring.IngestCounters, schemas.PARAGRAPHS, None),
    "new-words": (monitoring.NewWords, schemas.PARAGRAPHS, "the known words"),
    "trending-words": (monitoring.TrendingWords, schemas.PARAGRAPHS, None),
    "unusual-counts": (monitoring.WordCountAnomalies, schemas.PARAGRAPHS, "a summary"),
}


def _count(spark: SparkSession, args: Namespace) -> None:
    """Compute word statistics for plain text files with one paragraph per line."""
    counters = count_text_files(spark, args.inputs, args.output, args.files)
    print(json.dumps(counters._asdict()))


def _run_count_keyed(spark: SparkSession, args: Namespace) -> None:
    """Compute word statistics for the text field of key<TAB>text files."""
    counters = count_keyed_files(
        spark, args.inputs, args.output, args.separator, args.files
    )
    print(json.dumps(counters._asdict()))


def _run_count_blocks(spark: SparkSession, args: Namespace) -> None:
    """Compute word statistics for hard-wrapped text files with blank lines between paragraphs."""
    count_wrapped_files(spark, args.inputs, args.output, args.files)


def _run_count_table(spark: SparkSession, args: Namespace) -> None:
    """Compute word statistics for a multi-line text column of a Parquet table."""
    documents = repartition_if_needed(spark.read.parquet(args.table))
    save_stats_table(document_word_stats(documents, args.text_column), args.output)


def _run_count_folders(spark: SparkSession, args: Namespace) -> None:
    """Compute word statistics per subfolder and merge the results; rerun to resume."""
    validate_output_path(spark, args.output)
    runs = FolderRuns(spark, args.input_root, args.work_dir)
    for folder, counters in runs.run(args.stop_after).items():
        print(json.dumps({"folder": folder, **counters._asdict()}))
    if all(runs.outputs().values()):
        runs.merge(args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the text output folders of earlier runs."""
    inputs = [path for paths in args.inputs for path in split_path_list(paths)]
    merge_stats_folders(
        spark, inputs, args.output, args.quarantine, args.strict, args.files
    )


def _run_merge_tables(spark: SparkSession, args: Namespace) -> None:
    """Merge flat or nested Parquet summary tables."""
    merge_summary_tables(
        [spark.read.parquet(path) for path in args.tables], args.output
    )


def _run_sum_vectors(spark: SparkSession, args: Namespace) -> None:
    """Sum the vec column of a Parquet table element-wise, grouped by vec_key."""
    write_vector_sums(spark.read.parquet(args.table), args.output, args.strict)


def _run_export_vectors(spark: SparkSession, args: Namespace) -> None:
    """Write the vec_key and vec columns of a Parquet table as key<TAB>v1,v2,... lines."""
    export_vectors(spark.read.parquet(args.inputs), args.output, args.files)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and save the result as Parquet."""
    validate_output_path(spark, args.output)
    query = all_queries()[args.name]
    if args.store and not accepts_output_dir(query):
        raise ValueError(f"{args.name} stores nothing besides its result")
    options = {"output": args.store} if args.store else {}
    write_table(query(spark, args.data_dir, **options), args.output)


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored tables as files land in a folder; rerun to resume."""
    job_class, schema, table_description = _STREAM_JOBS[args.job]
    if table_description and not args.table:
        raise ValueError(f"{args.job} needs --table with {table_description}")
    static_tables = [spark.read.parquet(args.table)] if table_description else []
    job = job_class(spark, args.store, *static_tables)
    stream_df = (
        read_parquet_stream(spark, args.feed, schema)
        if schema
        else read_text_stream(spark, args.feed)
    )
    job.run(stream_df, args.every)
    if args.export:
        write_table(job.result(), args.export)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="corpus-stats", description="Per-word statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_text_command(
        name: str, handler: Command, **input_kwargs: str
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("inputs", **input_kwargs)
        subparser.add_argument("output", help="a new folder")
        subparser.add_argument(
            "--files", type=_positive_int, help="the number of output files"
        )
        return subparser

    paths_help = "comma-separated files, folders or globs"
    add_text_command("count", _count, help=paths_help)
    add_text_command("count-blocks", _run_count_blocks, help="a file, folder or glob")

    keyed_parser = add_text_command("count-keyed", _run_count_keyed, help=paths_help)
    keyed_parser.add_argument(
        "--separator", default=KEY_SEPARATOR, help="default: a tab"
    )

    merge_parser = add_text_command("merge", _merge, nargs="+", help=paths_help)
    merge_parser.add_argument(
        "--quarantine", help="folder for invalid lines; default: OUTPUT-quarantine"
    )
    merge_parser.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )

    table_parser = add_command("count-table", _run_count_table)
    table_parser.add_argument("table", help="a Parquet file or folder")
    table_parser.add_argument("output", help="a new folder")
    table_parser.add_argument("--text-column", default="text")

    folders_parser = add_command("count-folders", _run_count_folders)
    folders_parser.add_argument(
        "input_root", help="the folder that holds the input folders"
    )
    folders_parser.add_argument(
        "work_dir", help="where the output of each input folder is kept"
    )
    folders_parser.add_argument("output", help="a new folder")
    folders_parser.add_argument(
        "--stop-after", type=_positive_int, help="count at most so many folders now"
    )

    merge_tables_parser = add_command("merge-tables", _run_merge_tables)
    merge_tables_parser.add_argument(
        "tables", nargs="+", help="Parquet files or folders"
    )
    merge_tables_parser.add_argument("output", help="a new folder")

    sum_parser = add_command("sum-vectors", _run_sum_vectors)
    sum_parser.add_argument("table", help="a Parquet file or folder")
    sum_parser.add_argument("output", help="a new folder")
    sum_parser.add_argument(
        "--strict", action="store_true", help="fail on any unusable vector"
    )
    add_text_command(
        "export-vectors", _run_export_vectors, help="a Parquet file or folder"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query_parser.add_argument("output", help="a new folder")
    query_parser.add_argument(
        "--store", help="where to keep the query's tables, model or quarantine"
    )

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument("job", choices=_STREAM_JOBS)
    watch_parser.add_argument(
        "feed", help="the folder, or glob of folders, in which files land"
    )
    watch_parser.add_argument(
        "store", help="the folder of the job's tables and checkpoint"
    )
    watch_parser.add_argument(
        "--table", help="the Parquet table that the job compares the feed with"
    )
    mode_group = watch_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, with batches this far apart: '5 minutes'"
    )
    mode_group.add_argument(
        "--export", help="a new folder for a plain Parquet copy of the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"corpus-stats: {error}", file=sys.stderr)
        return 1
    return 0
