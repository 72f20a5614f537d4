"""Read plain and keyed text files, one paragraph per line.

Files are read in splits, so many tasks can process one large file in parallel. Lines end with CRLF,
CR or LF. A leading byte-order mark is dropped, and files whose names start with ``_`` or ``.`` are
skipped.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    element_at,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
)

from corpus_stats.functions.text import KEY_SEPARATOR, is_hidden_file
from corpus_stats.operators.paragraphs import split_keys
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.session import get_total_cores, default_settings
from corpus_stats.sources.filesystem import is_glob, qualify_path, split_path_list

# Files, folders or globs, given as a sequence or a comma-separated string.
InputPaths = str | Sequence[str]


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings to list files with one task per core instead of Spark's one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_total_cores(spark)
        )
    }


def _unquote(uri_part: Column) -> Column:
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))


def select_line_columns(df: DataFrame, folder_depth: int | None = None) -> DataFrame:
    """Select line and file metadata columns from a batch or streaming text scan.

    ``line`` holds the raw bytes; ``text`` replaces malformed UTF-8 with U+FFFD. ``folder`` is the
    file's parent or the path component at ``folder_depth``, whichever is shallower. Unused columns
    are pruned, so they add no cost.
    """
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    parts = array_remove(split(path, "/"), "")
    folder = element_at(parts, least(size(parts) - 1, lit(folder_depth)))
    return df.filter(~is_hidden_file(name)).select(
        path.alias("file_path"),
        _unquote(folder).alias("folder"),
        _unquote(name).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
        make_valid_utf8("value").alias("text"),
    )


def _group_disjoint_paths(
    spark: SparkSession, entries: Sequence[str]
) -> list[list[str]]:
    """Group entries that cannot overlap: distinct non-glob paths of the same depth."""
    groups = defaultdict(list)
    path_counts = Counter()
    for index, entry in enumerate(entries):
        if is_glob(entry):
            groups[index].append(entry)
        else:
            path = qualify_path(spark, entry)
            path_counts[path] += 1
            groups[path.count("/"), path_counts[path]].append(entry)
    return list(groups.values())


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    try:
        with default_settings(spark, get_listing_settings(spark)):
            return select_line_columns(spark.read.text(paths, recursiveFileLookup=True))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing_path = error.getMessageParameters()["path"]
        raise FileNotFoundError(f"input matches nothing: {missing_path}") from error


def read_lines(spark: SparkSession, inputs: InputPaths) -> DataFrame:
    """Read the inputs as one row per line, with the columns of ``select_line_columns``.

    Folders are read recursively. A file is read once for every entry that matches it, and an entry
    that matches nothing raises ``FileNotFoundError``.
    """
    entries = split_path_list(inputs) if isinstance(inputs, str) else list(inputs)
    if not entries or not all(entries):
        raise ValueError(f"every input needs a path: {inputs!r}")
    # A single scan deduplicates files, so entries that may overlap are scanned separately.
    scans = [_scan(spark, paths) for paths in _group_disjoint_paths(spark, entries)]
    return reduce(DataFrame.unionByName, scans)


def read_keyed_lines(
    spark: SparkSession, inputs: InputPaths, separator: str = KEY_SEPARATOR
) -> DataFrame:
    """Read lines with ``read_lines`` and split each into ``line_key`` and ``text``."""
    return split_keys(read_lines(spark, inputs), "text", separator)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob, adding a 1-based ``line_no`` within each file.

    Lines are numbered within their split and offset by the line count of the file's earlier splits,
    which avoids sorting a file or moving it into a single partition.
    """
    split_cols = ["file_path", "split_start"]
    # Materialised so that counting and numbering see the same splits and the same ids.
    lines_df = materialize(
        read_lines(spark, [path])
        .drop("line")
        .withColumn("_id", monotonically_increasing_id())
    )
    running_count = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_cols)
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(
            *split_cols, "_lines", (running_count - col("_last_id")).alias("_shift")
        )
    )
    line_no = (col("_id") + col("_shift")).alias("line_no")
    numbered_df = LookupTable(offsets_df, *split_cols, frequency="_lines").join(
        lines_df
    )
    return numbered_df.select("file_path", "folder", "file_name", line_no, "text")
