"""Structured Streaming file sources for landing directories. Files must appear atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from corpus_stats.session import get_total_cores
from corpus_stats.sources.filesystem import is_glob, qualify_path
from corpus_stats.sources.text_files import select_line_columns

# Cap micro-batch input per core to bound shuffle size, even when catching up after an outage.
BATCH_BYTES_PER_CORE = 128 << 20


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark ignores new files modified more than a week before the latest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * get_total_cores(spark)
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory or a glob of directories."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files under a directory or glob, as in ``read_lines``.

    Regardless of nesting depth, a file's ``folder`` is the directory matched by the glob or, for
    a plain path, the immediate subdirectory of ``path`` that contains the file.
    """
    depth = sum(map(bool, qualify_path(spark, path).split("/"))) + (not is_glob(path))
    return select_line_columns(
        _build_stream_reader(spark, files_per_batch).text(path), depth
    )
