"""Read input Parquet tables from a data folder and save results for downstream jobs."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpus_stats import schemas
from corpus_stats.functions.moments import STATISTIC_COLUMNS
from corpus_stats.session import get_total_cores
from corpus_stats.sources.filesystem import (
    escape_glob,
    get_parquet_layout,
    qualify_path,
    validate_output_path,
)

# Spark's default minimum split size. Spark also never splits a file within a row group.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    path = f"{escape_glob(data_dir)}/{name}.parquet"
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan only if it would use at most half the cores.

    Tokenising costs far more than reading, so a small table is worth one shuffle. A large table
    already has enough splits and is returned unchanged.
    """
    spark = df.sparkSession
    min_tasks = get_total_cores(spark) // 2 + 1
    # Use the JVM array directly because DataFrame.inputFiles copies every file name to Python.
    files = df._jdf.inputFiles()
    if not 0 < len(files) < min_tasks:
        return df
    size_bytes, row_groups = get_parquet_layout(spark, unquote(files[0]))
    estimated_tasks = len(files) * min(
        row_groups, math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    )
    return (
        df if estimated_tasks >= min_tasks else df.repartition(get_total_cores(spark))
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelise tokenising or parsing."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new Parquet folder."""
    validate_output_path(df.sparkSession, path)
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed and sorted by ``key``, so joins on that key do not shuffle it."""

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    @contextmanager
    def _named(self) -> Iterator[str]:
        """Temporarily register an external table and yield its name.

        Spark supports bucketing only through a catalog. Dropping the table keeps its files.
        """
        table_name = f"bucketed_{uuid.uuid4().hex}"
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
            f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def append(self, df: DataFrame) -> None:
        """Append rows as one new file per bucket. Columns must be in schema order."""
        with self._named() as table_name:
            df.repartition(self.buckets, self.key).write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        with self._named() as table_name:
            return self.spark.table(table_name)


def _validate_stats_schema(df: DataFrame, description: str) -> None:
    expected = StructType.fromDDL(schemas.WORD_STATS).simpleString()
    actual = df.schema.simpleString()
    if actual != expected:
        raise ValueError(
            f"{description} is not a statistics table: {actual}, expected {expected}"
        )


def save_stats_table(stats_df: DataFrame, path: str) -> None:
    """Save word statistics losslessly to a new Parquet folder."""
    stats_df = stats_df.select("word", *STATISTIC_COLUMNS)
    _validate_stats_schema(stats_df, "the table to save")
    write_table(stats_df, path)


def load_stats_table(spark: SparkSession, path: str) -> DataFrame:
    """Load saved word statistics, raising ``ValueError`` on a schema mismatch."""
    pattern = escape_glob(path)
    _validate_stats_schema(
        spark.read.option("mergeSchema", True).parquet(pattern), path
    )
    return spark.read.schema(schemas.WORD_STATS).parquet(pattern)
