"""Resumable per-folder word statistics. An interruption loses only the folders in progress."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from corpus_stats import schemas
from corpus_stats.functions.moments import sum_moments
from corpus_stats.jobs.count_files import Counters, count_text_files
from corpus_stats.operators.counting import with_mean_and_variance
from corpus_stats.session import default_settings
from corpus_stats.sources.filesystem import (
    make_staging_path,
    escape_glob,
    exists,
    is_complete,
    commit_path,
    validate_output_path,
    list_subfolders,
)
from corpus_stats.sources.tables import write_table
from corpus_stats.sources.text_files import get_listing_settings
from corpus_stats.sources.text_output import read_stats_text

_MERGED_SCHEMA = f"word STRING, folder_count BIGINT, {schemas.STATISTIC_FIELDS}"


class FolderRuns:
    """Writes one statistics output under ``work_dir`` per direct subfolder of ``input_root``.

    A folder is done once one of its attempts, ``<work_dir>/<folder>/attempt-<n>``, is marked
    complete. Incomplete attempts are left in place and never read.
    """

    def __init__(self, spark: SparkSession, input_root: str, work_dir: str) -> None:
        if not exists(spark, input_root):
            raise FileNotFoundError(f"input folder does not exist: {input_root}")
        self.spark = spark
        self.input_root = input_root
        self.work_dir = work_dir

    def outputs(self) -> dict[str, str | None]:
        """Map each input folder to its completed output path, or None if it is still pending."""
        return {
            folder: next(
                (
                    path
                    for path in self._attempts(folder)
                    if is_complete(self.spark, path)
                ),
                None,
            )
            for folder in list_subfolders(self.spark, self.input_root)
        }

    def run(
        self, stop_after: int | None = None, max_workers: int = 4
    ) -> dict[str, Counters]:
        """Process all pending folders, or only the first ``stop_after`` of them.

        Up to ``max_workers`` folders run concurrently so small ones do not leave the cluster idle.
        """
        pending = [folder for folder, output in self.outputs().items() if not output][
            :stop_after
        ]
        count_folder = inheritable_thread_target(self.spark)(self._count)
        with default_settings(self.spark, get_listing_settings(self.spark)):
            with ThreadPoolExecutor(max_workers) as pool:
                return dict(zip(pending, pool.map(count_folder, pending)))

    def merge(self, output: str) -> DataFrame:
        """Merge the folder outputs into a new table, with a ``folder_count`` for each word."""
        validate_output_path(self.spark, output)
        outputs = self.outputs()
        if missing := [folder for folder, path in outputs.items() if not path]:
            raise RuntimeError(
                f"cannot merge before these folders are counted: {missing}"
            )
        if outputs:
            stats = read_stats_text(self.spark, *outputs.values())
        else:
            stats = self.spark.createDataFrame([], schemas.WORD_STATS)
        merged = stats.groupBy("word").agg(
            count("*").alias("folder_count"), *sum_moments()
        )
        # Write to a staging path first so an interruption leaves the output path free for a retry.
        staging_path = make_staging_path(self.spark, output)
        write_table(with_mean_and_variance(merged), staging_path)
        commit_path(self.spark, staging_path, output)
        return self.spark.read.schema(_MERGED_SCHEMA).parquet(escape_glob(output))

    def _attempts(self, folder: str) -> list[str]:
        parent = f"{self.work_dir}/{folder}"
        return [
            f"{parent}/{attempt}" for attempt in list_subfolders(self.spark, parent)
        ]

    def _count(self, folder: str) -> Counters:
        attempt_path = (
            f"{self.work_dir}/{folder}/attempt-{len(self._attempts(folder)) + 1}"
        )
        return count_text_files(
            self.spark, [escape_glob(f"{self.input_root}/{folder}")], attempt_path
        )
