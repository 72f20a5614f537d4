"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Text processing is expensive per byte, so even small partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and batches generate the same code; a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "corpus-stats") -> SparkSession:
    """Get or create the CLI's SparkSession. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_total_cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the cluster's total core count."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
