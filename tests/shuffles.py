"""Measure the shuffle writes of a code block using a dedicated Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleWriteMetrics:
    """Total shuffle records and bytes written across all tasks."""

    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffles(spark: SparkSession, folder: Path) -> Iterator[ShuffleWriteMetrics]:
    """Log Spark events to a new ``folder`` and yield shuffle metrics, populated only on exit."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = ShuffleWriteMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as event_log:
        for line in event_log:
            if task_metrics := json.loads(line).get("Task Metrics"):
                totals.rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals.bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
