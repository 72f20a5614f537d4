"""Base class for streaming jobs, providing exactly-once upserts and checkpoint recovery."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpus_stats.plans.lineage import cached
from corpus_stats.session import (
    get_total_cores,
    default_settings,
    is_local,
    get_shuffle_partitions,
)
from corpus_stats.sources.store import TableSpec, TableStore
from corpus_stats.sources.text_files import get_listing_settings

# State grows with the stream, so keep it on disk and checkpoint only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_FEED = "feed"


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = _STATE_STORE_SETTINGS | get_listing_settings(spark)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(get_total_cores(spark))
    return settings


def get_batch_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used by micro-batches."""
    with default_settings(spark, _get_stream_settings(spark)):
        return get_shuffle_partitions(spark)


class StreamJob(ABC):
    """A streaming job that upserts each micro-batch into a ``TableStore`` under ``path``.

    Spark's checkpoint gives a replayed batch the same ID and rows, and the store commits that ID
    atomically with the batch's changes. A job can therefore be stopped at any time and restarted
    on the same path. There is no watermark, so late data is never dropped.
    """

    tables: ClassVar[Mapping[str, TableSpec]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, self.tables)
        self._batch_caches = ExitStack()

    def standing_folder(self, name: str) -> str:
        """Return a unique path for a static table read by all batches and kept with the store."""
        return f"{self.store.path}/_standing/{name}-{uuid.uuid4().hex}"

    def for_this_batch(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame that ``changes`` reuses, and unpersist it when the batch ends."""
        return self._batch_caches.enter_context(cached(df))

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply any streaming transformations that need state across batches."""
        return feed

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to upsert into each table for one micro-batch."""

    def check(self, changes: Mapping[str, DataFrame]) -> Mapping[str, Any]:
        """Validate a batch's changes and return its commit metadata. Raise to fail the batch."""
        return {}

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if unset."""
        spark = feed.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(feed)
            .writeStream.foreachBatch(self._upsert)
            .option("checkpointLocation", f"{self.store.path}/_checkpoint")
            .trigger(**trigger)
        )
        with default_settings(spark, _get_stream_settings(spark)):
            return writer.start()

    def run(self, feed: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        spark = feed.sparkSession
        with default_settings(spark, get_listing_settings(spark)):
            self.start(feed, every).awaitTermination()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.is_applied(_FEED, batch_id):
            # Already committed, but the batch must be consumed to advance the state of ``prepare``.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._batch_caches:
            changes = self.changes(batch_df)
            self.store.upsert(changes, _FEED, batch_id, self.check(changes))
