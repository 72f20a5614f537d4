"""Store one mergeable summary per source so that any subset of sources can be combined later."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from corpus_stats import schemas
from corpus_stats.operators.counting import word_moments
from corpus_stats.operators.summaries import net_moments, negate_moments
from corpus_stats.sources.store import TableSpec, TableStore

# Number of hash partitions for sources. Hashing gives any source a safe partition name, keeps null
# distinct from the empty string and bounds the file count regardless of the number of sources.
NUM_SOURCE_BUCKETS = 64

_GROUP_COLUMNS = ("folder", "source")


def _source_bucket(source: Column) -> Column:
    return pmod(xxhash64(source), lit(NUM_SOURCE_BUCKETS)).cast("int")


class SourceSummaries:
    """Moments per ``source`` and word. Reading or replacing a source touches only its partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        moments_spec = TableSpec(
            schema=f"source STRING, {schemas.WORD_MOMENTS}, folder INT",
            combine=partial(net_moments, by=_GROUP_COLUMNS),
            partition_by=["folder"],
        )
        self.store = TableStore(spark, path, {"moments": moments_spec})

    def add(self, paragraphs: DataFrame, load: str | None = None) -> None:
        """Add paragraphs to their sources' summaries. A named ``load`` is applied only once."""
        self.store.upsert({"moments": self._summarize(paragraphs)}, load)

    def replace(self, source: str | None, paragraphs: DataFrame) -> None:
        """Atomically replace a source's summary with one computed from ``paragraphs``."""
        new_moments = self._summarize(
            paragraphs.withColumn("source", lit(source).cast("string"))
        )
        delta = net_moments(
            new_moments.unionByName(negate_moments(self._stored([source]))),
            by=_GROUP_COLUMNS,
        )
        self.store.upsert({"moments": delta})

    def read(self, sources: Sequence[str | None] | None = None) -> DataFrame:
        """Return the summaries for the given sources, or for all sources by default."""
        stored_df = (
            self.store.read("moments") if sources is None else self._stored(sources)
        )
        return stored_df.drop("folder")

    def _stored(self, sources: Sequence[str | None]) -> DataFrame:
        source_literals = [lit(source).cast("string") for source in sources]
        source_filter = col("source").isin(source_literals) | (
            col("source").isNull() & (None in sources)
        )
        partition_filter = col("folder").isin(
            [_source_bucket(literal) for literal in source_literals]
        )
        return self.store.read("moments").filter(partition_filter & source_filter)

    @staticmethod
    def _summarize(paragraphs: DataFrame) -> DataFrame:
        bucketed_df = paragraphs.withColumn("folder", _source_bucket(col("source")))
        return word_moments(bucketed_df, by=_GROUP_COLUMNS)
