"""Approximate word statistics using sampling and sketches whose size is bounded for any vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    elt,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from corpus_stats.functions.columns import ColumnOrName
from corpus_stats.functions.moments import STATISTIC_COLUMNS
from corpus_stats.functions.text import words
from corpus_stats.operators.counting import term_counts, tokenize, word_stats
from corpus_stats.plans.lineage import materialize_with_metrics

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14
# Allow 64 MB of sketches per task. By default, Spark falls back to sort-based aggregation at 128
# groups, which sorts all of the task's words.
VOCABULARY_SKETCH_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

_SAMPLE_RESOLUTION = 1 << 32


def vocabulary_sketches(paragraphs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct words per group, omitting groups with no words."""
    sketch = hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch")
    return tokenize(paragraphs, by).groupBy(*by).agg(sketch)


def roll_up_vocabulary(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ``distinct_words`` for every prefix of ``by`` by merging the sketches.

    ``grain`` is the name of the last column in the prefix, or ``all`` for the grand total.
    """
    grains = map(lit, [*reversed(by), "all"])
    estimates = sketches.rollup(*by).agg(
        elt(bit_count(grouping_id()) + 1, *grains).alias("grain"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )
    return estimates.select("grain", *by, "distinct_words")


def frequent_words(
    paragraphs: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the heavy hitters above ``share`` of all tokens, in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of 1 / ``error`` words. The merged estimate never exceeds
    a word's true count, and undercounts it by at most ``error`` times ``token_total``.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    capacity = int(1 / error) + 1

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "count": pa.int64()})
        summary, token_count = schema.empty_table(), 0
        for batch in batches:
            tokens = batch[0].flatten()
            token_count += len(tokens)
            batch_counts = pa.table(pc.value_counts(tokens).flatten(), schema=schema)
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            terms, counts = (
                grouped.aggregate([("count", "sum")])
                .select(["word", "count_sum"])
                .columns
            )
            counts = counts.to_numpy()
            cutoff = (
                np.partition(counts, -capacity - 1)[-capacity - 1]
                if len(counts) > capacity
                else 0
            )
            summary = pa.table([terms, counts - cutoff], schema=schema).filter(
                counts > cutoff
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [token_count]], schema=schema)

    # Each summary includes the exact token count in a sentinel row with a null word.
    tokenized = paragraphs.select(words("text").alias("words"))
    summaries = tokenized.mapInArrow(summarize_partition, "word STRING, count BIGINT")
    merged, corpus_metrics = materialize_with_metrics(
        summaries.groupBy("word").agg(F.sum("count").alias("estimated_count")),
        tokens=F.sum(when(col("word").isNull(), col("estimated_count"))),
    )
    return (
        merged.filter(col("word").isNotNull())
        .withColumn("token_total", lit(corpus_metrics["tokens"]).cast("long"))
        .filter(col("estimated_count") >= (share - error) * col("token_total"))
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table of at most ``depth`` x ``width`` counters.

    Estimates never undercount. The probability of overcounting by more than e / ``width`` of all
    tokens is below exp(-``depth``). Sketches with the same dimensions merge by summing counters.
    """

    depth: int = 5
    width: int = 1 << 18

    def _slots(self, df: DataFrame) -> DataFrame:
        hashes = (xxhash64(lit(layer), "word") for layer in range(self.depth))
        slots = array(*(pmod(value, lit(self.width)).cast("int") for value in hashes))
        return df.select("*", posexplode(slots).alias("layer", "slot"))

    def build(self, paragraphs: DataFrame) -> DataFrame:
        """Build the counters (``layer``, ``slot``, ``total_count``) for a corpus."""
        counts = term_counts(paragraphs).withColumnRenamed("tf", "total_count")
        return self.merge(self._slots(counts))

    @staticmethod
    def merge(counters: DataFrame) -> DataFrame:
        """Merge the counters of several sketches into one sketch."""
        return counters.groupBy("layer", "slot").agg(
            F.sum("total_count").alias("total_count")
        )

    def estimate(self, counters: DataFrame, query_words: DataFrame) -> DataFrame:
        """Return ``estimated_count`` and the exact ``token_total`` per distinct queried ``word``."""
        count = coalesce("total_count", lit(0))
        token_total = counters.filter(col("layer") == 0).agg(F.sum(count)).scalar()
        return (
            self._slots(query_words.select("word").distinct())
            .join(counters, ["layer", "slot"], "left")
            .groupBy("word")
            .agg(F.min(count).alias("estimated_count"))
            .withColumn("token_total", coalesce(token_total, lit(0)))
        )


def sample_rows(
    df: DataFrame, key_cols: Sequence[ColumnOrName], fraction: float, seed: int
) -> DataFrame:
    """Take a deterministic Bernoulli sample, keeping each row with probability ``fraction``.

    Rows are selected by hashing the seed and ``key_cols``, which must uniquely identify a row.
    Unlike ``DataFrame.sample``, the result does not depend on partitioning or cluster size.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    hash_bucket = pmod(xxhash64(lit(seed), *key_cols), lit(_SAMPLE_RESOLUTION))
    return df.filter(hash_bucket < int(fraction * _SAMPLE_RESOLUTION))


def compute_sample_stats(sample: DataFrame) -> DataFrame:
    """Compute word statistics for a sample of paragraphs, with ``sample_size`` for scaling."""
    sample_size = sample.agg(F.count("*")).scalar().alias("sample_size")
    return word_stats(sample).select("word", sample_size, *STATISTIC_COLUMNS)
