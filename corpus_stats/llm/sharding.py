"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in functions.

A shard holds the documents whose hash starts with its prefix. A bucket over the byte limit is split
on the next bit without affecting other buckets, so shards that still fit stay stable as the corpus
grows. Building the directory shuffles only hashes and sizes; the text is shuffled once, on write.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from corpus_stats.llm.corpus import document_key, materialize_parquet, sanitized_text
from corpus_stats.plans.lineage import materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.sources.filesystem import escape_glob, validate_output_path
from corpus_stats.sources.tables import write_table

SHARD_BYTES = 32 << 20
HASH_BITS = 62

# Each pass computes bucket sizes at several depths to avoid a separate pass per split.
_SPARE_BITS = 2
_BITS_PER_PASS = 8


def _document_hash() -> Column:
    return shiftrightunsigned(xxhash64(*document_key()), 64 - HASH_BITS)


def _leading_bits(
    value: Column, bits: Column | int, total_bits: int = HASH_BITS
) -> Column:
    return call_function("shiftright", value, lit(total_bits) - bits)


def _buckets_in_depth_range(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` created by splitting their parent."""
    aggregates = [
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    buckets = (
        sizes.withColumns(
            {"n_docs": lit(1), "lowest": col("hash"), "highest": col("hash")}
        )
        .groupBy(_leading_bits(col("hash"), max_depth).alias("deepest"))
        .agg(*aggregates)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            "depth",
            _leading_bits(col("deepest"), col("depth"), max_depth).alias("prefix"),
        )
        .agg(*aggregates)
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    needs_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
    return (
        buckets.withColumn("exists", (col("depth") == 0) | parent_splits)
        .filter("exists")
        .select("depth", "prefix", "n_docs", "n_bytes", needs_split.alias("splits"))
    )


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the shard directory, with one row per shard.

    The columns are ``shard``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``fits``. Sizes
    are UTF-8 bytes of text. ``shard`` is a 1 bit followed by the ``depth`` bits of ``prefix``, so
    shard n splits into 2n and 2n + 1. Id and text are hashed together to avoid skew from duplicate
    texts and from null or duplicate ids. A single document, or rows with the same id and text,
    cannot be split. If they exceed ``max_bytes`` they get their own shard, which is the only case
    where ``fits`` is false.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = octet_length(sanitized_text()).cast("long").alias("n_bytes")
    sizes, metrics = materialize_with_metrics(
        docs.select(_document_hash().alias("hash"), n_bytes), total=F.sum("n_bytes")
    )
    min_shards = math.ceil((metrics["total"] or 0) / max_bytes)
    min_depth = 0
    max_depth = min(min_shards.bit_length() + _SPARE_BITS, HASH_BITS)
    leaves = []
    while True:
        needs_next_pass = col("splits") & (col("depth") == max_depth)
        buckets, metrics = materialize_with_metrics(
            _buckets_in_depth_range(sizes, min_depth, max_depth, max_bytes),
            undecided=count_if(needs_next_pass),
        )
        leaves.append(buckets.filter(~col("splits")))
        if not metrics["undecided"]:
            break
        in_bucket = _leading_bits(col("hash"), max_depth) == col("prefix")
        sizes = materialize_parquet(
            sizes.join(buckets.filter(needs_next_pass), in_bucket, "semi"), "oversized"
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)
    return reduce(DataFrame.union, leaves).select(
        expr("shiftleft(1L, depth) + prefix").alias("shard"),
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        (col("n_bytes") <= max_bytes).alias("fits"),
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add a ``shard`` column to ``docs``, replacing any existing column of that name.

    The join key is the hash prefix at the directory's minimum depth. Each slot lists the few shards
    under that prefix, so one deep split does not double the whole directory. ``shard`` is null for
    a new document whose bucket was empty when the directory was built.
    """
    slot_bits = directory.agg(F.min("depth")).first()[0] or 0
    slots = directory.groupBy(
        expr(f"shiftright(prefix, depth - {slot_bits}) AS slot")
    ).agg(
        collect_list(struct("shard", "depth", "prefix")).alias("shards"),
        F.sum("n_docs").alias("n_docs"),
    )
    hashed = docs.drop("shard").select(
        struct("*").alias("row"), _document_hash().alias("hash")
    )
    joined = LookupTable(slots, "slot", frequency="n_docs").join(
        hashed.withColumn("slot", _leading_bits(col("hash"), slot_bits)), "left"
    )
    matching_shards = F.filter(
        "shards", lambda shard: _leading_bits(col("hash"), shard.depth) == shard.prefix
    )
    return joined.withColumn("shard", get(matching_shards, 0)["shard"]).select(
        "row.*", "shard"
    )


def _repartition_by_shard(sharded: DataFrame, num_shards: int) -> DataFrame:
    """Repartition into as many partitions as there are shards.

    Shards at the same depth have consecutive ids, so few of them share a partition.
    """
    num_partitions = max(num_shards, 1)
    return sharded.repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one file per shard to ``<path>/shards/shard=<n>`` and return the written documents.

    ``<path>/directory`` is written last, so its presence marks the shards as complete.
    """
    spark = docs.sparkSession
    validate_output_path(spark, path)
    directory = build_directory(docs, max_bytes)
    sharded = assign_shards(docs, directory)
    repartitioned = _repartition_by_shard(sharded, directory.count())
    repartitioned.write.parquet(f"{path}/shards", partitionBy="shard")
    write_table(directory, f"{path}/directory")
    return spark.read.schema(sharded.schema).parquet(f"{escape_glob(path)}/shards")


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard directory that ``write_shards`` wrote under ``path``."""
    return spark.read.parquet(f"{escape_glob(path)}/directory")
