"""Shared helpers for document tables: text cleaning, document keys and materialization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from corpus_stats.llm.bloom import BloomFilter
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.plans.ordering import top_n_per_group
from corpus_stats.session import default_settings
from corpus_stats.sources.filesystem import escape_glob
from corpus_stats.sources.tables import save_table, repartition_if_needed

# Ids may be null or duplicated, so documents are keyed by id plus a hash of the text.
DOCUMENT_KEY = ["doc_order", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_order BIGINT, text_hash BIGINT"

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed to use all cores."""
    return repartition_if_needed(read_input(spark, data_dir, "documents"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. They are never null, and null ids sort last."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_order"),
        xxhash64(sanitized_text()).alias("text_hash"),
    ]


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared scratch directory and read it back.

    Unlike a checkpoint, the copy is compressed and supports column pruning. The upstream shuffle
    files are no longer needed afterwards, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return save_table(df, new_scratch_path(spark, label))


def build_key_filter(keys_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter that rejects most rows whose ``DOCUMENT_KEY`` is not in ``keys_df``."""
    return BloomFilter(keys_df, xxhash64(*DOCUMENT_KEY))


def _lookup_by_key(
    df: DataFrame, keys_df: DataFrame, order_by: Column | str
) -> DataFrame:
    """Join ``keys_df`` to the first row of ``df`` for each key, ranked by ``order_by``.

    A Bloom filter drops almost all non-matching rows before the shuffle.
    """
    deduped_df = top_n_per_group(
        build_key_filter(keys_df).may_hold(df), DOCUMENT_KEY, [order_by], 1, "copy_no"
    )
    return deduped_df.drop("copy_no").join(keys_df.hint("merge"), DOCUMENT_KEY)


def join_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's ``text`` to ``keys_df`` on ``DOCUMENT_KEY``. Reads ``keys_df`` twice."""
    return _lookup_by_key(
        docs.select(*document_key(), sanitized_text().alias("text")), keys_df, "text"
    )


def filter_kept_documents(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``DOCUMENT_KEY`` flagged ``kept``.

    ``results_df`` has one row per row of ``docs``. Ties between rows with the same id and text are
    broken by sorting their other columns as JSON. One Bloom filter passes through the rows that are
    neither dropped nor duplicated, and a second selects the few to keep from the rest. Only those
    are shuffled.
    """
    key_stats_df = results_df.groupBy(DOCUMENT_KEY).agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    key_stats_df = materialize_parquet(key_stats_df, "verdicts")
    affected_filter = build_key_filter(key_stats_df.filter("rows > 1 OR NOT kept"))
    tiebreaker = to_json(struct(docs.colRegex("`(?!text$).*`"), isnull("text"))).alias(
        "others"
    )
    keyed_df = docs.select(*document_key(), struct("*").alias("row"), tiebreaker)
    candidates_df, unaffected_df = affected_filter.split(keyed_df)
    retained_df = _lookup_by_key(
        candidates_df, affected_filter.may_hold(key_stats_df.filter("kept")), "others"
    )
    return unaffected_df.select("row.*").union(retained_df.select("row.*"))
