"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each incremental load is deduplicated by
digest and sort-merge joined with the index, which is never shuffled, and the new entries are
appended. Only digests are shuffled, and only built-in functions are used.
"""

import json
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from corpus_stats.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    filter_kept_documents,
    materialize_parquet,
    sanitized_text,
)
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group
from corpus_stats.session import get_shuffle_partitions
from corpus_stats.sources import filesystem
from corpus_stats.sources.tables import BucketedTable

# Space, tab, line feed, vertical tab, form feed and carriage return.
IGNORED_CHARACTERS = " \t\n\v\f\r"

_ENTRY_SCHEMA = (
    "digest BINARY, n_chars BIGINT, doc_id BIGINT, doc_order BIGINT, text_hash BIGINT"
)
_ENTRY_COLUMNS = ["digest", "n_chars", "doc_id", *DOCUMENT_KEY]


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` with ``IGNORED_CHARACTERS`` removed."""
    for character in IGNORED_CHARACTERS:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


def _dedup_sort_order(df: DataFrame) -> list[Column]:
    return [(-df["n_chars"]).alias("shortness"), *(df[name] for name in DOCUMENT_KEY)]


def _deduplicate_by_digest(df: DataFrame) -> DataFrame:
    return top_n_per_group(df, ["digest"], _dedup_sort_order(df), 1, "place").select(
        _ENTRY_COLUMNS
    )


class DigestIndex:
    """Maps each text digest to its canonical document. Concurrent writers are not supported.

    ``path`` may contain an index from an earlier session. A new index is created with ``buckets``
    buckets, by default one per shuffle partition. The bucket count is fixed after creation.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        layout_path = f"{path}/_layout.json"
        if not filesystem.exists(spark, layout_path):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            filesystem.publish_small_file(spark, layout_path, json.dumps(layout))
        self.buckets = int(
            json.loads(filesystem.read_small_file(spark, layout_path))["buckets"]
        )
        self._table = BucketedTable(spark, path, _ENTRY_SCHEMA, "digest", self.buckets)

    def entries(self) -> DataFrame:
        """Return all entries, including those superseded by a higher-ranked document."""
        return self._table.read()

    def keepers(self) -> DataFrame:
        """Return the current canonical entry for each digest."""
        return _deduplicate_by_digest(self.entries())

    def unseen(self, digests_df: DataFrame, supersede: bool = True) -> DataFrame:
        """Return the top-ranked row per digest if it is new or, with ``supersede``, outranks its entry."""
        # Materializing drops the output partitioning, which Spark could otherwise impose on the index.
        incoming_df = materialize_parquet(_deduplicate_by_digest(digests_df), "load")
        existing_df = self.entries()
        join_condition = incoming_df["digest"] == existing_df["digest"]
        if supersede:
            join_condition &= struct(_dedup_sort_order(existing_df)) <= struct(
                _dedup_sort_order(incoming_df)
            )
        return incoming_df.join(existing_df.hint("merge"), join_condition, "anti")

    def append(self, digests_df: DataFrame, supersede: bool = True) -> None:
        """Append the ``unseen`` rows. Idempotent, even when retrying a partial load."""
        self._table.append(self.unseen(digests_df, supersede))

    def compact(self, path: str, buckets: int | None = None) -> Self:
        """Copy the canonical entries to a new index at ``path``, with one file per bucket."""
        filesystem.validate_output_path(self._table.spark, path)
        compacted = type(self)(self._table.spark, path, buckets or self.buckets)
        compacted._table.append(self.keepers())
        return compacted


def digest_documents(docs: DataFrame) -> DataFrame:
    """Compute the index entry for each row."""
    return docs.select(
        text_digest(sanitized_text()).alias("digest"),
        length(sanitized_text()).cast("long").alias("n_chars"),
        col("doc_id").cast("long"),
        *document_key(),
    )


def find_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    loads: int = 2,
    supersede: bool = True,
) -> DataFrame:
    """Add documents to an index, by default a new one, and flag which rows to keep.

    Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts
    form one group. The longest text in each group is kept, with ties broken by smallest id, nulls
    last. Among identical rows, exactly one is ``kept``. With ``supersede``, this ranking applies
    across calls: a higher-ranked document replaces the indexed one. Without it, documents kept by
    earlier calls take precedence. Rows are appended in ``loads`` batches, and completed batches
    survive a job failure. The number of batches does not affect the result.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with that text), ``kept``,
    ``digest`` and the ``DOCUMENT_KEY`` columns.
    """
    if loads < 1:
        raise ValueError("loads must be at least 1")
    spark = docs.sparkSession
    index = index or DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    numbered_df = digest_documents(docs).withColumn(
        "row_no", monotonically_increasing_id()
    )
    digests_df = materialize_parquet(numbered_df, "digests")
    # Without supersede, a load cannot override an earlier one, so duplicates must share a load.
    load_id_col = pmod(xxhash64("doc_order" if supersede else "digest"), lit(loads))
    for load_id in range(loads):
        index.append(digests_df.filter(load_id_col == load_id), supersede)

    groups_df = digests_df.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.min(struct(*_dedup_sort_order(digests_df), "row_no")).alias("best"),
    )
    is_canonical = struct("best.doc_order", "best.text_hash") == struct(*DOCUMENT_KEY)
    with_canonical_df = materialize_parquet(groups_df, "digest-groups").join(
        index.keepers().hint("merge"), "digest"
    )
    group_results_df = with_canonical_df.select(
        "digest",
        "group_size",
        col("doc_id").alias("keep_id"),
        when(is_canonical, col("best.row_no")).alias("keep_row"),
    )
    is_kept = col("row_no").eqNullSafe(col("keep_row")).alias("kept")
    joined_df = LookupTable(group_results_df, "digest", frequency="group_size").join(
        digests_df
    )
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "digest", *DOCUMENT_KEY
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns.

    Variants of a text returned by an earlier call are dropped, so the combined output of all loads
    has no duplicates. Replaying a load returns the same rows. Ties between rows with the same id
    and text are broken by sorting their other columns as JSON.
    """
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, index, supersede=index is None)
    )
