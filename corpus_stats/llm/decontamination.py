"""Detect documents that contain a benchmark item, allowing for small edits.

The corpus is searched in one pass regardless of benchmark size. A small benchmark is indexed and
broadcast to the tasks, so only matches are shuffled. For a large one, seed hits are joined to a
table of item pieces, and only the candidate documents are fetched for verification.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpus_stats.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    apply_arrow_udf,
    lengths_to_offsets,
    slice_by_size,
)
from corpus_stats.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    build_key_filter,
    materialize_parquet,
    sanitized_text,
    join_texts,
)
from corpus_stats.llm.edit_matching import ItemIndex, Match, folding_table, normalise
from corpus_stats.llm.piece_join import find_candidate_pairs
from corpus_stats.plans.lookup import LookupTable

ERROR_PERCENT = 10
CHANCE_PERCENT = 1.0
MAX_INDEX_BYTES = 4 << 20

# Up to this many chance hits never mark an item as generic, however small the corpus.
_HIT_COUNT_MARGIN = 3
_MAX_LOGGED_ITEMS = 20
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_WIDTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
_MATCH_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, item_no BIGINT, distance BIGINT, start BIGINT, end BIGINT, size INT"

_log = logging.getLogger(__name__)


def _folded_byte_length(text: Column) -> Column:
    fold_table = folding_table()

    def compute_byte_lengths(texts: pa.Array) -> pa.Array:
        code_points, offsets, *_ = normalise(texts, fold_table)
        byte_offsets = lengths_to_offsets(
            np.searchsorted(_UTF8_WIDTH_BOUNDARIES, code_points, "right")
        )
        return pa.array(np.maximum(np.diff(byte_offsets[offsets]) - 1, 0))

    return apply_arrow_udf(text, compute_byte_lengths, pa.int64())


def _search_batch(
    index: ItemIndex, item_numbers: np.ndarray, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one ``_MATCH_SCHEMA`` row per match. ``size`` is the document size in bytes."""
    matches = np.array(index.search(docs["text"]), np.int64).reshape(
        -1, len(Match._fields)
    )
    text_idx, item_idx, distance, start, end = matches.T.copy()
    columns = {name: docs[name].take(text_idx) for name in DOCUMENT_KEY}
    columns |= {
        "item_no": item_numbers[item_idx],
        "distance": distance,
        "start": start,
        "end": end,
    }
    return pa.record_batch(columns | {"size": docs["size"].take(text_idx)})


def _select_texts_with_size(docs: DataFrame) -> DataFrame:
    texts_df = docs.select(*document_key(), sanitized_text().alias("text"))
    return texts_df.withColumn("size", octet_length("text"))


def _match_by_broadcast(
    docs: DataFrame, items: LookupTable, error_percent: int
) -> DataFrame:
    items_table = items.table.select("item_no", "text").toArrow()
    index = ItemIndex(
        items_table["text"].combine_chunks(), folding_table(), error_percent
    )
    item_numbers = items_table["item_no"].to_numpy()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_batch(index, item_numbers, batch)
            for batch in split_batches(batches, "text")
        )

    return _select_texts_with_size(docs).mapInArrow(search_partition, _MATCH_SCHEMA)


def _match_by_join(
    docs: DataFrame, items: LookupTable, error_percent: int
) -> DataFrame:
    fold_table = folding_table()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["size"].to_numpy() + batch["load"].to_numpy(), CHUNK_BYTES
            ):
                item_numbers, item_texts = batch["items"][row_slice].flatten().flatten()
                item_numbers, first_indices = np.unique(
                    item_numbers.to_numpy(), return_index=True
                )
                index = ItemIndex(
                    item_texts.take(first_indices), fold_table, error_percent
                )
                yield _search_batch(index, item_numbers, batch[row_slice])

    pairs_df = materialize_parquet(
        find_candidate_pairs(_select_texts_with_size(docs), items.table, error_percent),
        "candidates",
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("item_no")
    )
    item_chunks_df = (
        items.join(pairs_df)
        .withColumn("part", floor(cumulative_bytes / CHUNK_BYTES))
        .groupBy(*DOCUMENT_KEY, "part")
        .agg(
            collect_list(struct("item_no", "text")).alias("items"),
            F.sum(text_bytes).alias("load"),
        )
    )
    candidates_df = join_texts(
        materialize_parquet(item_chunks_df, "suspects"), docs
    ).withColumn("size", text_bytes)
    return candidates_df.mapInArrow(verify_candidates, _MATCH_SCHEMA)


def _build_item_lookup(items: DataFrame) -> LookupTable:
    distinct_df = items.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    keyed_df = distinct_df.withColumns(
        {
            "item_bytes": _folded_byte_length(col("text")),
            "item_no": xxhash64("item_id", "text"),
        }
    )
    return LookupTable(
        keyed_df, "item_no", measures={"size": F.sum(octet_length("text") + 1)}
    )


def _count_hits_per_item(
    matches_df: DataFrame, items: LookupTable, max_chance_hits: float
) -> DataFrame:
    # Decimal sums are order-independent, so the result does not depend on partitioning.
    match_probability = least(col("size") * F.pow(0.5, "item_bytes"), lit(1.0)).cast(
        "decimal(7, 6)"
    )
    totals_df = (
        items.join(matches_df)
        .groupBy("item_no")
        .agg(
            count("*").alias("n_docs"),
            F.min("distance").alias("min_distance"),
            (F.sum(match_probability) > max_chance_hits).alias("generic"),
        )
    )
    hits_df = items.table.drop("text").join(totals_df, "item_no", "left")
    return hits_df.fillna({"n_docs": 0, "generic": False})


class Contamination:
    """Search ``docs`` once for ``items`` (item_id, text) and report results by document or by item.

    Matching is case-insensitive, and each run of characters other than letters, marks and digits
    counts as one space. An item of any length matches if its edit distance to any substring of the
    text is at most ``error_percent`` of its length, rounded down.

    Natural text has at least about one bit of entropy per byte, so an n-byte text contains an
    m-byte item by chance with probability up to n / 2**m. An item is ``generic`` if the sum of
    these probabilities over its matching documents exceeds ``chance_percent`` of the row count plus
    three. This applies to ``A`` or ``of the``, but not to a rare short item or a common long one.
    Generic items are logged and do not count as contamination; ``chance_percent=100`` counts all
    matches.

    Items that are null or contain no letter, mark or digit never match and are logged. Duplicate
    items count once, as do rows with the same id and text. Null and duplicate ids are preserved. A
    benchmark of up to ``index_bytes`` is broadcast, which affects the query plan but not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        items: DataFrame,
        error_percent: int = ERROR_PERCENT,
        chance_percent: float = CHANCE_PERCENT,
        index_bytes: int = MAX_INDEX_BYTES,
    ) -> None:
        if not 0 <= error_percent <= 50:
            raise ValueError("error_percent must be from 0 to 50")
        item_lookup = _build_item_lookup(items)
        can_broadcast = (item_lookup.measured["size"] or 0) <= index_bytes
        matches_df = (_match_by_broadcast if can_broadcast else _match_by_join)(
            docs, item_lookup, error_percent
        )
        matches_df = materialize_parquet(matches_df.distinct(), "benchmark-matches")

        hits_df = _count_hits_per_item(
            matches_df,
            item_lookup,
            _HIT_COUNT_MARGIN + chance_percent / 100 * docs.count(),
        )
        is_ignored = col("generic") | (col("item_bytes") == 0)
        self._hits = LookupTable(
            hits_df,
            "item_no",
            frequency="n_docs",
            measures={"odd": count_if(is_ignored)},
        )
        self._docs, self._matches = docs, self._hits.join(matches_df)
        if num_ignored := self._hits.measured["odd"]:
            ignored_df = self._hits.table.filter(is_ignored).orderBy(
                desc("n_docs"), "item_id"
            )
            top_items = [
                (row.item_id, row.n_docs)
                for row in ignored_df.limit(_MAX_LOGGED_ITEMS).collect()
            ]
            _log.warning(
                "%d generic or empty benchmark items (id, documents): %s",
                num_ignored,
                top_items,
            )

    def by_item(self) -> DataFrame:
        """Return normalised ``item_bytes``, ``n_docs``, ``min_distance`` and ``generic`` per ``item_id``."""
        return self._hits.table.drop("item_no")

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``matches`` and ``n_generic`` (generic items matched) per input row.

        Each match has the ``distance``, the ``item_id`` and the ``start`` and ``end`` code point
        offsets of the first best-matching span. Matches are sorted by distance, then by item id
        with nulls first.
        """
        match_struct = struct("distance", "item_id", "start", "end")
        doc_matches_df = self._matches.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_set(when(~col("generic"), match_struct))).alias(
                "matches"
            ),
            count_if("generic").alias("n_generic"),
        )
        keys_df = materialize_parquet(
            self._docs.select("doc_id", *document_key()), "document-keys"
        )
        joined_df = (
            LookupTable(doc_matches_df, *DOCUMENT_KEY)
            .join(keys_df, "left")
            .fillna({"n_generic": 0})
        )
        matches_col = coalesce("matches", array()).alias("matches")
        return joined_df.select("doc_id", matches_col, "n_generic")

    def clean_rows(self) -> DataFrame:
        """Return the uncontaminated rows with all columns. Almost none of them are shuffled."""
        keys_df = self._matches.filter("NOT generic").select(DOCUMENT_KEY).distinct()
        contaminated_keys = LookupTable(keys_df, *DOCUMENT_KEY)
        keyed_df = self._docs.select(*document_key(), struct("*").alias("row"))
        candidates_df, clean_df = build_key_filter(contaminated_keys.table).split(
            keyed_df
        )
        return clean_df.select("row.*").union(
            contaminated_keys.join(candidates_df, "anti").select("row.*")
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return each row's benchmark matches. See ``Contamination`` and its ``by_document`` method."""
    return Contamination(docs, items, **options).by_document()


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with all columns."""
    return Contamination(docs, items, **options).clean_rows()
