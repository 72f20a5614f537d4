"""Count the support of single-item extensions for many itemsets at once.

This uses count distribution (Agrawal and Shafer, 1996): each task counts every candidate in its
local baskets, and only the counts are shuffled, never the baskets. An item that occurs in most
baskets therefore causes no skew. The itemsets are broadcast in chunks of bounded size.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, size, xxhash64

from corpus_stats.plans.lineage import materialize
from corpus_stats.session import get_total_cores

# Average number of items per broadcast chunk. Each takes 4 bytes in the chunk and 8 for its count.
ITEMS_PER_CHUNK = 1 << 23

_COUNTS_PER_ROW = 1 << 14
_COUNTS_PER_STEP = 1 << 10
# Every task shuffles all its counts, so the task count must not grow with the number of baskets.
_TASKS_PER_CORE = 4


class _RaggedArray(NamedTuple):
    """Integer lists stored in one flat array. List n is ``items[bounds[n]:bounds[n + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Self:
        offsets = column.offsets.to_numpy()
        return cls(column.flatten().to_numpy(), offsets - offsets[0])

    def owners(self) -> np.ndarray:
        """Return the index of the parent list for each element of ``items``."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


def _build_item_bitmaps(baskets: _RaggedArray, item_count: int) -> np.ndarray:
    """Build a bitmap index with one row per item and one bit per basket."""
    basket_indices = baskets.owners()
    bitmaps = np.zeros((item_count, len(baskets.bounds) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (basket_indices % 64).astype(np.uint64)
    np.bitwise_or.at(bitmaps, (baskets.items, basket_indices // 64), bit_masks)
    return bitmaps


def _accumulate_supports(
    counts: np.ndarray,
    bitmaps: np.ndarray,
    members: _RaggedArray,
    extensions: _RaggedArray,
) -> None:
    parent_indices = extensions.owners()
    for start in range(0, len(counts), _COUNTS_PER_STEP):
        step = slice(start, start + _COUNTS_PER_STEP)
        itemset_indices = parent_indices[step]
        bounds = members.bounds[itemset_indices[0] : itemset_indices[-1] + 2]
        member_bitmaps = bitmaps[members.items[bounds[0] : bounds[-1]]]
        itemset_bitmaps = np.bitwise_and.reduceat(
            member_bitmaps, bounds[:-1] - bounds[0]
        )
        intersections = (
            itemset_bitmaps[itemset_indices - itemset_indices[0]]
            & bitmaps[extensions.items[step]]
        )
        counts[step] += np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)


def _count_chunk_supports(
    baskets: DataFrame, chunk: pa.Table, item_count: int, min_support: int
) -> DataFrame:
    spark = baskets.sparkSession
    broadcast_chunk = spark.sparkContext.broadcast(
        {name: chunk[name].combine_chunks() for name in chunk.column_names}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _RaggedArray.of(broadcast_chunk.value["members"])
        extensions = _RaggedArray.of(broadcast_chunk.value["others"])
        counts = np.zeros(len(extensions.items), np.int64)
        for batch in batches:
            _accumulate_supports(
                counts,
                _build_item_bitmaps(_RaggedArray.of(batch["items"]), item_count),
                members,
                extensions,
            )
        for start in range(0, len(counts), _COUNTS_PER_ROW):
            packed = counts[start : start + _COUNTS_PER_ROW].tobytes()
            yield pa.record_batch({"start": [start], "counts": [packed]})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        itemset_ids = broadcast_chunk.value["set_no"].to_numpy()
        extensions = _RaggedArray.of(broadcast_chunk.value["others"])
        buffers = (
            packed.as_buffer() for batch in batches for packed in batch["counts"]
        )
        totals = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        frequent_indices = np.flatnonzero(totals >= min_support)
        extension_indices = key[0].as_py() + frequent_indices
        itemset_indices = (
            np.searchsorted(extensions.bounds, extension_indices, side="right") - 1
        )
        yield pa.record_batch(
            {
                "set_no": itemset_ids[itemset_indices],
                "item": extensions.items[extension_indices],
                "support": totals[frequent_indices],
            }
        )

    partial_counts = baskets.coalesce(
        _TASKS_PER_CORE * get_total_cores(spark)
    ).mapInArrow(count_partition, "start long, counts binary")
    supports = partial_counts.groupBy("start").applyInArrow(
        merge_counts, "set_no long, item int, support long"
    )
    try:
        return materialize(supports)
    finally:
        broadcast_chunk.unpersist()


def find_frequent_extensions(
    baskets: DataFrame,
    itemsets: DataFrame,
    item_count: int,
    min_support: int,
    num_chunks: float = 1,
) -> DataFrame:
    """Return ``set_no``, ``item`` and ``support`` for each extension that meets ``min_support``.

    Support is the number of baskets that contain both the itemset and the extra item. ``baskets``
    has an ``items`` column of integers below ``item_count``. Each row of ``itemsets`` has a
    ``set_no``, one or more ``members``, and candidate extension items in ``others``. The itemsets
    are hash-partitioned into ``num_chunks`` chunks (rounded up), with one pass over the baskets
    per chunk.
    """
    num_chunks = max(1, math.ceil(num_chunks))
    extendable_itemsets = itemsets.select("set_no", "members", "others").filter(
        size("others") > 0
    )
    chunk_id = pmod(xxhash64("set_no"), lit(num_chunks))
    chunks = (
        extendable_itemsets.filter(chunk_id == i).toArrow() for i in range(num_chunks)
    )
    return reduce(
        DataFrame.union,
        (
            _count_chunk_supports(baskets, chunk, item_count, min_support)
            for chunk in chunks
        ),
    )
