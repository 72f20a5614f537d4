"""A size-bounded Bloom filter that lets rows with no matching key bypass a join.

The filter is a table of bitmap pages, built and applied with built-in functions. It has no false
negatives. Beyond about one key per byte of its size limit, only its false positive rate grows.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    count,
    explode,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    substring,
)

from corpus_stats.llm.batches import flatten_bytes
from corpus_stats.plans.lineage import materialize, materialize_with_metrics

MAX_BYTES_SETTING = "spark.corpus_stats.maxFilterBytes"
MAX_BYTES = 64 << 20

_BYTES_PER_KEY = 4
# A page is one Spark bitmap. Three fields of a hash select bits in it; the rest selects the page.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES
_BIT_FIELDS, _PAGE_FIELD = (30, 15, 0), 45


class BloomBitArray(NamedTuple):
    """A Bloom filter as a single array, for tasks that compute their hashes in NumPy."""

    data: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        num_pages = len(self.data) // _PAGE_BYTES
        for shift in _BIT_FIELDS:
            page = hashes >> _PAGE_FIELD & (num_pages - 1)
            bit = hashes >> shift & (_PAGE_BITS - 1)
            byte = self.data[(page * _PAGE_BYTES + (bit >> 3)).view(np.int64)]
            hits = np.flatnonzero(byte >> (bit.astype(np.uint8) & 7) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices


class BloomFilter:
    """A Bloom filter over the values of ``key_hash``, a 64-bit hash column, in ``keys``.

    Its size is capped at ``MAX_BYTES``, unless the session overrides it with ``MAX_BYTES_SETTING``.
    """

    def __init__(self, keys: DataFrame, key_hash: Column) -> None:
        max_bytes = int(keys.sparkSession.conf.get(MAX_BYTES_SETTING, str(MAX_BYTES)))
        hashes = keys.select(key_hash.alias("hash")).distinct()
        hashes, metrics = materialize_with_metrics(hashes, keys=count("*"))
        max_pages = min(2 * _BYTES_PER_KEY * metrics["keys"], max_bytes) // _PAGE_BYTES
        self._hashed = key_hash
        self._pages = 1 << max(max_pages.bit_length() - 1, 0)
        self._table = materialize(
            hashes.withColumn("_page", self._page(col("hash")))
            .repartition("_page")
            .withColumn("bit", explode(array(self._bits(col("hash")))))
            .groupBy("_page")
            .agg(bitmap_construct_agg("bit").alias("_bitmap"))
        )

    def _page(self, key_hash: Column) -> Column:
        return shiftrightunsigned(key_hash, _PAGE_FIELD).bitwiseAND(self._pages - 1)

    def _bits(self, key_hash: Column) -> list[Column]:
        return [
            shiftright(key_hash, shift).bitwiseAND(_PAGE_BITS - 1)
            for shift in _BIT_FIELDS
        ]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling them."""

        def is_set(bit: Column) -> Column:
            byte = substring("_bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        with_page = df.withColumn("_page", self._page(self._hashed))
        joined = with_page.join(broadcast(self._table), "_page", "left")
        is_hit = coalesce(
            reduce(and_, map(is_set, self._bits(self._hashed))), lit(False)
        )
        return joined.filter(is_hit).select(df.columns), joined.filter(~is_hit).select(
            df.columns
        )

    def may_hold(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]

    def to_bits(self) -> BloomBitArray:
        """Collect the filter to the driver as a bit array."""
        pages = np.zeros((self._pages, _PAGE_BYTES), np.uint8)
        for batch in self._table.toArrow().to_batches():
            pages[batch[0].to_numpy()] = flatten_bytes(batch[1])[0].reshape(
                -1, _PAGE_BYTES
            )
        return BloomBitArray(pages.ravel())
