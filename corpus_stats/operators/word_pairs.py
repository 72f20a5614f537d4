"""Exact word co-occurrence counts, stored as sorted arrays of word IDs.

A word is paired only with the next ``reach`` words, so the cost is linear in the text size. Each
block pre-aggregates its pairs and partitions them into bounded buckets for the final aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpus_stats.functions.text import words
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.packing import pack, positions_by_part, unpack
from corpus_stats.plans.placement import count_parts, place
from corpus_stats.plans.word_blocks import TOKENS_PER_BLOCK, WordBlocks

# Bits per word ID in a pair key: the smaller ID takes the high bits and the larger the low bits.
_KEY_BITS = 32
_COOCCURRENCES_PER_BUCKET = 1 << 23


def _iter_cooccurrences(
    lengths: np.ndarray, tokens: np.ndarray, reach: int
) -> Iterator[tuple]:
    paragraph_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for offset in range(1, reach + 1):
        first, second = tokens[:-offset], tokens[offset:]
        is_pair = (paragraph_ids[:-offset] == paragraph_ids[offset:]) & (
            first != second
        )
        yield first[is_pair], second[is_pair]


def _ends(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> _KEY_BITS).view(np.int64), (keys & ((1 << _KEY_BITS) - 1)).view(
        np.int64
    )


def unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the smaller word IDs, larger word IDs and counts per ``CooccurrenceCounts.packed`` row."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"]):
            yield *_ends(unpack(keys)), unpack(counts)


class CooccurrenceCounts:
    """Co-occurrence counts of distinct words within ``reach`` tokens of each other in a paragraph.

    ``words`` holds each ``word``, its ID ``word_no`` (less than ``vocabulary_size``) and its
    marginal co-occurrence count ``meetings``. The marginal counts sum to ``pair_ends``.
    """

    def __init__(
        self,
        paragraphs: DataFrame,
        reach: int,
        tokens_per_block: int = TOKENS_PER_BLOCK,
    ) -> None:
        def encode_block(
            batch: pa.RecordBatch, local_ids: np.ndarray
        ) -> tuple[dict, np.ndarray]:
            lengths = pc.list_value_length(batch["words"]).to_numpy()
            marginals = np.zeros(local_ids.max() + 1)
            for pair_ids in _iter_cooccurrences(lengths, local_ids, reach):
                marginals += np.bincount(
                    np.concatenate(pair_ids), minlength=len(marginals)
                )
            return {"lengths": [pack(lengths)], "slots": [pack(local_ids)]}, marginals

        tokenized_df = paragraphs.select(words("text").alias("words"))
        encoded = WordBlocks(
            tokenized_df, encode_block, "lengths BINARY, slots BINARY", tokens_per_block
        )
        self.words = encoded.vocabulary.selectExpr(
            "word", "word_no", "bigint(amount) AS meetings"
        )
        self.vocabulary_size = encoded.vocabulary_size
        self.pair_ends = int(encoded.total_amount or 0)
        self._blocks, self._reach = encoded.blocks, reach

    def packed(self, min_count: int = 1) -> DataFrame:
        """Return pairs seen at least ``min_count`` times as packed rows, each of size ``pairs``."""
        reach = self._reach
        num_buckets = count_parts(
            self.words.sparkSession, self.pair_ends // 2, _COOCCURRENCES_PER_BUCKET
        )

        def count_pairs(
            lengths: np.ndarray, local_ids: np.ndarray, word_ids: np.ndarray
        ) -> pa.RecordBatch:
            cooccurrences = _iter_cooccurrences(
                lengths, word_ids.view(np.uint64)[local_ids], reach
            )
            keys = [
                np.minimum(*pair_ids) << _KEY_BITS | np.maximum(*pair_ids)
                for pair_ids in cooccurrences
            ]
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            bucket_indices = positions_by_part(
                np.add(*_ends(keys)) % num_buckets, num_buckets
            )
            return pa.record_batch(
                {
                    "bucket": np.arange(num_buckets, dtype=np.int32),
                    "keys": [pack(keys[indices]) for indices in bucket_indices],
                    "counts": [
                        pack(counts[indices].astype(np.uint32))
                        for indices in bucket_indices
                    ],
                }
            )

        def count_block_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    count_pairs(*map(unpack, block)) for block in zip(*batch.columns)
                )

        def merge_counts(partials: pa.Table) -> pa.Table:
            keys, counts = (
                np.concatenate([*map(unpack, partials[name])])
                for name in ("keys", "counts")
            )
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
            keys = keys[run_starts[totals >= min_count]]
            totals = totals[totals >= min_count]
            return pa.table(
                {"pairs": [len(keys)], "keys": [pack(keys)], "counts": [pack(totals)]}
            )

        if self.vocabulary_size > 1 << _KEY_BITS:
            raise OverflowError(
                f"pairs of {self.vocabulary_size} words do not fit 64-bit keys"
            )
        blocks = self._blocks.select("lengths", "slots", "word_nos")
        partial_counts = blocks.mapInArrow(
            count_block_pairs, "bucket INT, keys BINARY, counts BINARY"
        )
        by_bucket = place(partial_counts, "bucket", num_buckets).groupBy("bucket")
        return by_bucket.applyInArrow(
            merge_counts, "pairs BIGINT, keys BINARY, counts BINARY"
        )

    def table(self, min_count: int = 1) -> DataFrame:
        """Unpack pairs into ``word_a < word_b``, ``pair_count``, ``meetings_a`` and ``meetings_b``."""

        def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in unpack_pairs(batches):
                yield from pa.table([*columns], ["a", "b", "pair_count"]).to_batches(
                    1 << 16
                )

        pairs = self.packed(min_count).mapInArrow(
            unpack_rows, "a BIGINT, b BIGINT, pair_count BIGINT"
        )
        frequent_words = self.words.filter(col("meetings") >= min_count)
        word_lookup = LookupTable(frequent_words, "word_no", frequency="meetings")
        for side in "ab":
            joined_df = word_lookup.join(pairs.withColumnRenamed(side, "word_no")).drop(
                "word_no"
            )
            pairs = joined_df.withColumnsRenamed(
                {name: f"{name}_{side}" for name in ("word", "meetings")}
            )
        return pairs
