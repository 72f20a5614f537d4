"""Pack paragraphs into blocks of word IDs, so that later stages avoid one row per token.

Each block is first dictionary-encoded with block-local IDs, called slots. Only its distinct words
are shuffled to look up their IDs in the global vocabulary.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from corpus_stats.plans.lineage import materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import with_running_totals
from corpus_stats.plans.packing import pack, slices
from corpus_stats.plans.placement import count_parts, meet, place

TOKENS_PER_BLOCK = 1 << 20
BLOCKS_PER_GROUP = 64

BlockEncoder = Callable[
    [pa.RecordBatch, np.ndarray], tuple[dict[str, object], np.ndarray]
]


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _rebatch_by_token_count(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_tokens`` tokens, dropping rows with empty ``words``."""
    buffered_batches, token_count = [], 0
    for batch in batches:
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        for row_slice in slices(lengths, max(target_tokens // 8, 1)):
            buffered_batches.append(batch[row_slice].filter(lengths[row_slice] > 0))
            token_count += lengths[row_slice].sum()
            if token_count >= max(target_tokens, 1):
                yield pa.concat_batches(buffered_batches)
                buffered_batches, token_count = [], 0
    if token_count:
        yield pa.concat_batches(buffered_batches)


def _with_word_ids(block: pa.Table, entries: pa.Table) -> pa.Table:
    word_ids = entries.sort_by("slot")["word_no"].to_numpy()
    return block.append_column("word_nos", pa.array([pack(word_ids)]))


class WordBlocks:
    """Rows with a ``words`` array, packed into ``blocks`` in ``groups`` groups of similar size.

    ``encode`` receives a block's rows and the slot of each token. It returns a single row of
    payload columns, declared in ``payload_schema``, and an amount for each slot. ``blocks`` has the
    payload columns, the block's ``group``, and the packed word IDs of its slots in ``word_nos``.
    ``vocabulary`` has each ``word``, its 0-based ``word_no`` in UTF-8 byte order, and its total
    ``amount``.
    """

    def __init__(
        self,
        df: DataFrame,
        encode: BlockEncoder,
        payload_schema: str,
        tokens_per_block: int,
    ) -> None:
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_token_count(batches, tokens_per_block):
                tokens = batch["words"].flatten().dictionary_encode()
                payload, amounts = encode(batch, tokens.indices.to_numpy())
                list_columns = {
                    "words": to_single_row_list(tokens.dictionary),
                    "amounts": to_single_row_list(amounts),
                }
                yield pa.record_batch(
                    {**payload, "tokens": [len(tokens)], **list_columns}
                )

        schema = f"{payload_schema}, tokens BIGINT, words ARRAY<STRING>, amounts ARRAY<DOUBLE>"
        packed = df.mapInArrow(pack_blocks, schema)
        packed, block_metrics = materialize_with_metrics(
            packed.withColumn("block", monotonically_increasing_id()),
            tokens=F.sum("tokens"),
        )
        total_tokens = block_metrics["tokens"] or 1
        self.groups = count_parts(
            df.sparkSession, total_tokens, BLOCKS_PER_GROUP * tokens_per_block
        )
        block_sizes = packed.select("block", "tokens")
        end_offsets = with_running_totals(
            block_sizes, ["block"], {"end": col("tokens")}
        )
        group_id = ((col("end") - col("tokens") / 2) / total_tokens * self.groups).cast(
            "int"
        )
        packed = LookupTable(
            end_offsets.select("block", group_id.alias("group")), "block"
        ).join(packed)

        entries = packed.select(
            "group", "block", posexplode(arrays_zip("words", "amounts"))
        )
        entries = entries.select("group", "block", "pos", "col.*")
        entries = entries.toDF("group", "block", "slot", "word", "amount")
        word_totals = entries.groupBy("word").agg(F.sum("amount").alias("amount"))
        ranked = with_running_totals(word_totals, ["word"], {"rank": lit(1)})
        self.vocabulary, vocabulary_metrics = materialize_with_metrics(
            ranked.select("word", (col("rank") - 1).alias("word_no"), "amount"),
            words=count("*"),
            amount=F.sum("amount"),
        )
        self.vocabulary_size = vocabulary_metrics["words"]
        self.total_amount = vocabulary_metrics["amount"]

        entries_with_ids = entries.join(self.vocabulary.hint("merge"), "word")
        payload_columns = packed.drop(
            "group", "block", "tokens", "words", "amounts"
        ).columns
        self.blocks = meet(
            place(
                packed.select("group", "block", *payload_columns), "group", self.groups
            ),
            entries_with_ids.select("group", "block", "slot", "word_no"),
            ["group", "block"],
            self.groups,
            _with_word_ids,
            f"group INT, block BIGINT, {payload_schema}, word_nos BINARY",
        )
