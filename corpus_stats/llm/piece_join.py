"""Find candidate documents by joining on a benchmark piece index too large to fit in one task.

A single pass over the corpus tests every position against a Bloom filter of all pieces. The hits
and their surrounding characters are joined to the piece index, and each piece's group is then
verified by edit distance.

With a large benchmark, ten-character pieces match almost everywhere, so the join key combines a
piece with a short nearby substring, its companion. With k edits across k + 1 pieces, some intact
piece has a neighbour with at most one edit, which leaves one half of that neighbour intact. The
only exception is the edit distribution 0, 2, 0, 2, ..., 0, where the first and third pieces are
intact. There are therefore no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, explode, expr

from corpus_stats.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    mix_hash64,
)
from corpus_stats.llm.bloom import BloomBitArray, BloomFilter
from corpus_stats.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    materialize_parquet,
)
from corpus_stats.llm.edit_matching import (
    HITS_PER_STEP,
    MAX_SEED_LENGTH,
    WORD_BITS,
    ItemPieces,
    folding_table,
    min_edit_distances,
    extract_low_byte_windows,
    normalise,
    rolling_hashes,
)
from corpus_stats.plans.lookup import LookupTable

_ALONE, _NEAR_RIGHT, _FAR_RIGHT, _NEAR_LEFT, _FAR_LEFT, _THIRD_PIECE = range(6)
_PIECE_SCHEMA = (
    "key BIGINT, seed BIGINT, seed_length BIGINT, item_no BIGINT, "
    "lead BIGINT, length BIGINT, budget BIGINT, pattern BINARY"
)


def _companion_length(seed_length: int) -> int:
    """Return a length such that two companions fit in any neighbouring piece.

    Maximum-length seeds are selective enough to need no companion, so their result is 0.
    """
    return (seed_length - 1) // 2 if seed_length < MAX_SEED_LENGTH else 0


def _companion_offsets(seed_length: int) -> dict[int, tuple[int, int]]:
    """Map each companion kind to its offset from the piece and the maximum shift in a text."""
    companion_length = _companion_length(seed_length)
    neighbour_offsets = {
        _NEAR_RIGHT: (seed_length, 0),
        _FAR_RIGHT: (seed_length + companion_length, 1),
        _NEAR_LEFT: (-companion_length, 0),
        _FAR_LEFT: (-2 * companion_length, 1),
        _THIRD_PIECE: (2 * seed_length, 3),
    }
    return {_ALONE: (0, 0)} | (neighbour_offsets if companion_length else {})


def _keys(
    characters: np.ndarray,
    seeds: np.ndarray,
    seed_length: int,
    kind: int,
    starts: np.ndarray,
) -> np.ndarray:
    keys = mix_hash64(seeds + np.uint64(kind))
    for i in range(0 if kind == _ALONE else _companion_length(seed_length)):
        keys = mix_hash64(keys + characters.take(starts + i, mode="clip"))
    return keys


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return to_binary_array(matrix.ravel(), offsets).cast(pa.binary())


def _build_index_rows(
    pieces: ItemPieces, item_numbers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``_PIECE_SCHEMA`` row for each join key of each piece."""
    last_piece = pieces.budgets[pieces.item]
    for seed_length in pieces.seed_lengths:
        kind_masks = {
            _ALONE: (last_piece == 0) | (_companion_length(seed_length) == 0),
            **dict.fromkeys([_NEAR_RIGHT, _FAR_RIGHT], pieces.number < last_piece),
            **dict.fromkeys([_NEAR_LEFT, _FAR_LEFT], pieces.number > 0),
            _THIRD_PIECE: (pieces.number == 0) & (last_piece >= 2),
        }
        for kind, (offset, _) in _companion_offsets(seed_length).items():
            indices = np.flatnonzero(
                kind_masks[kind] & (pieces.seed_length == seed_length)
            )
            starts = (
                pieces.start[indices + 2]
                if kind == _THIRD_PIECE
                else pieces.start[indices] + offset
            )
            patterns = extract_low_byte_windows(
                pieces.characters, pieces.group_start[indices], WORD_BITS
            )
            keys = _keys(
                pieces.characters, pieces.seeds[indices], seed_length, kind, starts
            )
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64),
                    "seed": pieces.seeds[indices].view(np.int64),
                    "seed_length": pieces.seed_length[indices],
                    "item_no": item_numbers[pieces.item[indices]],
                    "lead": pieces.lead(indices),
                    "length": pieces.group_length[indices],
                    "budget": pieces.group_budget[indices],
                    "pattern": _rows_to_binary(patterns),
                }
            )


def _probe(
    text: np.ndarray, bloom_filter: BloomBitArray, seed_lengths: set[int]
) -> Iterator[list[np.ndarray]]:
    """Yield chunks of positions and join keys where both seed and key pass the Bloom filter."""
    for seed_length, hashes in rolling_hashes(text, seed_lengths):
        seed_hits = bloom_filter.may_hold(hashes)
        for chunk_start in range(0, len(seed_hits), HITS_PER_STEP):
            positions, hits = seed_hits[chunk_start : chunk_start + HITS_PER_STEP], []
            for kind, (offset, tolerance) in _companion_offsets(seed_length).items():
                for shift in range(offset - tolerance, offset + tolerance + 1):
                    keys = _keys(
                        text, hashes[positions], seed_length, kind, positions + shift
                    )
                    key_hits = bloom_filter.may_hold(keys)
                    hits.append((positions[key_hits], keys[key_hits]))
            yield [np.concatenate(column) for column in zip(*hits)]


def _filter_hits_within_budget(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document key and item of each hit whose piece group matches within its edit budget."""
    for batch in batches:
        for chunk_start in range(0, len(batch), HITS_PER_STEP):
            hits = batch[chunk_start : chunk_start + HITS_PER_STEP]
            lead, length, budget = (
                hits[name].to_numpy() for name in ("lead", "length", "budget")
            )
            contexts, offsets = flatten_bytes(hits["context"])
            windows = extract_low_byte_windows(
                contexts, offsets[:-1] + reach - lead, (length + 2 * budget).max()
            )
            patterns = flatten_bytes(hits["pattern"])[0].reshape(-1, WORD_BITS)
            within_budget = min_edit_distances(patterns, length, windows) <= budget
            yield hits.select([*DOCUMENT_KEY, "item_no"]).filter(
                pa.array(within_budget)
            )


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, error_percent: int
) -> DataFrame:
    """Return the distinct (``DOCUMENT_KEY``, ``item_no``) pairs that may match.

    Both inputs must have a ``text`` column.
    """
    fold_table = folding_table()

    def index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            pieces = ItemPieces(batch["text"], fold_table, error_percent)
            yield from _build_index_rows(pieces, batch["item_no"].to_numpy())

    aggregations = {
        "sizes": collect_set("seed_length"),
        "reach": expr("max(length + budget)"),
    }
    pieces = items.select("item_no", "text").mapInArrow(index_items, _PIECE_SCHEMA)
    index = LookupTable(pieces, "key", measures=aggregations)
    seed_lengths = set(index.measured["sizes"])
    reach = index.measured["reach"]
    hashes = index.table.select(explode(array("seed", "key")).alias("hash"))
    bloom_bits = BloomFilter(hashes, col("hash")).to_bits()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_bits.data)

    def scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text, offsets, *_ = normalise(batch["text"], fold_table)
            for positions, keys in _probe(
                text, BloomBitArray(bloom_broadcast.value), seed_lengths
            ):
                doc_keys = batch.select(DOCUMENT_KEY).take(
                    np.searchsorted(offsets, positions, "right") - 1
                )
                contexts = _rows_to_binary(
                    extract_low_byte_windows(text, positions - reach, 2 * reach)
                )
                hits = doc_keys.append_column("key", pa.array(keys.view(np.int64)))
                yield hits.append_column("context", contexts)

    hits = materialize_parquet(
        texts.mapInArrow(
            scan_documents, f"{DOCUMENT_KEY_SCHEMA}, key BIGINT, context BINARY"
        ),
        "piece-hits",
    )
    joined = index.join(hits).drop("key", "seed", "seed_length")
    return joined.mapInArrow(
        partial(_filter_hits_within_budget, reach),
        f"{DOCUMENT_KEY_SCHEMA}, item_no BIGINT",
    ).distinct()
