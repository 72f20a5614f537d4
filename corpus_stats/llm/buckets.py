"""Duplicate window detection within buckets of same-anchor segments, using matching statistics.

A bucket's later segments are matched against an index of its first, which resolves most duplicates.
Segments that still have an unmatched window are then matched against all earlier such segments. If
too many remain, the whole bucket is deferred, to be re-segmented with longer anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corpus_stats.llm.batches import (
    byte_lengths,
    flatten_bytes,
    coalesce_batches,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from corpus_stats.llm.run_length_index import RunLengthIndex
from corpus_stats.llm.segments import (
    CHUNK_BYTES,
    POSITION_COLUMNS,
    SEGMENT_FIELDS,
    AnchorConfig,
    segment_chunks,
    salt_anchors,
    replace_columns,
)

# Row states: a segment to match, a run of duplicate windows, or a segment to re-segment.
OPEN, REPEATED, DEFERRED = range(3)

_FIELDS = f"{SEGMENT_FIELDS}, content BINARY, state BIGINT"
_ORDER = ["anchor", *POSITION_COLUMNS]
_HELD_BYTES = 16 << 20
_INDEXED_BYTES = 768 << 10


def _bucket_sizes(segments: pa.RecordBatch) -> np.ndarray:
    return np.diff(
        np.flatnonzero(run_start_mask(segments["anchor"].to_numpy())),
        append=len(segments),
    )


def _build_segment_index(
    segments: pa.RecordBatch, starts: np.ndarray, size: int
) -> RunLengthIndex:
    """Build an index with one collection of ``size`` consecutive segments for each start."""
    rows = np.add.outer(starts, np.arange(size)).ravel()
    data, offsets = flatten_bytes(segments["content"].take(rows))
    return RunLengthIndex(data, np.diff(offsets), np.arange(len(rows)) // size)


def _find_long_matches(
    index: RunLengthIndex,
    segments: pa.RecordBatch,
    collections: np.ndarray,
    window_bytes: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the window runs found in each segment's collection, and the fully matched rows."""
    data, offsets = flatten_bytes(segments["content"])
    lengths = np.diff(offsets)
    matched = index.matching_statistics(
        data, lengths, collections, window_bytes, window_bytes
    )
    starts, stops = (
        np.flatnonzero(np.diff(matched == window_bytes, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = replace_columns(
        segments.take(row_indices),
        start=segments["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
        windows=stops - starts,
        content=pa.repeat(b"", len(row_indices)),
        state=np.full(len(row_indices), REPEATED),
    )
    return (
        runs,
        row_indices[stops - starts == segments["windows"].to_numpy()[row_indices]],
    )


def _match_with_leaders(
    segments: pa.RecordBatch, num_leaders: int, min_size: int, window_bytes: int
) -> tuple[list[pa.RecordBatch], pa.RecordBatch]:
    """Match each bucket of at least ``min_size`` segments against its first ``num_leaders``.

    Return the runs of duplicate windows and the unresolved segments.
    """
    sizes = _bucket_sizes(segments)
    duplicates = []
    is_unresolved = np.ones(len(segments), bool)
    bucket_starts = lengths_to_offsets(sizes)[:-1]
    num_queries = (sizes - num_leaders) * (sizes >= min_size)
    query_rows = concat_ranges(bucket_starts + num_leaders, num_queries)
    leader_rows = np.repeat(bucket_starts, num_queries)
    for chunk in slice_by_size(
        byte_lengths(segments["content"])[query_rows], _INDEXED_BYTES
    ):
        starts, collections = np.unique(leader_rows[chunk], return_inverse=True)
        index = _build_segment_index(segments, starts, num_leaders)
        runs, resolved = _find_long_matches(
            index, segments.take(query_rows[chunk]), collections, window_bytes
        )
        duplicates.append(runs)
        is_unresolved[query_rows[chunk][resolved]] = False
    return duplicates, segments.filter(is_unresolved)


def _resolve_duplicate_segments(
    segments: pa.RecordBatch, min_size: int, max_candidates: int, window_bytes: int
) -> tuple[list[pa.RecordBatch], pa.RecordBatch]:
    """Match each bucket against its first segment, then against several if it remains oversized."""
    duplicates, unresolved = _match_with_leaders(segments, 1, min_size, window_bytes)
    more_duplicates, unresolved = _match_with_leaders(
        unresolved, (max_candidates + 1) // 2, max_candidates + 1, window_bytes
    )
    return duplicates + more_duplicates, unresolved


def _match_all_pairs(
    segments: pa.RecordBatch, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split buckets into blocks of doubling size and match each second half against the first.

    Every pair of segments in a bucket falls in opposite halves of a block exactly once.
    """
    sizes = _bucket_sizes(segments)
    lengths = byte_lengths(segments["content"])
    ends = lengths_to_offsets(sizes)[1:]
    offsets = lengths_to_offsets(lengths)
    half = 1
    while half < sizes.max(initial=0):
        num_blocks = (sizes + half - 1) // (2 * half)
        starts = np.repeat(ends - sizes, num_blocks) + 2 * half * concat_ranges(
            0, num_blocks
        )
        num_queries = np.minimum(np.repeat(ends, num_blocks) - starts - half, half)
        for chunk in slice_by_size(
            offsets[starts + half] - offsets[starts], _INDEXED_BYTES
        ):
            index = _build_segment_index(segments, starts[chunk], half)
            queries = segments.take(
                concat_ranges(starts[chunk] + half, num_queries[chunk])
            )
            collections = np.repeat(
                np.arange(chunk.stop - chunk.start), num_queries[chunk]
            )
            yield _find_long_matches(index, queries, collections, window_bytes)[0]
        half *= 2


def _defer_oversized_buckets(
    segments: pa.RecordBatch, max_size: float
) -> pa.RecordBatch:
    """Defer every row of a bucket that exceeds ``max_size`` or is already partly deferred."""
    sizes = _bucket_sizes(segments)
    states = segments["state"].to_numpy()
    max_states = np.maximum.reduceat(states, lengths_to_offsets(sizes)[:-1])
    states = np.where(sizes > max_size, DEFERRED, max_states)
    return replace_columns(segments, state=np.repeat(states, sizes))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at bucket boundaries. Split and defer buckets too large to buffer."""
    last_bucket = []
    for batch in coalesce_batches(batches, _HELD_BYTES):
        rows = pa.concat_batches([*last_bucket, batch])
        split_at = len(rows) - _bucket_sizes(rows)[-1]
        if not split_at and rows.nbytes >= _HELD_BYTES:
            rows, split_at = _defer_oversized_buckets(rows, 0), len(rows) - 1
        last_bucket = [rows[split_at:]]
        yield rows[:split_at]
    yield from last_bucket


def match_buckets(
    pieces: DataFrame, config: AnchorConfig, max_candidates: int
) -> DataFrame:
    """Find duplicate windows, returning rows whose ``state`` is ``REPEATED`` or ``DEFERRED``.

    ``pieces`` has ``POSITION_COLUMNS`` and ``content``, and no window may be in two pieces. Each
    task deduplicates map-side first and defers any bucket with more than ``max_candidates`` rows
    left. This limits skew: however frequent an anchor is, few of its rows share a shuffle key.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "content", CHUNK_BYTES)
        for segments in coalesce_batches(
            (segment_chunks(chunk, config, True) for chunk in chunks), _HELD_BYTES
        ):
            segments = segments.take(
                np.argsort(segments["anchor"].to_numpy(), kind="stable")
            )
            segments = replace_columns(segments, state=np.full(len(segments), OPEN))
            duplicates, unresolved = _resolve_duplicate_segments(
                segments, 3, max_candidates, config.window_bytes
            )
            yield from (salt_anchors(runs, False) for runs in duplicates)
            unresolved = _defer_oversized_buckets(unresolved, max_candidates)
            is_open = unresolved["state"].to_numpy() == OPEN
            yield salt_anchors(
                unresolved, is_open | run_start_mask(unresolved["anchor"].to_numpy())
            )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches):
            is_duplicate = rows["state"].to_numpy() == REPEATED
            yield rows.filter(is_duplicate)
            segments = _defer_oversized_buckets(rows.filter(~is_duplicate), np.inf)
            duplicates, unresolved = _resolve_duplicate_segments(
                segments, 2, max_candidates, config.window_bytes
            )
            yield from duplicates
            unresolved = _defer_oversized_buckets(unresolved, max_candidates**2)
            is_open = unresolved["state"].to_numpy() == OPEN
            yield unresolved.filter(~is_open)
            candidates = unresolved.filter(
                is_open & ~run_start_mask(unresolved["anchor"].to_numpy())
            )
            yield from _match_all_pairs(candidates, config.window_bytes)

    deduplicated = pieces.sortWithinPartitions(POSITION_COLUMNS).mapInArrow(
        deduplicate_locally, _FIELDS
    )
    return (
        deduplicated.repartition("anchor")
        .sortWithinPartitions(_ORDER)
        .mapInArrow(match_partition, _FIELDS)
    )
