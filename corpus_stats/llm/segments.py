"""Partition a corpus so that equal byte windows are co-located, without shuffling every window.

A window's anchor is its minimizer: the substring of a fixed shorter length with the smallest hash
(Schleimer et al., 2003), so equal windows have equal anchors. Consecutive windows that share an
anchor form a segment. A window can therefore only recur in another segment with the same anchor,
called a candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from corpus_stats.llm.batches import (
    flatten_bytes,
    coalesce_batches,
    split_batches,
    mix_hash64,
    run_start_mask,
)
from corpus_stats.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA

POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
SEGMENT_FIELDS = f"{DOCUMENT_KEY_SCHEMA}, start BIGINT, windows BIGINT, anchor BIGINT"

# Periodic text produces one segment per period, so limit how much text is segmented at a time.
CHUNK_BYTES = 256 << 10

_COMBINE_BUFFER_BYTES = 24 << 20
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorConfig(NamedTuple):
    """Window and anchor lengths in bytes."""

    window_bytes: int
    anchor_bytes: int


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    if length >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        covered = 8
    else:
        hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        left = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (left ^ (left >> 29)) + hashes[step:]
        covered = covered + step
    return mix_hash64(hashes)


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & 0xFFFFFFFF).view(np.int64)


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, config: AnchorConfig
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, window count and anchor of each segment in a batch of texts."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_minimizer = -1
    for batch_start in range(
        0, len(data) - config.window_bytes + 1, _WINDOWS_PER_BATCH
    ):
        batch = data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + config.window_bytes - 1
        ]
        hashes = _substring_hashes(batch, config.anchor_bytes)
        minimizers = _find_minimizers(
            hashes, config.window_bytes - config.anchor_bytes + 1
        )
        changed = run_start_mask(minimizers)
        changed[0], prev_minimizer = (
            batch_start + minimizers[0] != prev_minimizer,
            batch_start + minimizers[-1],
        )
        change_idx = np.flatnonzero(changed)
        change_points.append(batch_start + change_idx)
        anchors.append(hashes[minimizers[change_idx]])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    bounds = np.sort(np.concatenate([change_points, offsets]), kind="stable")
    starts = bounds[:-1]
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    windows = (
        np.minimum(bounds[1:], offsets[text_idx + 1] - config.window_bytes + 1) - starts
    )
    text_idx, starts, windows = (
        values[windows > 0] for values in (text_idx, starts, windows)
    )
    return (
        text_idx,
        starts,
        windows,
        anchors[np.searchsorted(change_points, starts, "right") - 1],
    )


def _extract_segment_bytes(
    raw: bytes, starts: np.ndarray, windows: np.ndarray, config: AnchorConfig
) -> pa.Array:
    slices = map(
        slice, starts.tolist(), (starts + windows + config.window_bytes - 1).tolist()
    )
    return pa.array(map(raw.__getitem__, slices), pa.binary())


def _merge_repeated_segments(
    raw: bytes, config: AnchorConfig, *segments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent segments that each duplicate the previous one, as is common in periodic text.

    The first segment of the run contains all their windows and is unchanged, so no repeat is lost.
    """
    chunk_idx, starts, windows, anchor = segments
    candidates = np.flatnonzero(~run_start_mask(chunk_idx, windows, anchor))
    is_duplicate = np.zeros(len(starts), bool)
    pairs = (
        _extract_segment_bytes(raw, starts[rows], windows[rows], config)
        for rows in (candidates, candidates - 1)
    )
    is_duplicate[candidates] = pc.equal(*pairs)
    rows = np.flatnonzero(
        ~is_duplicate | run_start_mask(is_duplicate, starts // config.window_bytes)
    )
    return chunk_idx[rows], starts[rows], np.add.reduceat(windows, rows), anchor[rows]


def segment_chunks(
    chunks: pa.RecordBatch, config: AnchorConfig, with_content: bool
) -> pa.RecordBatch:
    """Split chunks (``POSITION_COLUMNS``, ``content``) into a ``SEGMENT_FIELDS`` row per segment."""
    data, offsets = flatten_bytes(chunks["content"])
    raw = data.tobytes()
    segments = _compute_segments(data, offsets, config)
    chunk_idx, starts, windows, anchor = (
        _merge_repeated_segments(raw, config, *segments) if with_content else segments
    )
    columns = {name: chunks[name].to_numpy()[chunk_idx] for name in POSITION_COLUMNS}
    columns["start"] += starts - offsets[chunk_idx]
    columns |= {"windows": windows, "anchor": anchor.view(np.int64)}
    if with_content:
        columns["content"] = _extract_segment_bytes(raw, starts, windows, config)
    return pa.record_batch(columns)


def replace_columns(
    segments: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the batch with the given columns replaced or added."""
    return pa.record_batch(dict(zip(segments.column_names, segments.columns)) | columns)


def salt_anchors(
    segments: pa.RecordBatch, keep_anchor: np.ndarray | bool
) -> pa.RecordBatch:
    """Assign a unique salted anchor to rows that need not be shuffled to their anchor's task."""
    doc_order, text_hash, start = (
        segments[name].to_numpy().view(np.uint64) for name in POSITION_COLUMNS
    )
    salted = mix_hash64(mix_hash64(doc_order ^ text_hash) + start).view(np.int64)
    return replace_columns(
        segments, anchor=np.where(keep_anchor, segments["anchor"], salted)
    )


def _combine_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Combine map-side: flag anchors ``shared`` within a task and keep one unsalted row for each.

    The other segments with those anchors are salted, and consecutive ones are merged into one row.
    """
    doc_order, text_hash, start, windows, anchor = map(np.asarray, segments.columns)
    order = np.argsort(anchor)
    is_run_start, (keep_anchor, is_shared) = run_start_mask(anchor[order]), np.empty(
        (2, len(order)), bool
    )
    keep_anchor[order], is_shared[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    is_contiguous = start == np.roll(start + windows, 1)
    rows = np.flatnonzero(
        keep_anchor | ~is_contiguous | run_start_mask(keep_anchor, doc_order, text_hash)
    )
    merged = replace_columns(
        segments.take(rows), windows=np.add.reduceat(windows, rows)
    )
    return replace_columns(
        salt_anchors(merged, keep_anchor[rows]), shared=is_shared[rows]
    )


def find_candidate_windows(chunks: DataFrame, config: AnchorConfig) -> DataFrame:
    """Find the runs of windows whose anchor also occurs in another segment.

    Returns ``POSITION_COLUMNS`` and ``windows``. No text is shuffled.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_batches = split_batches(batches, "content", CHUNK_BYTES)
        segments = (
            segment_chunks(batch, config, with_content=False) for batch in chunk_batches
        )
        return map(_combine_segments, coalesce_batches(segments, _COMBINE_BUFFER_BYTES))

    # Sort so that a retried task produces the same batches.
    sorted_chunks = chunks.sortWithinPartitions(POSITION_COLUMNS)
    segments = sorted_chunks.mapInArrow(
        fingerprint, f"{SEGMENT_FIELDS}, shared BOOLEAN"
    )
    with_counts = segments.withColumn(
        "rows", count("*").over(Window.partitionBy("anchor"))
    )
    return with_counts.filter("shared OR rows > 1").select(*POSITION_COLUMNS, "windows")
