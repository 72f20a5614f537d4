"""Detect periodic runs (consecutive repeats of a word sequence) and collapse them in the text.

In a run of period q, a long span of words equals the span q words later. Sampling positions on a
grid spaced at the minimum length of that span cannot miss it, and the grids of all periods total
n log n points. Longest common extension (LCE) queries expand each point to its full run. The job
is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corpus_stats.llm.batches import (
    to_binary_array,
    apply_arrow_udf,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from corpus_stats.llm.corpus import sanitized_text
from corpus_stats.llm.extensions import LongestCommonExtensions
from corpus_stats.llm.words import WordSpans, split_on_whitespace

_POINTS_PER_STEP = 1 << 18
_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_dropped": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "text": pa.string(),
    }
)


def _concat_with_sentinels(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return all word ids, with a unique sentinel after each text, and the offset of each text."""
    num_texts = len(words.counts)
    sequence = np.insert(
        words.ids + num_texts, words.word_offsets[1:], np.arange(num_texts)
    )
    return sequence, lengths_to_offsets(words.counts + 1)


def _find_run_starts(
    lce: LongestCommonExtensions,
    lower_bound: np.ndarray,
    anchor: np.ndarray,
    period: np.ndarray,
) -> np.ndarray:
    """Binary search from ``lower_bound`` for the first position that is periodic up to ``anchor``."""
    low, high = lower_bound.copy(), anchor.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        in_run = middle + lce.lengths(middle, middle + period[active]) >= high[active]
        high[active[in_run]], low[active[~in_run]] = middle[in_run], middle[~in_run] + 1
    return low


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the merged starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = starts > np.append(-1, ends)[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def _remove_word_spans(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove disjoint word spans from the texts, along with the whitespace preceding each span."""
    byte_starts = words.ends[starts - 1]
    byte_ends = words.ends[ends - 1]
    bounds = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(starts, words.word_offsets)
    ]
    return to_binary_array(words.data[keep_mask], words.text_offsets - removed_before)


@dataclass(frozen=True)
class PeriodicRunRule:
    """Run thresholds: a run must span at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def _spacing(self, period: np.ndarray) -> np.ndarray:
        """Return the grid spacing: how many consecutive words must match those one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period

    def _grid(
        self, sequence: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of grid positions whose word recurs one period later, with their periods."""
        word_counts = np.diff(offsets) - 1
        max_periods = word_counts // self.min_repeats
        periods = concat_ranges(1, max_periods)
        origins = np.repeat(offsets[:-1] - 1, max_periods)
        spacings = self._spacing(periods)
        point_counts = (
            np.maximum(np.repeat(word_counts, max_periods) - periods, 0) // spacings
        )
        for chunk in slice_by_size(point_counts, _POINTS_PER_STEP):
            origin, spacing, period = (
                np.repeat(values[chunk], point_counts[chunk])
                for values in (origins, spacings, periods)
            )
            positions = origin + spacing * concat_ranges(1, point_counts[chunk])
            matches = np.flatnonzero(
                sequence[positions] == sequence[positions + period]
            )
            yield positions[matches], period[matches]

    def _runs(self, sequence: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the run starts, ends and periods as three rows, sorted by start and then period."""
        lce = LongestCommonExtensions(sequence)
        run_chunks = [np.empty((3, 0), np.int64)]
        for positions, period in self._grid(sequence, offsets):
            # Keep only the last grid point of each run and check where a minimum-length run would start.
            match_len = lce.lengths(positions, positions + period)
            spacing = self._spacing(period)
            max_start = positions + match_len - spacing
            text_start = offsets[np.searchsorted(offsets, positions, "right") - 1]
            valid = np.flatnonzero((match_len <= spacing) & (max_start >= text_start))
            valid = valid[
                lce.lengths(max_start[valid], max_start[valid] + period[valid])
                >= spacing[valid]
            ]
            start = _find_run_starts(
                lce, text_start[valid], max_start[valid], period[valid]
            )
            run_chunks.append(
                np.stack(
                    [start, (positions + match_len + period)[valid], period[valid]]
                )
            )
        # Deduplicate: multiples of a run's period yield the same span (Fine and Wilf, 1965).
        runs = np.concatenate(run_chunks, axis=1)
        runs = runs[:, np.lexsort(runs[::-1])]
        return runs[:, run_start_mask(*runs[:2])]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text with the result fields described in ``find_periodic_runs``."""
        words = split_on_whitespace(texts)
        sequence, offsets = _concat_with_sentinels(words)
        start, end, period = self._runs(sequence, offsets)
        text_idx = np.searchsorted(offsets, start, "right") - 1
        fields = [start - offsets[text_idx], end - start, period]
        runs = pa.LargeListArray.from_arrays(
            np.searchsorted(start, offsets),
            pa.StructArray.from_arrays(fields, _RUN_TYPE.names),
        )
        drop_starts, drop_ends = _merge_intervals(
            start + period - text_idx, end - text_idx
        )
        n_dropped = np.diff(
            lengths_to_offsets(drop_ends - drop_starts)[
                np.searchsorted(drop_starts, words.word_offsets)
            ]
        )
        columns = [
            words.counts,
            n_dropped,
            runs,
            _remove_word_spans(words, drop_starts, drop_ends),
        ]
        return pa.StructArray.from_arrays(columns, _RESULT_TYPE.names)


def find_periodic_runs(
    docs: DataFrame, rule: PeriodicRunRule = PeriodicRunRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text`` per row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may overlap or
    nest, and are sorted by start and then period. A word is dropped, along with the whitespace
    before it, if it lies past the first period of any run; the rest of the text is unchanged.

    Null text is treated as empty and has no runs. Rows are processed independently, so null and
    duplicate ids pass through. A text of n words takes O(n log n) time and memory in the worst case.
    """
    result = apply_arrow_udf(sanitized_text(), rule.apply, _RESULT_TYPE).alias("found")
    return docs.select("doc_id", result).select("doc_id", "found.*")
