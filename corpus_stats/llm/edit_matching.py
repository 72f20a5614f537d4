"""Approximate multi-pattern matching: find texts that contain an item within a few edits.

An item with an error budget of k is split into k + 1 pieces, so by the pigeonhole principle any
match contains one piece exactly. Likewise, some group of n adjacent pieces has fewer than n errors
(Navarro and Baeza-Yates, 1999). Each exact hit is therefore verified first against its group, which
fits in a machine word, and only then against the whole item. Both steps use Myers' bit-parallel
algorithm (1999).
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import regex

from corpus_stats.llm.batches import (
    NUM_CODE_POINTS,
    all_characters,
    flatten_code_points,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)

WORD_BITS = 64
MAX_SEED_LENGTH = 16
HITS_PER_STEP = 1 << 14

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Bits = TypeVar("Bits", int, np.ndarray)


class Match(NamedTuple):
    """The best match of an item in a text: its edit distance and its span in code points."""

    text_no: int
    item_no: int
    distance: int
    start: int
    end: int


@cache
def folding_table() -> np.ndarray:
    """Build a table that case-folds letters, marks and digits and maps all else to a space."""
    table = np.full(NUM_CODE_POINTS, _SPACE, np.uint32)
    characters = all_characters()
    for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", characters):
        table[run.start() : run.end()] = [
            ord(character.casefold()[0]) for character in run[0]
        ]
    return table


def normalise(texts: pa.Array, fold_table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Case-fold texts and collapse each run of separators into one space.

    Returns the normalised code points, the text offsets into them, the original position of each
    code point, and the original text offsets.
    """
    code_points, offsets = flatten_code_points(texts)
    folded = fold_table.take(code_points)
    is_word_char = folded != _SPACE
    source_positions = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
    return (
        folded[source_positions],
        np.searchsorted(source_positions, offsets),
        source_positions,
        offsets,
    )


def rolling_hashes(
    code_points: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of all substrings of that length.

    The hash array is updated in place, so it is only valid until the next iteration.
    """
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1]
        hashes += code_points[length - 1 :]
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            yield length, hashes


def _merge_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping windows per text and item. Each column is (text, item, start, end)."""
    by_start = windows[:3, np.lexsort(windows[[2, 1, 0]])]
    ends = windows[3, np.lexsort(windows[[3, 1, 0]])]
    is_new_window = run_start_mask(*by_start[:2]) | (by_start[2] > np.roll(ends, 1))
    return np.vstack([by_start[:, is_new_window], ends[np.roll(is_new_window, -1)]])


def _myers_step(eq: Bits, pv: Bits, mv: Bits) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance Myers' algorithm by one column, using the paper's notation.

    ``eq`` is the match mask of the current character. Returns the new column's +1 and -1 vertical
    deltas (``pv``, ``mv``), then the +1 and -1 horizontal deltas leading to it (``ph``, ``mh``).
    """
    xv, xh = eq | mv, (((eq & pv) + pv) ^ pv) | eq
    ph, mh = mv | ~(xh | pv), pv & xh
    return (mh << 1) | ~(xv | (ph << 1)), (ph << 1) & xv, ph, mh


def find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``."""
    match_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        match_masks[character] |= 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    pv, mv, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        pv, mv, ph, mh = _myers_step(match_masks[character], pv & full_mask, mv)
        distance += (ph >> last_bit & 1) - (mh >> last_bit & 1)
        if distance < best[0]:
            best = distance, end
            if distance == 0:
                break
    return best


def extract_low_byte_windows(
    code_points: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of ``width`` code points from each start, truncated to their low byte.

    Truncation can cause false positives but never false negatives.
    """
    return code_points.take(starts[:, None] + np.arange(width), mode="clip").astype(
        np.uint8
    )


def min_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return each pattern's minimum edit distance to a substring of its window.

    Patterns must be padded to ``WORD_BITS``.
    """
    last_bit = (lengths - 1).astype(np.uint64)
    mv = np.zeros(len(lengths), np.uint64)
    pv = ~mv
    distance = lengths.copy()
    min_distance = lengths.copy()
    for characters in np.ascontiguousarray(windows.T):
        eq = np.packbits(patterns == characters[:, None], bitorder="little").view("<u8")
        pv, mv, ph, mh = _myers_step(eq, pv, mv)
        distance += ((ph >> last_bit & 1) - (mh >> last_bit & 1)).view(np.int64)
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance


class ItemPieces:
    """Normalised items, each split into k + 1 pieces for an error budget of k.

    ``item_starts``, ``item_lengths`` and ``budgets`` have one entry per item, and the other arrays
    have one per piece. Starts are offsets into ``characters``. A piece's seed is the hash of its
    first ``MAX_SEED_LENGTH`` characters. Items that are empty after normalisation have no pieces.
    """

    def __init__(
        self, items: pa.Array, fold_table: np.ndarray, error_percent: int
    ) -> None:
        self.characters, offsets, *_ = normalise(items, fold_table)
        self.item_starts = offsets[:-1]
        self.item_lengths = np.maximum(np.diff(offsets) - 1, 0)
        self.budgets = self.item_lengths * error_percent // 100

        piece_counts = (self.budgets + 1) * (self.item_lengths > 0)
        self.item = np.repeat(np.arange(len(items)), piece_counts)
        self.number = concat_ranges(0, piece_counts)
        num_pieces = piece_counts[self.item]
        item_length = self.item_lengths[self.item]

        def get_piece_start(piece_no: np.ndarray) -> np.ndarray:
            return self.item_starts[self.item] + item_length * piece_no // num_pieces

        max_piece_length = -(-item_length // num_pieces)
        num_groups = -(-num_pieces // np.maximum(WORD_BITS // max_piece_length, 1))
        group_no = self.number * num_groups // num_pieces
        first_piece = -(-group_no * num_pieces // num_groups)
        end_piece = -(-(group_no + 1) * num_pieces // num_groups)
        self.start = get_piece_start(self.number)
        self.group_start = get_piece_start(first_piece)
        self.group_length = np.minimum(
            get_piece_start(end_piece) - self.group_start, WORD_BITS
        )
        self.group_budget = end_piece - first_piece - 1

        self.seed_length = np.minimum(
            get_piece_start(self.number + 1) - self.start, MAX_SEED_LENGTH
        )
        self.seed_lengths = set(np.unique(self.seed_length).tolist())
        self.seeds = np.empty(len(self.start), np.uint64)
        for length, hashes in rolling_hashes(self.characters, self.seed_lengths):
            self.seeds[self.seed_length == length] = hashes[
                self.start[self.seed_length == length]
            ]

    def lead(self, piece_idx: np.ndarray) -> np.ndarray:
        """Return how many characters before each piece's hit a match of its group can start."""
        return (
            self.start[piece_idx]
            - self.group_start[piece_idx]
            + self.group_budget[piece_idx]
        )


class ItemIndex:
    """An index of item pieces by seed, with a bitmap prefilter that rejects most text positions."""

    def __init__(
        self, items: pa.Array, fold_table: np.ndarray, error_percent: int
    ) -> None:
        self._folding = fold_table
        self._pieces = ItemPieces(items, fold_table, error_percent)
        self._by_seed = np.argsort(self._pieces.seeds)
        self._seeds = self._pieces.seeds[self._by_seed]
        hash_bits = len(self._seeds).bit_length() + 6
        self._sieve = np.zeros(1 << hash_bits, bool)
        self._sieve_shift = 64 - hash_bits
        self._sieve[self._seeds >> self._sieve_shift] = True

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, hashes in rolling_hashes(text, self._pieces.seed_lengths):
            positions = np.flatnonzero(
                self._sieve.take((hashes >> self._sieve_shift).view(np.int64))
            )
            lower_bounds = np.searchsorted(self._seeds, hashes[positions])
            counts = (
                np.searchsorted(self._seeds, hashes[positions], "right") - lower_bounds
            )
            for chunk in slice_by_size(counts, HITS_PER_STEP):
                piece_idx = self._by_seed[
                    concat_ranges(lower_bounds[chunk], counts[chunk])
                ]
                yield np.repeat(positions[chunk], counts[chunk]), piece_idx

    def _group_fits(
        self, text: np.ndarray, positions: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        pieces = self._pieces
        length = pieces.group_length[piece_idx]
        budget = pieces.group_budget[piece_idx]
        patterns = extract_low_byte_windows(
            pieces.characters, pieces.group_start[piece_idx], WORD_BITS
        )
        windows = extract_low_byte_windows(
            text,
            positions - pieces.lead(piece_idx),
            (length + 2 * budget).max(initial=0),
        )
        return min_edit_distances(patterns, length, windows) <= budget

    def _windows(self, text: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return the merged candidate windows as (text index, item index, start, end)."""
        pieces = self._pieces
        windows = [np.empty((4, 0), np.int64)]
        for positions, piece_idx in self._hits(text):
            is_candidate = pieces.budgets[pieces.item[piece_idx]] == 0
            is_candidate[~is_candidate] = self._group_fits(
                text, positions[~is_candidate], piece_idx[~is_candidate]
            )
            positions = positions[is_candidate]
            piece_idx = piece_idx[is_candidate]
            item_idx = pieces.item[piece_idx]
            text_idx = np.searchsorted(offsets, positions, "right") - 1
            expected_start = (
                positions - pieces.start[piece_idx] + pieces.item_starts[item_idx]
            )
            budget = pieces.budgets[item_idx]
            start = np.maximum(expected_start - budget, offsets[text_idx])
            end = np.minimum(
                expected_start + pieces.item_lengths[item_idx] + budget,
                offsets[text_idx + 1] - 1,
            )
            windows.append(_merge_windows(np.stack([text_idx, item_idx, start, end])))
        return _merge_windows(np.concatenate(windows, axis=1)).T.tolist()

    def search(self, texts: pa.Array) -> list[Match]:
        """Return the first best match of each item in each text, if within its error budget."""
        text, offsets, source_positions, source_offsets = normalise(
            texts, self._folding
        )
        pieces, best_matches = self._pieces, {}
        for text_idx, item_idx, window_start, window_end in self._windows(
            text, offsets
        ):
            previous_match = best_matches.get((text_idx, item_idx))
            max_distance = (
                previous_match.distance - 1
                if previous_match
                else pieces.budgets[item_idx]
            )
            if max_distance < 0:
                continue
            pattern = pieces.characters[pieces.item_starts[item_idx] :][
                : pieces.item_lengths[item_idx]
            ]
            pattern = pattern.tolist()
            window = text[window_start:window_end].tolist()
            distance, end = find_best_match_end(pattern, window)
            if distance <= max_distance:
                start = end - find_best_match_end(pattern[::-1], window[:end][::-1])[1]
                first_pos, last_pos = (
                    source_positions[[window_start + start, window_start + end - 1]]
                    - source_offsets[text_idx]
                )
                best_matches[text_idx, item_idx] = Match(
                    text_idx, item_idx, distance, int(first_pos), int(last_pos) + 1
                )
        return list(best_matches.values())
