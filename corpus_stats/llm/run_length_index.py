"""A run-length Burrows-Wheeler transform (BWT) index for streaming matching statistics.

Only the BWT runs are stored, with the suffix array sampled at both ends of each run (Gagie, Navarro
and Prezza, 2018). Patterns are read backwards, and after a mismatch the search resumes from the
samples of the nearest runs (Boucher et al., 2021). Matching is vectorized over thousands of short
patterns, with one array element per pattern.
"""

from itertools import count

import numpy as np

from corpus_stats.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

# Symbol 0 is the string terminator, and byte b maps to symbol b + 1.
_ALPHABET_SIZE = 257
_SYMBOL_BITS = 9
_BLOCK = 64
# Step counts at which to check whether a match extends to the start of its pattern.
_STEPS_BEFORE_TEST = (8, 32)


def _blocks(symbols: np.ndarray) -> np.ndarray:
    """Return a sliding-window view whose row n is the block of symbols just before position n."""
    return np.lib.stride_tricks.sliding_window_view(np.pad(symbols, _BLOCK), _BLOCK)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, step: int = 1
) -> np.ndarray:
    mismatches = (left != right)[:, ::step]
    first_mismatch = mismatches.argmax(axis=1)
    return np.where((first_mismatch > 0) | mismatches[:, 0], first_mismatch, _BLOCK)


def _build_suffix_array(
    text: np.ndarray, suffix_lengths: np.ndarray, collection_ids: np.ndarray
) -> np.ndarray:
    """Sort suffixes by collection, then by content up to the string terminator, then by position.

    Uses prefix doubling, where each round re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    depth = (63 - int(collection_ids.max()).bit_length()) // _SYMBOL_BITS
    padded = np.pad(text, (0, depth))
    keys = collection_ids.copy()
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size] * (suffix_lengths > offset)
    suffix_array = np.arange(size)
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(rows):
        key_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows[key_order]]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        next_rank = rank[np.minimum(suffixes + depth, size - 1)]
        keys = rank[suffixes] * size + np.where(
            suffix_lengths[suffixes] < depth, suffixes, next_rank
        )
        depth *= 2
    return suffix_array


class RunLengthIndex:
    """An index of the strings with the given ``lengths`` that are concatenated in ``data``.

    ``collection_ids`` assigns each string to a collection. Collections use disjoint alphabets, so
    one index can serve many of them and matches never cross from one into another.
    """

    def __init__(
        self, data: np.ndarray, lengths: np.ndarray, collection_ids: np.ndarray
    ) -> None:
        offsets = lengths_to_offsets(lengths + 1)
        self._size = int(offsets[-1])
        suffix_lengths = np.repeat(offsets[1:] - 1, lengths + 1) - np.arange(self._size)
        self._text = np.zeros(self._size, np.uint16)
        self._text[suffix_lengths > 0] = data.astype(np.uint16) + 1
        self._blocks = _blocks(self._text)
        suffix_collections = np.repeat(collection_ids, lengths + 1)
        suffix_array = _build_suffix_array(
            self._text, suffix_lengths, suffix_collections
        )

        bwt = (
            suffix_collections[suffix_array] * _ALPHABET_SIZE
            + self._text[suffix_array - 1]
        )
        is_run_start = run_start_mask(bwt)
        first_rows = np.flatnonzero(is_run_start)
        last_rows = np.append(first_rows[1:], self._size) - 1
        keys = bwt[first_rows] * self._size + first_rows
        symbol_order = np.argsort(keys)
        self._keys = keys[symbol_order]
        self._first_rows = first_rows[symbol_order]
        self._last_rows = last_rows[symbol_order]
        self._symbols = bwt[self._first_rows]
        self._first_samples = suffix_array[self._first_rows]
        self._last_samples = suffix_array[self._last_rows]
        run_lengths = self._last_rows - self._first_rows + 1
        self._last_to_first = lengths_to_offsets(run_lengths)[:-1] - self._first_rows

        # A bit vector marks the run starts, so a rank query (popcount) maps a row to its run.
        self._head_bits = np.packbits(
            np.pad(is_run_start, (0, -self._size % 64)), bitorder="little"
        )
        self._head_bits = self._head_bits.view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits)) - 1
        self._run_of_head = np.empty_like(symbol_order)
        self._run_of_head[symbol_order] = np.arange(len(symbol_order))

    @property
    def runs(self) -> int:
        """The number of BWT runs, which barely grows when text is repeated."""
        return len(self._keys)

    def matching_statistics(
        self,
        data: np.ndarray,
        lengths: np.ndarray,
        collection_ids: np.ndarray,
        max_length: int,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, per collection.

        Patterns use the same layout as the indexed strings. Match lengths are capped at
        ``max_length``. A pattern stops early, leaving zeros, once none of its remaining matches can
        reach ``min_length``.
        """
        statistics = np.zeros(len(data), np.min_scalar_type(max_length))
        alphabet_offsets = collection_ids * _ALPHABET_SIZE
        first_run = np.searchsorted(self._keys, alphabet_offsets * self._size)
        state = (
            self._first_rows[first_run],
            self._first_samples[first_run],
            np.zeros_like(lengths),
        )
        cursors = (
            lengths_to_offsets(lengths)[:-1],
            lengths,
            alphabet_offsets + 1,
            *state,
        )
        pattern_blocks = _blocks(data.astype(np.uint16) + 1)
        for steps in count(1):
            remaining, match_length = cursors[1], cursors[-1]
            active = np.flatnonzero(
                (remaining > 0) & (remaining + match_length >= min_length)
            )
            if not len(active):
                return statistics
            if len(active) < len(remaining):
                cursors = [values.take(active) for values in cursors]
            start, remaining, first_symbol, row, text_pos, match_length = cursors
            pattern_pos = start + remaining - 1
            symbol = first_symbol + data.take(pattern_pos)
            state = self._prepend(
                symbol, row, text_pos, np.minimum(match_length, max_length - 1)
            )
            statistics[pattern_pos] = state[2]
            cursors = start, (remaining := remaining - 1), first_symbol, *state
            if steps in _STEPS_BEFORE_TEST:
                # If a match extends to the pattern start, each later step only adds 1 to its length.
                done = np.flatnonzero(
                    self._match_to_start(
                        pattern_blocks, pattern_pos, state[1], remaining
                    )
                )
                indices = concat_ranges(start[done], remaining[done])
                ends = np.repeat((pattern_pos + state[2])[done], remaining[done])
                statistics[indices], remaining[done] = (
                    np.minimum(ends - indices, max_length),
                    0,
                )

    def _run_at(self, row: np.ndarray) -> np.ndarray:
        word = row >> 6
        shift = (~row & 63).view(np.uint64)
        rank_in_word = np.bitwise_count(self._head_bits[word] << shift)
        return self._run_of_head[self._heads_before[word] + rank_in_word]

    def _prepend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        text_pos: np.ndarray,
        match_length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match left by a symbol, jumping to a row with that symbol on a mismatch."""
        run = self._run_at(row)
        misses = np.flatnonzero(self._symbols[run] != symbol)
        if not len(misses):
            return row + self._last_to_first[run], text_pos - 1, match_length + 1
        miss_symbol = symbol[misses]
        miss_pos = text_pos[misses]
        miss_length = match_length[misses]
        prev_run = (
            np.searchsorted(self._keys, miss_symbol * self._size + row[misses], "right")
            - 1
        )
        next_run = np.minimum(prev_run + 1, self.runs - 1)
        match_length[misses] = -1
        for runs, rows, samples in (
            (prev_run, self._last_rows, self._last_samples),
            (next_run, self._first_rows, self._first_samples),
        ):
            valid = np.flatnonzero(self._symbols[runs] == miss_symbol)
            lcp = self._common_prefix(
                samples[runs[valid]], miss_pos[valid], miss_length[valid]
            )
            is_longer = lcp > match_length[misses[valid]]
            updated = misses[valid[is_longer]]
            best_runs = runs[valid[is_longer]]
            run[updated], row[updated], text_pos[updated] = (
                best_runs,
                rows[best_runs],
                samples[best_runs],
            )
            match_length[updated] = lcp[is_longer]
        has_match = match_length >= 0
        return (
            row + self._last_to_first[run] * has_match,
            text_pos - has_match,
            match_length + 1,
        )

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limit``.

        Most pairs differ at the first symbol, so only the rest are compared block by block.
        """
        lcp = np.zeros(len(limit), np.int64)
        active = np.flatnonzero(
            (self._text.take(left) == self._text.take(right)) & (limit > 0)
        )
        while len(active):
            left_blocks, right_blocks = (
                self._blocks[(side + lcp)[active] + _BLOCK] for side in (left, right)
            )
            n_equal = _common_prefix_lengths(left_blocks, right_blocks)
            lcp[active] += n_equal
            active = active[(n_equal == _BLOCK) & (lcp[active] < limit[active])]
        return np.minimum(lcp, limit)

    def _match_to_start(
        self,
        pattern_blocks: np.ndarray,
        pattern_pos: np.ndarray,
        text_pos: np.ndarray,
        remaining: np.ndarray,
    ) -> np.ndarray:
        """Check whether all ``remaining`` symbols before ``pattern_pos`` precede ``text_pos`` too."""
        n_matched = np.zeros(len(pattern_pos), np.int64)
        active = np.flatnonzero(text_pos >= remaining)
        while len(active):
            left = pattern_blocks[(pattern_pos - n_matched)[active]]
            right = self._blocks[(text_pos - n_matched)[active]]
            n_equal = _common_prefix_lengths(left, right, step=-1)
            n_matched[active] += n_equal
            active = active[
                (n_equal == _BLOCK) & (n_matched[active] < remaining[active])
            ]
        return n_matched >= remaining
