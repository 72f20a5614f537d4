"""Longest common extension (LCE) queries using a difference cover (Burkhardt and Kärkkäinen, 2003).

Only suffixes that start at a residue in the cover are sampled and sorted. For any two positions,
some shift smaller than the modulus maps both to sampled positions. A query compares that many words
directly, then resolves the rest with a range minimum query over the longest common prefix (LCP)
array of the sorted samples.
"""

import numpy as np

from corpus_stats.llm.batches import run_start_mask

# A perfect difference set: every nonzero residue is the difference of exactly one pair of elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_RESIDUES = np.arange(MODULUS)
_IS_SAMPLED = np.isin(_RESIDUES, DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_IS_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[np.add.outer(_RESIDUES, _RESIDUES) % MODULUS]
_SHIFTS = (_IS_SAMPLED_AFTER_SHIFT[:, None] & _IS_SAMPLED_AFTER_SHIFT).argmax(axis=2)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // MODULUS
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * MODULUS]


class RangeMinimumTable:
    """Sparse table for range minimum queries. Row k holds the minimum of each window of size 2**k."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.empty(
            (max(len(values), 1).bit_length(), len(values)), np.int32
        )
        self._table[0] = row = values
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            row = np.minimum(row[:-half], row[half:])
            self._table[level, : len(row)] = row

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range ``[start, stop)``. Ranges must be non-empty."""
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, stops - (1 << level)]
        )


class LongestCommonExtensions:
    """Index for querying the common prefix length, in words, of two suffixes of a sequence.

    ``words`` must be non-negative integers and end with a unique sentinel.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        samples = np.add.outer(
            np.arange(0, len(words), MODULUS), DIFFERENCE_COVER
        ).ravel()
        self.sorted_samples, self._ranks, ranks_by_depth = self._sort(
            samples[samples < len(words)]
        )
        self._minima = RangeMinimumTable(self._neighbour_prefixes(ranks_by_depth))

    def _sort(
        self, samples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        """Return the sorted samples, their final ranks, and intermediate ranks by prefix depth.

        Ties are broken one word at a time up to the modulus, then by prefix doubling. This works
        because shifting a sample by a multiple of the modulus gives another sample. Each pass
        re-sorts only the samples that are still tied.
        """
        order = np.arange(len(samples))
        tied_rows = np.arange(len(samples))
        ranks = np.zeros(len(samples), np.int32)
        ranks_by_depth = {}
        depth = 0
        while len(tied_rows):
            tied = order[tied_rows]
            if depth < MODULUS:
                next_keys = self._words[samples[tied] + depth]
                depth = depth + 1
            else:
                ranks_by_depth[depth] = ranks.copy()
                next_keys = ranks[tied + depth // MODULUS * len(DIFFERENCE_COVER)]
                depth = 2 * depth
            keys = ranks[tied].astype(np.int64) << 32 | next_keys
            key_order = np.argsort(keys)
            is_run_start = run_start_mask(keys[key_order])
            order[tied_rows] = tied = tied[key_order]
            ranks[tied] = np.maximum.accumulate(tied_rows * is_run_start)
            tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        return samples[order], ranks, ranks_by_depth

    def _neighbour_prefixes(self, ranks_by_depth: dict[int, np.ndarray]) -> np.ndarray:
        """Return the LCP array of the sorted samples. Empties ``ranks_by_depth`` in place."""
        left = self.sorted_samples[:-1]
        right = self.sorted_samples[1:]
        left_idx = _sample_index(left)
        right_idx = _sample_index(right)
        periods = np.zeros(len(left), np.int64)
        while ranks_by_depth:
            depth, ranks = ranks_by_depth.popitem()
            offsets = periods * len(DIFFERENCE_COVER)
            periods += (ranks[left_idx + offsets] == ranks[right_idx + offsets]) * (
                depth // MODULUS
            )
        matched = periods * MODULUS
        return matched + self._compare(
            left + matched, right + matched, np.full(len(left), MODULUS)
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths by word-by-word comparison, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        for offset in range(MODULUS):
            words = self._words[offset:]
            active = active[words[left[active]] == words[right[active]]]
            lengths[active] = offset + 1
            active = active[limits[active] > offset + 1]
            if not len(active):
                break
        return lengths

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two positions must differ."""
        shifts = _SHIFTS[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, shifts)
        matching = np.flatnonzero(lengths == shifts)
        ranks = [
            self._ranks[_sample_index(side[matching] + shifts[matching])]
            for side in (left, right)
        ]
        lengths[matching] += self._minima.between(
            np.minimum(*ranks), np.maximum(*ranks)
        )
        return lengths
