"""Viterbi decoding of word sequences with a fixed penalty for each label change.

Decoding is vectorized across lanes of words, one array row per lane. A long text is split into
several lanes, each speculatively decoded as if it started a new text. Lanes whose assumed initial
scores differ from the previous lane's final scores are recomputed (Maleki et al., 2014). Scores are
integers and converge quickly regardless of the initial state, so two sweeps usually reproduce the
result of a sequential pass exactly.
"""

import numpy as np

from corpus_stats.llm.batches import lengths_to_offsets, concat_ranges

WORDS_PER_LANE = 256

# Each sweep finalizes at least one more lane per text, so this bounds the number of sweeps.
_LANES_PER_TEXT = 256


class _Trellis:
    """Tracks the ``best`` label at each word and the word index where that label's span starts."""

    def __init__(
        self, scores: np.ndarray, score_indices: np.ndarray, penalty: int
    ) -> None:
        self._scores = scores
        self._rows = score_indices
        self._penalty = penalty
        self.best, self.span_starts = np.empty((2, len(score_indices)), np.int64)

    def sweep(
        self, starts: np.ndarray, sizes: np.ndarray, path_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass over lanes sorted by descending size.

        ``path_scores`` holds the initial scores relative to the best label and is updated in place.
        Returns the final scores and the start of each label's span, or -1 if it precedes the lane.
        """
        span_starts = np.full(path_scores.shape, -1, np.int32)
        lanes = np.arange(len(starts))
        for step, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0]))
        ):
            positions = starts[:num_active] + step
            active_scores = path_scores[:num_active]
            np.copyto(
                span_starts[:num_active],
                positions[:, None],
                where=active_scores < -self._penalty,
            )
            np.maximum(active_scores, -self._penalty, out=active_scores)
            active_scores += self._scores.take(self._rows[positions], axis=0)
            self.best[positions] = best = active_scores.argmax(axis=1)
            flat_indices = lanes[:num_active] * path_scores.shape[1] + best
            self.span_starts[positions] = span_starts.take(flat_indices)
            active_scores -= path_scores.take(flat_indices)[:, None]
        return path_scores, span_starts


def decode_best_spans(
    scores: np.ndarray,
    score_indices: np.ndarray,
    word_counts: np.ndarray,
    penalty: int,
    words_per_lane: int = WORDS_PER_LANE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and label of each span in the highest-scoring labelling.

    Texts are concatenated, with lengths given by ``word_counts``. The label scores of word ``i``
    are ``scores[score_indices[i]]``. Ties keep the current label, or else pick the first label.
    """
    lane_lengths = np.maximum(words_per_lane, -(-word_counts // _LANES_PER_TEXT))
    lane_counts = -(-word_counts // lane_lengths)
    lane_in_text = concat_ranges(0, lane_counts)
    starts = np.repeat(
        lengths_to_offsets(word_counts)[:-1], lane_counts
    ) + lane_in_text * np.repeat(lane_lengths, lane_counts)
    sizes = np.diff(starts, append=len(score_indices))
    reset_score = -penalty - 1

    trellis = _Trellis(scores, score_indices, penalty)
    stale = np.arange(len(starts))
    initial_scores, final_scores, span_starts = np.full(
        (3, len(starts), scores.shape[1]), reset_score, np.int32
    )
    while len(stale):
        stale = stale[np.argsort(-sizes[stale])]
        path_scores, span_starts[stale] = trellis.sweep(
            starts[stale], sizes[stale], initial_scores[stale]
        )
        final_scores[stale] = np.maximum(path_scores, reset_score)
        expected = np.where(
            lane_in_text[:, None] > 0, np.roll(final_scores, 1, axis=0), reset_score
        )
        stale = np.flatnonzero((expected != initial_scores).any(axis=1))
        initial_scores = expected

    unresolved = np.flatnonzero(trellis.span_starts < 0)
    previous_lane = np.repeat(np.arange(len(sizes)) - 1, sizes)[unresolved]
    span_starts = np.maximum.accumulate(span_starts, axis=0)
    trellis.span_starts[unresolved] = span_starts[
        previous_lane, trellis.best[unresolved]
    ]
    bounds = [len(score_indices)]
    while bounds[-1]:
        bounds.append(trellis.span_starts.item(bounds[-1] - 1))
    bounds = np.array(bounds[::-1])
    return bounds[:-1], trellis.best[bounds[1:] - 1]
