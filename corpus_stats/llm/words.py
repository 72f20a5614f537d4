"""Split a batch of texts into words on ASCII whitespace, storing the result as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corpus_stats.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets


class WordSpans(NamedTuple):
    """The UTF-8 ``data`` of a batch of texts, with word byte offsets in ``starts`` and ``ends``.

    Identical words share the same value in ``ids``. ``text_offsets`` and ``word_offsets`` hold the
    index of each text's first byte and first word, followed by the total byte and word counts.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def code_points(self) -> np.ndarray:
        """The length of each word in code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_indices = np.searchsorted(self.ends, continuations, "right")
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.ends))
        )


def dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a zero-based id per byte slice. Slices share an id if and only if they are equal."""
    return to_binary_array(data, offsets).dictionary_encode().indices.to_numpy()


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on space, tab, LF, vertical tab, form feed and CR. Texts must not be null."""
    data, text_offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    ids = dictionary_encode(data[in_word], lengths_to_offsets(ends - starts))
    return WordSpans(
        data, text_offsets, np.searchsorted(starts, text_offsets), starts, ends, ids
    )
