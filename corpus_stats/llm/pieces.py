"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from corpus_stats.llm.batches import (
    NUM_CODE_POINTS,
    all_characters,
    to_binary_array,
    flatten_bytes,
    run_start_mask,
)

# Matches contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    ``regex`` adopts new Unicode versions well before Arrow and tiktoken, which still treat the
    newest letters and numbers as unassigned. These must be classed as symbols for token ids to match.
    """
    char_classes = np.full(NUM_CODE_POINTS, _SYMBOL, np.uint8)
    characters = all_characters()
    for char_class, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        matches = regex.findall(pattern, characters)
        is_assigned = pc.utf8_is_printable(pa.array(matches)).to_numpy(
            zero_copy_only=False
        )
        char_classes[_to_code_points("".join(matches))[is_assigned]] = char_class
    char_classes[_to_code_points("".join(regex.findall(r"\s", characters)))] = _BLANK
    return char_classes


class PreTokenizer:
    """Splits each text into the matches of a regex pattern, as UTF-8 bytes.

    Match boundaries of ``SPLIT_PATTERN`` depend only on neighbouring characters, so that pattern
    uses a vectorized path that handles all texts at once without a Python object per piece.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._kinds = _build_character_class_table()

    def split(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the pieces of each text. Texts must not be null; an empty text has no pieces."""
        if self._pattern.pattern != SPLIT_PATTERN:
            matches = map(self._pattern.finditer, texts.to_pylist())
            pieces = [[match[0] for match in text_matches] for text_matches in matches]
            return pa.array(pieces, pa.large_list(pa.large_binary()))
        data, text_offsets = flatten_bytes(texts)
        character_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_bounds = np.searchsorted(character_offsets, text_offsets)
        split_mask = self._cuts(_to_code_points(str(data, "utf-8")), text_bounds)
        piece_offsets = character_offsets.compress(split_mask)
        list_offsets = np.searchsorted(piece_offsets, text_offsets)
        return pa.LargeListArray.from_arrays(
            list_offsets, to_binary_array(data, piece_offsets)
        )

    def _cuts(self, code_points: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of piece boundaries, with an entry before each character and one at the end."""
        char_classes = self._kinds.take(code_points)
        is_text_bound = np.zeros(len(code_points) + 1, bool)
        is_text_bound[text_bounds] = True
        split_mask = np.append(run_start_mask(char_classes), True) | is_text_bound

        # Split off the last whitespace character before non-whitespace; a plain space joins the next piece.
        is_whitespace = char_classes == _BLANK
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_bound[1:-1]
        )
        split_mask[:-2] |= is_last_whitespace
        split_mask[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(split_mask[:-1] & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[~is_text_bound[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            split_mask[starts + 1] = False
            split_mask[starts + len(contraction)] = True
        return split_mask
