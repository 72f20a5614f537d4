"""Tokenize text into words of a single Unicode script and hash their character n-grams."""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from corpus_stats.llm.batches import (
    NUM_CODE_POINTS,
    all_characters,
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Recognized Unicode scripts. Letters from all other scripts share the OTHER_LETTER class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer "
    "Hiragana Katakana Han"
).split()
NO_LETTER, MARK, OTHER_LETTER = range(3)
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 18


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    table = np.zeros(NUM_CODE_POINTS, np.uint8)
    characters = all_characters()
    class_patterns = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS),
    ]
    for class_id, pattern in enumerate(class_patterns, MARK):
        for match in regex.finditer(f"{pattern}+", characters, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indices into ``spellings``."""

    text_no: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spelling_no: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array, script_lookup: np.ndarray) -> TokenizedTexts:
    """Lowercase and tokenize texts. A combining mark inherits the preceding character's script."""
    code_points, offsets = flatten_code_points(pc.utf8_lower(texts))
    script_ids = script_lookup.take(code_points)
    marks = np.flatnonzero(script_ids == MARK)
    first_marks = np.maximum.accumulate(
        marks * run_start_mask(marks - np.arange(len(marks)))
    )
    script_ids[marks] = script_ids[first_marks - 1]
    boundaries = np.flatnonzero(run_start_mask(script_ids))
    is_word = script_ids[boundaries[:-1]] != NO_LETTER
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    words = to_binary_array(
        code_points[script_ids != NO_LETTER], lengths_to_offsets(lengths)
    ).dictionary_encode()
    word_ids = words.indices.to_numpy()
    return TokenizedTexts(
        text_idx, starts - offsets[text_idx], lengths, word_ids, words.dictionary
    )


class ScriptNgrams(NamedTuple):
    """The vocabulary indices (``members``) of the words in one ``script``, and their n-grams.

    ``ngrams`` has one row per n-gram length. ``sizes`` gives each word's number of features per row.
    """

    script: int
    members: np.ndarray
    sizes: np.ndarray
    ngrams: np.ndarray


def _hash_ngrams(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the n-grams starting at each word's leading space and letters, padding with spaces."""
    offsets = lengths_to_offsets(lengths + MAX_NGRAM_LENGTH)
    padded = np.full(offsets[-1], ord(" "), np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = letters
    starts = concat_ranges(offsets[:-1], lengths + 1)
    hashes = np.zeros(len(starts), np.uint64)
    ngrams = np.empty((MAX_NGRAM_LENGTH, len(starts)), np.int64)
    for n in range(MAX_NGRAM_LENGTH):
        hashes = mix_hash64(hashes + padded[starts + n])
        ngrams[n] = hashes & (NUM_FEATURES - 1)
    return ngrams


def extract_ngrams_by_script(
    vocabulary: pa.Array, script_lookup: np.ndarray
) -> Iterator[ScriptNgrams]:
    """Group the vocabulary by script and hash each group's n-grams into ``NUM_FEATURES`` buckets."""
    data, offsets = flatten_bytes(vocabulary)
    letters = data.view(np.uint32)
    offsets = offsets // 4
    lengths = np.diff(offsets)
    word_scripts = script_lookup[letters[offsets[:-1]]]
    for script in np.flatnonzero(np.bincount(word_scripts)).tolist():
        in_script = word_scripts == script
        ngrams = _hash_ngrams(
            letters[np.repeat(in_script, lengths)], lengths[in_script]
        )
        yield ScriptNgrams(
            script, np.flatnonzero(in_script), lengths[in_script] + 1, ngrams
        )
