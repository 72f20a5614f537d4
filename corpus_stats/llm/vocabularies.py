"""A common interface to pretrained tokenizers, exposing flat id arrays and each token's bytes.

The tokenizer libraries take about a microsecond per byte. Texts are therefore split at guaranteed
token boundaries, and a fragment is only passed to the library on a cache miss.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_stats.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

SPACE_MARKER = "▁"
MAX_CACHE_BYTES = 16 << 20

_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())
_BYTE_VALUES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Control bytes, space, and the UTF-8 lead bytes of non-ASCII whitespace.
_MAY_START_WHITESPACE = (_BYTE_VALUES <= ord(" ")) | np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

EncodeFn = Callable[[list[str]], Iterable[list[int]]]


class TokenBatch(NamedTuple):
    """The concatenated token ``ids`` of a batch of texts, with each text's ``offsets`` into them."""

    ids: np.ndarray
    offsets: np.ndarray


class Vocabulary(ABC):
    """A tokenizer that embeds its file contents, so executors do not need access to the file."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())

    @abstractmethod
    def open(self) -> EncodeFn:
        """Return an encoder that adds no special tokens and treats their names as plain text."""

    @abstractmethod
    def fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent byte pairs, true where a split preserves the tokenization."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        if config["normalizer"] or not required.items() <= pre_tokenizer.items():
            raise ValueError(
                "the tokenizer must do nothing but the standard byte-level split"
            )
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_latin_1 = dict(enumerate(non_printable, 0x100))
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        super().__init__(
            [t.translate(to_latin_1).encode("latin-1", "replace") for t in tokens]
        )
        self._definition = tokenizer_json

    def open(self) -> EncodeFn:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda texts: (
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        )

    def fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """Find safe split points using only ASCII, independent of the library's Unicode version.

        A piece ends after a run of letters. It also ends after the last whitespace character before
        non-whitespace, unless that character is a space, which starts the next piece instead.
        """
        is_letter = _IS_LETTER[data]
        is_last_whitespace = (
            _IS_WHITESPACE[data[:-1]] & ~_MAY_START_WHITESPACE[data[1:]]
        )
        split_mask = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        split_mask |= is_last_whitespace & (data[:-1] != ord(" "))
        split_mask[:-1] |= is_last_whitespace[1:]
        return split_mask


class SentencePieceVocabulary(Vocabulary):
    """A whitespace-preserving SentencePiece model, used without its dummy prefix space."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(SPACE_MARKER, " ").encode()

        super().__init__([id_to_bytes(token_id) for token_id in range(len(processor))])
        self._model = model_proto
        self._joined = np.zeros((256, 256), bool)
        for token in self.tokens.to_pylist():
            self._joined[list(token[:-1]), list(token[1:])] = True
        preserves_whitespace = processor.normalize("\n  ").endswith(
            f"\n{SPACE_MARKER * 2}"
        )
        if not preserves_whitespace or self._joined[ord("\n")].any():
            raise ValueError(
                "the model must keep white space and end a piece at every line feed"
            )
        self._joined[:, _BYTE_VALUES & 0xC0 == 0x80] = True

    def open(self) -> EncodeFn:
        processor = SentencePieceProcessor(model_proto=self._model)
        # Prepend a line feed so that the model's dummy prefix space cannot merge with the text.
        prefix_length = len(processor.encode("\n"))

        def encode(texts: list[str]) -> Iterable[list[int]]:
            encoded = processor.encode(["\n" + text for text in texts], num_threads=1)
            return (ids[prefix_length:] for ids in encoded)

        return encode

    def fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """Split between characters whose bytes are never adjacent in a piece, so cannot merge."""
        return ~self._joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.json`` or SentencePiece ``.model`` from ``directory`` (default: $TOKENIZER_DIR)."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".json":
        return ByteLevelVocabulary(path.read_text("utf-8"))
    return SentencePieceVocabulary(path.read_bytes())


class CachingEncoder:
    """Encodes batches of texts, caching up to about ``cached_bytes`` of fragments and their ids."""

    def __init__(
        self, vocabulary: Vocabulary, cached_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self.vocabulary = vocabulary
        self._encode = vocabulary.open()
        self._cached_bytes = cached_bytes
        self._known = self._packed_ids = _EMPTY_BINARY_ARRAY

    def _pack(self, fragments: pa.Array) -> pa.Array:
        """Encode each fragment as one binary value of ids, empty if they do not round-trip."""
        encoded = list(self._encode(fragments.cast(pa.large_string()).to_pylist()))
        counts = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_bytes, token_offsets = flatten_bytes(self.vocabulary.tokens.take(ids))
        decoded = to_binary_array(
            token_bytes, token_offsets[lengths_to_offsets(counts)]
        )
        is_lossless = pc.equal(decoded, fragments).to_numpy(zero_copy_only=False)
        return to_binary_array(
            ids[np.repeat(is_lossless, counts)],
            lengths_to_offsets(counts * is_lossless),
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed ids of distinct fragments, encoding and caching any misses."""
        if self._known.nbytes + self._packed_ids.nbytes > self._cached_bytes:
            self._known = self._packed_ids = _EMPTY_BINARY_ARRAY
        hits = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], uncached = len(self._known) + np.arange(
            len(misses)
        ), fragments.take(misses)
        self._packed_ids = pa.concat_arrays([self._packed_ids, self._pack(uncached)])
        self._known = pa.concat_arrays([self._known, uncached])
        return self._packed_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Tokenize each text, dropping the tokens of any fragment that does not round-trip.

        A text therefore round-trips if and only if its tokens' byte lengths sum to its own.
        """
        data, text_offsets = flatten_bytes(texts)
        split_mask = np.ones(len(data) + 1, bool)
        split_mask[1:-1] = self.vocabulary.fresh_starts(data)
        split_mask[text_offsets] = True
        bounds = np.flatnonzero(split_mask)
        fragments = to_binary_array(data, bounds).dictionary_encode()
        packed = self._look_up(fragments.dictionary)
        ids, offsets = flatten_bytes(packed.take(fragments.indices))
        ids = ids.view(np.int32)
        return TokenBatch(
            ids, offsets[np.searchsorted(bounds, text_offsets)] // ids.itemsize
        )
