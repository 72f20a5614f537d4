"""Byte-level BPE tokenization of a table of documents, in one pass without a shuffle.

Token ids are stored in the layout that trainers memory-map: one binary value per document, holding
little-endian unsigned 32-bit integers. ``unpack_ids`` converts that to an array column.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from corpus_stats.llm.batches import to_binary_array, flatten_bytes, apply_arrow_udf
from corpus_stats.llm.corpus import sanitized_text
from corpus_stats.llm.pieces import SPLIT_PATTERN, PreTokenizer
from corpus_stats.llm.transducers import BpeTransducer, Utf8StreamDecoder

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_ID_BYTES = 4

_DECODED_BYTES = 1 << 14


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. A token's id is its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._splitter = PreTokenizer(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._transducer: BpeTransducer | None = None

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load ``base64 rank`` lines; defaults to ``MULTILINGUAL_RANKS_FILE`` in $TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        )
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed ids. Each distinct pre-token is encoded once per batch."""
        if self._transducer is None:
            self._transducer = BpeTransducer(self._ranks)
        pieces = self._splitter.split(texts)
        distinct = pieces.values.dictionary_encode()
        packed = self._transducer.encode_all(distinct.dictionary)
        data, offsets = flatten_bytes(packed.take(distinct.indices))
        return to_binary_array(data, offsets[pieces.offsets.to_numpy()])

    def _spell(self, ids: np.ndarray | list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given token ids, and the offset of each token."""
        tokens = self._tokens.take(pa.array(ids, pa.uint32()))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return flatten_bytes(tokens)

    def decode_stream(self, blocks: Iterable[np.ndarray | list[int]]) -> Iterator[str]:
        """Decode blocks of ids incrementally, yielding text per block and then a final flush."""
        decoder = Utf8StreamDecoder()
        for ids in blocks:
            yield decoder.feed(self._spell(ids)[0].tobytes())
        yield decoder.finish()

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each value of packed ids to text."""
        ids, offsets = flatten_bytes(packed)
        if (offsets % TOKEN_ID_BYTES).any():
            raise ValueError(f"packed ids must have {TOKEN_ID_BYTES} bytes each")
        data, token_offsets = self._spell(ids.view("<u4"))
        decoder, texts = Utf8StreamDecoder(), []
        for start, end in pairwise(token_offsets[offsets // TOKEN_ID_BYTES].tolist()):
            blocks = pairwise([*range(start, end, _DECODED_BYTES), end])
            parts = [decoder.feed(data[low:high].tobytes()) for low, high in blocks]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and the packed ``token_ids``.

    With ``round_trip``, the same pass also decodes the ids into ``decoded``. Null and empty texts
    have no tokens. Rows are encoded independently, so null and duplicate ids pass through.
    """
    fields = {"token_ids": pa.binary()} | (
        {"decoded": pa.string()} if round_trip else {}
    )
    # Python workers reuse broadcast values across tasks, so transducer states built by one task
    # are cached for the next. A new worker rebuilds them and produces the same ids.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> pa.Array:
        ids = worker_cache.value.setdefault("tokenizer", tokenizer).encode(texts)
        columns = [ids, tokenizer.decode(ids)] if round_trip else [ids]
        return pa.StructArray.from_arrays(columns, list(fields))

    tokens = apply_arrow_udf(sanitized_text(), encode, pa.struct(fields)).alias(
        "tokens"
    )
    n_tokens = expr(f"octet_length(tokens.token_ids) div {TOKEN_ID_BYTES}").alias(
        "n_tokens"
    )
    return docs.select("doc_id", tokens).select("doc_id", n_tokens, "tokens.*")


def decode_documents(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null is treated as empty. Invalid UTF-8 is replaced with U+FFFD; an unknown id fails the job.
    """
    ids = coalesce("token_ids", lit(b""))
    return encoded.select(
        "doc_id", apply_arrow_udf(ids, tokenizer.decode, pa.string()).alias("text")
    )


def unpack_ids(token_ids: Column) -> Column:
    """Convert packed ids to an array of integers. Null is treated as empty."""

    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return pa.LargeListArray.from_arrays(
            offsets // TOKEN_ID_BYTES, data.view("<u4")
        )

    return apply_arrow_udf(coalesce(token_ids, lit(b"")), unpack, pa.list_(pa.int32()))
