"""Test the BPE transducer against tiktoken, and streaming decoding against one-shot decoding."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from corpus_stats.llm import queries
from corpus_stats.llm.bpe import (
    MULTILINGUAL_RANKS_FILE,
    ByteBpe,
    decode_documents,
    encode_documents,
    unpack_ids,
)
from corpus_stats.llm.pieces import SPLIT_PATTERN, PreTokenizer
from corpus_stats.llm.transducers import BpeTransducer, Utf8StreamDecoder
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm.corpora import documents, sort_rows, random_text

SPLITTER = PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.from_file()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


EDGE_CASE_TEXTS = st.text(" \n\t\x1c\x85\xa0\u2028'stlrea1é漢😀.", max_size=40)


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXTS | st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode(pa.array([text]))
    assert ids.to_pylist() == [packed(expected_ids(text))]
    assert tokenizer.decode(ids).to_pylist() == [text]


FRAGMENT_LISTS = st.lists(
    st.sampled_from([*"''  \n\xa0stmdrvel1.漢", "'re", "'ve", "'ll"]), max_size=8
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(FRAGMENT_LISTS.map("".join), max_size=6))
def test_pretokenization_is_independent_of_adjacent_texts(texts):
    actual = SPLITTER.split(pa.array(["'", *texts, "s"])[1:-1])
    matches = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert actual.to_pylist() == [
        [piece.encode() for piece in pieces] for pieces in matches
    ]


def test_custom_split_pattern_matches_tiktoken(ranks):
    pattern = r"(\p{N}{1,3})|\P{N}+"
    text = "in 1234567 it's  late"
    actual = ByteBpe(ranks, pattern).encode(pa.array([text, ""]))
    assert actual.to_pylist() == [
        packed(make_tiktoken_encoder(ranks, pattern)(text)),
        b"",
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # In this vocabulary "a" and "1" merge with any byte that follows them in the same piece.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    vocabulary = byte_tokens + [
        prefix + byte for prefix in (b"a", b"1") for byte in byte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    characters = [chr(n) for n in range(0x110000) if not 0xD800 <= n <= 0xDFFF]
    blocks = (characters[n : n + 512] for n in range(0, len(characters), 512))
    texts = [
        "".join(f"a{character}\n1{character}\n" for character in block)
        for block in blocks
    ]
    actual = ByteBpe(ranks).encode(pa.array(texts)).to_pylist()
    reference = make_tiktoken_encoder(ranks)
    assert [
        text[1] for text, ids in zip(texts, actual) if ids != packed(reference(text))
    ] == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=30), max_size=10),
    st.sampled_from([3, 1000]),
)
def test_transducer_matches_tiktoken_for_any_ranks_and_state_limit(
    tokens, pieces, max_states
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    transducer = BpeTransducer(ranks, max_states)
    reference = make_tiktoken_encoder(ranks)
    assert [transducer.encode(piece.encode()) for piece in pieces] == list(
        map(reference, pieces)
    )


@pytest.mark.parametrize("max_states", [3, 1000])
@pytest.mark.parametrize("seed", range(10))
def test_batch_encoding_matches_tiktoken(seed, max_states):
    rng = random.Random(seed)

    def random_piece(max_len):
        return "".join(rng.choices("abz", k=rng.randint(2, max_len))).encode()

    vocabulary = [bytes([byte]) for byte in range(256)] + [
        random_piece(4) for _ in range(30)
    ]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(vocabulary))}
    transducer = BpeTransducer(ranks, max_states)
    reference = make_tiktoken_encoder(ranks)
    for _ in range(2):
        pieces = [
            b"",
            *(random_piece(max_len) for max_len in [4, 30] * 100 + [500]),
            b"",
        ]
        actual = transducer.encode_all(pa.array(pieces, pa.large_binary()))
        assert actual.to_pylist() == [
            packed(reference(piece.decode())) for piece in pieces
        ]


def test_encodes_long_piece_across_state_table_resets():
    vocabulary = [bytes([byte]) for byte in range(256)] + [b"ab", b"abc"]
    transducer = BpeTransducer(
        {token: rank for rank, token in enumerate(vocabulary)}, max_states=2
    )
    actual = transducer.encode_all(
        pa.array([b"ba", b"abc" * 100_000, b"cab"], pa.large_binary())
    )
    assert actual.to_pylist() == [
        packed([98, 97]),
        packed([257] * 100_000),
        packed([99, 256]),
    ]


def test_emits_tokens_with_bounded_lookahead(ranks, expected_ids):
    text = random_text(random.Random(1), 500).replace(" ", "") + "a" * 1001
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    transducer = BpeTransducer(ranks)
    state = 0
    ids = []
    buffered_bytes = 0
    for byte in text.encode():
        emitted, state = transducer.transduce(bytes([byte]), state)
        ids += emitted
        buffered_bytes += 1 - sum(token_lengths[token] for token in emitted)
        assert buffered_bytes <= 32
    assert [*ids, *transducer.finish(state)] == expected_ids(text)


BYTE_LISTS = st.lists(
    st.sampled_from(b"a\x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff"), max_size=5
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(BYTE_LISTS.map(bytes), max_size=8))
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_byte(tokenizer, ranks):
    blocks = [[ranks[bytes([byte])]] for byte in "a😀".encode() + b"\xe2\x82"]
    assert list(tokenizer.decode_stream(blocks)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "",
        "\ufffd",
    ]
    with pytest.raises(IndexError):
        list(tokenizer.decode_stream([[len(ranks)]]))


def test_decode_does_not_combine_malformed_ids_across_rows(tokenizer, ranks):
    partial_ids = [packed([ranks[bytes([byte])]]) for byte in "é".encode()]
    assert tokenizer.decode(pa.array(partial_ids)).to_pylist() == ["\ufffd", "\ufffd"]
    with pytest.raises(ValueError):
        tokenizer.decode(pa.array([b"\0\0", b"\0\0"]))


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, expected_ids):
    long_text = random_text(random.Random(2), 5_000) * 40 + "z" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, long_text),
    ]
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    expected = [(n, expected_ids(text or "")) for n, text in rows]
    actual_df = encoded_df.select("doc_id", "n_tokens", unpack_ids(col("token_ids")))
    assert collect_sorted_rows(actual_df) == sort_rows(
        (n, len(ids), ids) for n, ids in expected
    )
    assert collect_sorted_rows(decode_documents(encoded_df, tokenizer)) == [
        (n, text or "") for n, text in rows
    ]
    null_ids_df = make_df(spark, [(1, None)], "doc_id BIGINT, token_ids BINARY")
    assert collect_sorted_rows(decode_documents(null_ids_df, tokenizer)) == [(1, "")]
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()


def test_report_matches_reference_on_generated_documents(
    spark, sample_dir, expected_ids
):
    report_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(report_df).count("ArrowEvalPython") == 1
    actual = collect_by_key(report_df)
    for row in read_table_rows(sample_dir, "documents"):
        ids = expected_ids(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), row["text"].encode())
        )
        assert actual.pop(row["doc_id"]) == (len(ids), *digests)
    assert not actual
