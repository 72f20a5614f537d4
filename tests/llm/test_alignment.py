"""Test token alignment against a byte-offset reference built on tokenizers and SentencePiece."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_stats.llm import queries
from corpus_stats.llm.alignment import (
    Aligner,
    align_documents,
    count_links,
    find_shared_boundaries,
    parse_groups,
)
from corpus_stats.llm.vocabularies import (
    ByteLevelVocabulary,
    CachingEncoder,
    load_vocabulary,
)
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
)
from tests.llm.corpora import documents, sort_rows, random_text

TEXT_FRAGMENTS = [
    *" \t\n\r\v\f\0\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff\ufffd\u0301",
    *"'.,-=7²éßжｆ中😀“",
    *("  ", "\n\n", "the", "The", "ing", "'s", "'ll", "s"),
    *("<s>", "<|endoftext|>", "<0x41>", "<unk>"),
]


class ReferenceAligner:
    """Reference aligner that tokenizes each full text and intersects the token byte offsets."""

    def __init__(self):
        a, b = (
            str(Path(os.environ["TOKENIZER_DIR"], n))
            for n in queries.ALIGNED_VOCABULARIES
        )
        self.a = Tokenizer.from_file(a)
        self.b = SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True

    def piece_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        is_byte = self.b.is_byte(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text):
        """Return each alignment group's end offset and its token IDs in both vocabularies."""
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self.piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        token_sequences = (encoded.tokens, map(self.piece_bytes, b_ids))
        a_count, b_count = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in token_sequences
        )
        return [
            (
                end,
                a_ids[a_count[start] : a_count[end]],
                b_ids[b_count[start] : b_count[end]],
            )
            for start, end in pairwise(sorted(a_count.keys() & b_count.keys()))
        ]

    def report(self, rows):
        aligned = [(doc_id, self.groups(text)) for doc_id, text in rows]
        counts = Counter((a[-1], b[-1]) for _, groups in aligned for _, a, b in groups)
        max_counts = defaultdict(int)
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for doc_id, groups in aligned:
            links = [(a[-1], b[-1]) for _, a, b in groups]
            sizes = [sum(len(group[side]) for group in groups) for side in (1, 2)]
            best = sum(counts[link] == max_counts[link[1]] for link in links)
            digest = (
                hashlib.sha256(serialize_groups(groups)).hexdigest() if groups else ""
            )
            yield doc_id, *sizes, len(groups), len(links), best, sum(
                map(counts.get, links)
            ), digest


def serialize_groups(groups):
    id_strings = ([",".join(map(str, ids)) for ids in group[1:]] for group in groups)
    return ";".join(map("|".join, id_strings)).encode()


@pytest.fixture(scope="module")
def libraries():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def vocabularies():
    return [load_vocabulary(name) for name in queries.ALIGNED_VOCABULARIES]


@pytest.fixture(scope="module")
def aligner(vocabularies):
    return Aligner(*vocabularies, lane_tokens=3)


@settings(max_examples=300, deadline=None)
@given(*[st.sets(st.integers(1, 60))] * 3)
def test_finds_shared_boundaries_for_any_lane_split(a_ends, b_ends, lane_starts):
    a_ends, b_ends = sorted(a_ends | {61}), sorted(b_ends | {61})
    starts = [0, *sorted(start for start in lane_starts if start < len(a_ends))]
    boundaries = find_shared_boundaries(*map(np.array, (a_ends, b_ends, starts)))
    expected = [
        (end, a_ends.index(end), b_ends.index(end)) for end in a_ends if end in b_ends
    ]
    assert list(zip(*boundaries)) == expected


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
        | st.text()
        | st.just("a▁b"),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_alignment_matches_full_text_reference(libraries, aligner, texts):
    actual = aligner.align(
        pa.array(f" {text}" if text else "" for text in texts)
    ).to_pylist()
    for row, groups in zip(actual, map(libraries.groups, texts), strict=True):
        assert row["groups"] == serialize_groups(groups)
        assert row["cuts"] == [end for end, *_ in groups]
        assert row["links"] == [a[-1] << 32 | b[-1] for _, a, b in groups]


def test_full_cache_does_not_change_token_ids(vocabularies):
    rng = random.Random(1)
    for vocab in vocabularies:
        small_cache = CachingEncoder(vocab, cached_bytes=500)
        default_cache = CachingEncoder(vocab)
        for texts in (pa.array([random_text(rng, 50, "abc")]) for _ in range(5)):
            assert (
                small_cache.encode(texts).ids.tolist()
                == default_cache.encode(texts).ids.tolist()
            )


def test_rejects_tokenizer_with_normalizer():
    definition = Path(
        os.environ["TOKENIZER_DIR"], queries.ALIGNED_VOCABULARIES[0]
    ).read_bytes()
    with pytest.raises(ValueError):
        ByteLevelVocabulary(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
        )


def test_parses_groups_into_arrays(spark, libraries, vocabularies):
    rows = [(1, "Unbelievably, 2024 😀"), (2, None)]
    aligned_df = align_documents(documents(spark, rows), *vocabularies)
    assert "Exchange" not in get_physical_plan(aligned_df)
    assert collect_sorted_rows(
        aligned_df.select("doc_id", parse_groups(col("groups")))
    ) == [
        (doc_id, [group[1:] for group in libraries.groups(text)])
        for doc_id, text in rows
    ]


def test_links_tied_for_max_count_are_all_marked_best(spark):
    pairs = [[(1, 9), (2, 9), (3, 9)], [(1, 9), (2, 9), (3, 8)], []]
    links = [([a << 32 | b for a, b in row],) for row in pairs]
    aligned_df = make_df(spark, links, "links ARRAY<LONG>")
    assert collect_sorted_rows(count_links(aligned_df).drop("link")) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 8, 1, True),
        (3, 9, 1, False),
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "a mark ▁ that reads as a space"),
    *[(5, "<s> twice <|endoftext|>\r\n")] * 2,
    (None, "no id"),
    (6, random_text(random.Random(2), 170_000, "abcé")),
    (7, "=" * 50_000 + " " * 5_000 + "中" * 5_000),
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "tokenless", "empty"]
)
def test_report_matches_reference_on_edge_cases(spark, libraries, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.token_alignment(spark, str(tmp_path))
    assert collect_sorted_rows(report_df) == sort_rows(libraries.report(rows))


def test_report_matches_reference_on_generated_documents(spark, libraries, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(queries.token_alignment(spark, sample_dir)) == sort_rows(
        libraries.report(rows)
    )
