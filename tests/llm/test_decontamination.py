"""Test benchmark matching against brute-force edit distance, using synthetic items and edits."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_stats.llm import queries
from corpus_stats.llm.decontamination import (
    Contamination,
    drop_contaminated,
    find_contamination,
)
from corpus_stats.llm.edit_matching import ItemIndex, folding_table
from tests.helpers import collect_by_key, make_df, collect_sorted_rows, read_table_rows
from tests.llm.corpora import documents, random_text, with_clashing_columns

BENCHMARK_ITEM = "Which planet has the longest day of all?"


def make_items_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "item_id BIGINT, text STRING"))


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(item, text):
    pattern = np.array(list(item))
    offsets = np.arange(len(item) + 1)
    column, min_distance = offsets, len(item)
    for character in text:
        costs = np.minimum(column[:-1] + (pattern != character), column[1:] + 1)
        column = np.minimum.accumulate(np.append(0, costs) - offsets) + offsets
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "z", "a", text[pos] + "ñ"]) + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("error_percent", [0, 1, 10, 25])
def test_search_returns_exactly_the_items_within_max_edit_distance(error_percent):
    rng = random.Random(error_percent)
    items = [random_text(rng, count, "abñ") for count in (2, 4, 7, 11, 25, 50)]
    texts = [
        random_text(rng, rng.randint(0, 5), "abñ")
        + apply_random_edits(rng, item, n_edits)
        + rng.choice(["", " ab"])
        for item in items
        for n_edits in rng.choices(range(2 + len(item) * error_percent // 60), k=12)
    ]
    distances = {
        (text_idx, item_idx): min_edit_distance(item, folded(text))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
    }
    index = ItemIndex(pa.array(items), folding_table(), error_percent)
    matches = index.search(pa.array(texts))
    assert {match[:2]: match.distance for match in matches} == {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) * error_percent // 100
    }
    assert len(matches) > 20


@pytest.mark.parametrize("index_bytes", [10**6, 30])
def test_handles_edge_case_documents_and_items(spark, without_broadcasts, index_bytes):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, "day"),
        (4, "unrelated " * 9),
    ]
    padding = "filler " * 200_000
    rows = [
        (1, "😀 WHICH planet,\n has | the longest day of all!!"),
        (2, "which plane has the lungest days of all"),
        (3, "which plane has the lungest days of oll"),
        (4, BENCHMARK_ITEM[:20]),
        (5, BENCHMARK_ITEM[20:]),
        (6, None),
        *[(7, "")] * 2,
        (None, padding + BENCHMARK_ITEM + BENCHMARK_ITEM),
    ]

    def question_matches(distance, start, end):
        return [(distance, None, start, end), (distance, 1, start, end)]

    def day_match(start):
        return 0, 3, start, start + 3

    docs_df = documents(spark, rows)
    options = {"chance_percent": 100, "index_bytes": index_bytes}
    matches_df = find_contamination(docs_df, make_items_df(spark, items), **options)
    assert collect_sorted_rows(matches_df.drop("n_generic")) == [
        (1, [*question_matches(0, 2, 45), day_match(35)]),
        (2, [day_match(28), *question_matches(3, 0, 39)]),
        (3, [day_match(28)]),
        (4, []),
        (5, [day_match(9)]),
        *((doc_id, []) for doc_id in (6, 7, 7)),
        (
            None,
            [
                *question_matches(0, len(padding), len(padding) + 39),
                day_match(len(padding) + 29),
            ],
        ),
    ]


def reference_match_distances(items, texts, error_percent=10):
    """Return the edit distance of each matching pair, keyed by (text index, item index)."""
    return {
        (text_idx, item_idx): distance
        for text_idx, text in enumerate(map(folded, texts))
        for item_idx, item in enumerate(map(folded, items))
        if (distance := min_edit_distance(item, text))
        <= len(item) * error_percent // 100
    }


def collect_match_distances(df):
    return {
        (row.doc_id, m.item_id): m.distance for row in df.collect() for m in row.matches
    }


@pytest.fixture(scope="module")
def all_lengths():
    rng = random.Random(0)
    items = ["".join(rng.choices("abcdš", k=length)) for length in range(1, 61)]
    texts = [
        rng.choice(["", "ab", "c "])
        + apply_random_edits(rng, item, n_edits)
        + rng.choice(["", "d", " a"])
        for item in items
        for n_edits in (len(item) // 10, len(item) // 10 + 1)
    ]
    return items, texts, reference_match_distances(items, texts)


@pytest.mark.parametrize("index_bytes", [10**6, 0])
def test_edit_threshold_applies_to_items_of_1_to_60_characters(
    spark, all_lengths, index_bytes
):
    items, texts, expected = all_lengths
    input_dfs = documents(spark, enumerate(texts)), make_items_df(
        spark, enumerate(items)
    )
    matches_df = find_contamination(
        *input_dfs, chance_percent=100, index_bytes=index_bytes
    )
    assert collect_match_distances(matches_df) == expected


@pytest.mark.parametrize("error_percent", [10, 25])
def test_join_based_index_matches_edits_at_any_position(spark, error_percent):
    item = "abcdefghijklmnopqrstuvwxy0123"[: 299 // error_percent]

    def single_edits(text):
        edits = [
            (pos, new) for pos in range(len(text)) for new in ("", "z", f"z{text[pos]}")
        ]
        return {text[:pos] + new + text[pos + 1 :] for pos, new in edits}

    texts = sorted(
        {
            f"9 {edit2} 9"
            for edit1 in single_edits(item)
            for edit2 in single_edits(edit1)
        }
    )
    input_dfs = documents(spark, enumerate(texts)), make_items_df(spark, [(0, item)])
    actual = collect_match_distances(
        find_contamination(*input_dfs, error_percent=error_percent, index_bytes=0)
    )
    assert actual == reference_match_distances([item], texts, error_percent) and len(
        actual
    ) == len(texts)


def test_drops_documents_matching_short_items_and_logs_empty_items(spark, caplog):
    items_df = make_items_df(
        spark, enumerate(["Who wrote Emma?", "哪颗行星最大？", "?!", None])
    )
    texts = [
        "Quiz: WHO wrote 'Emma'",
        "请问哪颗行星最大呢",
        "who wrote Ema",
        "who wrote",
        "emma?!",
    ]
    clean_df = drop_contaminated(documents(spark, enumerate(texts)), items_df)
    assert collect_sorted_rows(clean_df.select("doc_id")) == [(3,), (4,)]
    assert "[(2, 0), (3, 0)]" in caplog.text


def test_reports_generic_item_hits_and_still_drops_widespread_contamination(
    spark, caplog
):
    rng = random.Random(1)
    texts = [
        random_text(rng, 300) + (f" {BENCHMARK_ITEM}" if n % 3 == 0 else "")
        for n in range(300)
    ]
    texts[1] += " Zyx"
    items_df = make_items_df(
        spark, enumerate(["A", BENCHMARK_ITEM, "zyx", "never written"])
    )
    contamination = Contamination(documents(spark, enumerate(texts)), items_df)
    assert collect_sorted_rows(contamination.by_item()) == [
        (0, 1, 300, 0, True),
        (1, 39, 100, 0, False),
        (2, 3, 1, 0, False),
        (3, 13, 0, None, False),
    ]
    assert "[(0, 300)]" in caplog.text
    assert contamination.by_document().filter("n_generic = 1").count() == 300
    clean_df = contamination.clean_rows()
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n in range(2, 300) if n % 3
    }


def test_drops_contaminated_rows_and_handles_empty_inputs(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (None, BENCHMARK_ITEM),
            (2, None),
            (2, None),
        ],
    )
    items_df = make_items_df(spark, [(1, BENCHMARK_ITEM)])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    assert drop_contaminated(docs_df, make_items_df(spark, [])).count() == 5
    assert find_contamination(documents(spark, []), items_df).isEmpty()


def test_report_matches_reference_on_generated_documents(spark, sample_dir):
    items = [folded(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    actual = collect_by_key(queries.benchmark_contamination(spark, sample_dir))
    counts = {
        row["doc_id"]: sum(map(folded(row["text"]).__contains__, items))
        for row in read_table_rows(sample_dir, "documents")
    }
    assert {n: row[:2] for n, row in actual.items()} == {
        n: (k > 0, k) for n, k in counts.items()
    }
    assert any(counts.values())


def test_reports_match_reference_distances_on_edited_items(spark, tmp_path):
    rng = random.Random(2)
    items = [random_text(rng, count) for count in (5, 9, 14, 20)]
    items.append(items[1])
    texts = [
        f"{random_text(rng, 3)} {apply_random_edits(rng, item, n_edits).upper()}. {rng.choice(['', items[0]])}"
        for item in items
        for n_edits in range(1, len(item) // 6, 2)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_items_df(spark, enumerate(items)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    distances = reference_match_distances(items, texts)
    assert max(distances.values()) > 5

    for doc_id, row in collect_by_key(
        queries.benchmark_contamination(spark, str(tmp_path))
    ).items():
        hits = [
            (distance, item)
            for (text, item), distance in distances.items()
            if text == doc_id
        ]
        assert row == (bool(hits), len(hits), *min(hits, default=(None, None))[::-1], 0)
    for item_id, row in collect_by_key(
        queries.benchmark_item_hits(spark, str(tmp_path))
    ).items():
        hits = [
            distance for (_, item), distance in distances.items() if item == item_id
        ]
        assert row == (len(items[item_id]), len(hits), min(hits), False)
