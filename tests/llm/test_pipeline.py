"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import hashlib
import random

import pytest

import corpus_pipeline
from corpus_stats.llm.corpus import materialize_parquet
from tests.helpers import collect_by_key, make_df
from tests.llm.corpora import random_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def write_inputs(spark, data_dir, rows, benchmark_texts):
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(
        spark, enumerate(benchmark_texts), "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs


@pytest.fixture
def corpus():
    rng = random.Random(1)
    clean_text, exact_dup_text, near_dup_text, benchmark_text, null_id_text = (
        random_text(rng, 120) for _ in range(5)
    )
    rows = [
        (1, clean_text, "xx", None),
        (1, clean_text, "xx", "again"),
        (2, None, "xx", "a"),
        (3, "12345 !!!", "xx", "a"),
        (4, "никто не учил этот язык", None, "a"),
        (5, exact_dup_text, "xx", "a"),
        (6, exact_dup_text.replace(" ", "\n\n"), None, "a"),
        (7, near_dup_text, "xx", "a"),
        (8, near_dup_text + " and a coda", "xx", "a"),
        (9, f"{random_text(rng, 200)} {benchmark_text.upper()}", "xx", "a"),
        (10, random_text(rng, 30_000), "xx", "a"),
        (None, null_id_text, "xx", "a"),
    ]
    return rows, [benchmark_text]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path, corpus):
    docs = write_inputs(spark, tmp_path, *corpus)
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert ids_by_stage == {
        "language_id": [0, 1, 1, 5, 6, 7, 8, 9, 10],
        "exact_dedup": [0, 1, 6, 7, 8, 9, 10],
        "near_dedup": [0, 1, 6, 7, 9, 10],
        "decontamination": [0, 1, 6, 7, 10],
    }


def test_run_reports_dropped_counts_and_encodes_losslessly(spark, tmp_path, corpus):
    write_inputs(spark, tmp_path, *corpus)
    encoded_df, reports = corpus_pipeline.run_stages(spark, str(tmp_path))
    assert [report[1:] for report in reports] == [
        (12, 3),
        (9, 2),
        (7, 1),
        (6, 1),
        (5, 0),
    ]
    assert collect_by_key(encoded_df.select("doc_id", "decoded_sha256")) == {
        doc_id: (hashlib.sha256(text.encode()).hexdigest(),)
        for doc_id, text, *_ in corpus[0]
        if doc_id in (None, 1, 6, 7, 10)
    }


def test_empty_tables(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
