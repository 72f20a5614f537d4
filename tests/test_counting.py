"""Test the five word statistics, their algebraic properties and their physical plan."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpus_stats import document_word_stats, merge_summaries, term_counts, word_stats
from corpus_stats.operators.counting import corpus_counters, word_moments
from corpus_stats.operators.paragraphs import split_lines
from corpus_stats.sources.tables import read_table, repartition_if_needed
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    reference_word_stats,
    make_texts_df,
)

CORPUS = ["The cat, the hat.", "THE dog--the cat; the end[1]", "", "the dog? Dog!"]


def test_word_stats_include_only_paragraphs_containing_the_word(spark):
    once_stats = (1, 1, 1, 1.0, 0.0)
    twice_stats = (2, 2, 2, 1.0, 0.0)
    assert collect_by_key(word_stats(make_texts_df(spark, CORPUS))) == {
        **dict.fromkeys(["[1]", "dog!", "end", "hat"], once_stats),
        **dict.fromkeys(["cat", "dog"], twice_stats),
        "the": (3, 6, 14, 2.0, 0.666666666666667),
    }


def test_counters_include_blank_lines(spark):
    assert tuple(corpus_counters(make_texts_df(spark, CORPUS)).first()) == (4, 11, 7)


def test_each_line_of_custom_text_column_counts_as_a_paragraph(spark):
    documents_df = make_df(spark, [("a a\na a", "ignored")], "body STRING, word STRING")
    assert collect_by_key(document_word_stats(documents_df, "body")) == {
        "a": (2, 4, 8, 2.0, 0.0)
    }


def test_counts_match_reference_at_search_window_boundaries(spark):
    counts = [
        1,
        2,
        *(width + offset for width in (8, 256, 8192, 262144) for offset in (-1, 0, 1)),
    ]
    single_term_texts = ["a " * count for count in counts]
    multi_term_text = "".join(f"w{n} " * count for n, count in enumerate(counts))
    texts = [*single_term_texts, multi_term_text]
    assert collect_by_key(
        word_stats(make_texts_df(spark, texts))
    ) == reference_word_stats(texts)


def test_term_counts_handles_million_word_paragraph(spark):
    text = " ".join(f"w{n % 100_000}" for n in range(1_000_000))
    counts_df = term_counts(make_texts_df(spark, [text]))
    assert tuple(counts_df.agg(F.count("*"), F.min("tf"), F.max("tf")).first()) == (
        100_000,
        10,
        10,
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.none() | st.text("abC -.[", max_size=40), max_size=30),
    st.integers(1, 5),
)
def test_merged_shard_summaries_match_single_run(spark, texts, num_shards):
    paragraphs_df = make_texts_df(spark, texts).withColumn(
        "shard", col("para_id") % num_shards
    )
    summaries_df = word_moments(paragraphs_df.repartition(num_shards), by=["shard"])
    assert collect_by_key(merge_summaries(summaries_df)) == reference_word_stats(texts)


def test_duplicating_corpus_preserves_mean_and_variance(spark):
    original, doubled = (
        collect_by_key(word_stats(make_texts_df(spark, CORPUS * n))) for n in (1, 2)
    )
    assert doubled == {
        word: (2 * n, 2 * total, 2 * sum_of_squares, mean, variance)
        for word, (n, total, sum_of_squares, mean, variance) in original.items()
    }


@pytest.mark.parametrize(
    ("folder", "totals"),
    [("sf0.001", (1829, 64580, 23339)), ("sf0.01", (9344, 323374, 73507))],
)
def test_corpus_counters_on_generated_documents(spark, folder, totals):
    documents_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "documents"
    )
    assert tuple(corpus_counters(split_lines(documents_df)).first()) == totals


def test_plan_shuffles_once_prunes_columns_and_has_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        document_word_stats(read_table(spark, sample_dir, "documents"))
    )
    assert plan.count("Exchange") == 1
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<text:string>" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=1).write.parquet(f"{tmp_path}/one file")
    spark.range(1000, numPartitions=parallelism).write.parquet(f"{tmp_path}/many files")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in ("one file", "many files")
    )
    assert repartition_if_needed(single_file_df).rdd.getNumPartitions() == parallelism
    assert repartition_if_needed(multi_file_df) is multi_file_df
