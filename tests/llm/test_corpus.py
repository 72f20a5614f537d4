"""Test the Bloom filter, and that row filtering and lookups avoid shuffling unaffected rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from corpus_stats.llm.bloom import MAX_BYTES_SETTING, BloomFilter
from corpus_stats.llm.corpus import document_key, filter_kept_documents
from corpus_stats.llm.decontamination import drop_contaminated
from corpus_stats.llm.exact_duplicates import drop_exact_duplicates
from corpus_stats.llm.near_duplicates import drop_near_duplicates
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import random_text


def get_shuffled_row_counts(plan):
    """Return the row count of each exchange that shuffled document text in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_shuffled_row_counts(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_shuffled_row_counts(plan.plan())
    shuffles_text = (
        node_name == "Exchange" and "text:string" in plan.schema().catalogString()
    )
    counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()] if shuffles_text else []
    )
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return counts + [
        count for child in children for count in get_shuffled_row_counts(child)
    ]


def test_bloom_filter_has_no_false_negatives_and_matches_bit_array(spark):
    ids_df = spark.range(60_000)
    bloom = BloomFilter(ids_df.filter("id < 10000"), xxhash64("id"))
    hits, misses = (
        {row.id for row in split_df.collect()} for split_df in bloom.split(ids_df)
    )
    assert (
        hits >= set(range(10_000))
        and len(hits) < 10_100
        and len(hits ^ misses) == 60_000
    )
    hashes = ids_df.select(xxhash64("id")).toArrow()[0].to_numpy().view(np.uint64)
    assert set(bloom.to_bits().may_hold(hashes)) == hits


def test_saturated_bloom_filter_does_not_change_results(spark):
    docs_df = spark.range(90_000).selectExpr("id AS doc_id", "string(id) AS text")
    keep_flags_df = docs_df.select(
        *document_key(), (col("doc_id") % 3 == 0).alias("kept")
    )
    spark.conf.set(MAX_BYTES_SETTING, "1")
    try:
        filtered_df = filter_kept_documents(docs_df, keep_flags_df)
    finally:
        spark.conf.unset(MAX_BYTES_SETTING)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 90_000, 3)
    )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, without_broadcasts, drop
):
    rng = random.Random(1)
    unique_rows = [(n, random_text(rng, 20), "a") for n in range(1, 400)] + [
        (400, None, "a")
    ]
    same_text_rows = [(n, unique_rows[0][1], "a") for n in range(500, 700)]
    same_key_rows = [(0, "the same id and text", source) for source in "cab"]
    rows = unique_rows + same_text_rows + same_key_rows
    deduped_df = drop(make_df(spark, rows, "doc_id LONG, text STRING, source STRING"))
    assert (
        set(collect_sorted_rows(deduped_df)) == {*unique_rows, same_key_rows[1]}
        and deduped_df.count() == 401
    )
    assert (
        0
        < max(get_shuffled_row_counts(deduped_df._jdf.queryExecution().executedPlan()))
        <= 5
    )
    assert "Python" not in get_physical_plan(deduped_df)


def test_decontamination_shuffles_only_candidate_rows(spark, without_broadcasts):
    rng = random.Random(2)
    texts = [random_text(rng, 20) for _ in range(400)]
    docs_df = make_df(spark, enumerate(texts), "doc_id LONG, text STRING")
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, texts[7])], "item_id LONG, text STRING")
    )
    assert len(clean_df.collect()) == 399
    assert (
        max(get_shuffled_row_counts(clean_df._jdf.queryExecution().executedPlan())) <= 3
    )
