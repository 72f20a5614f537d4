"""Tests that the skew-safe primitives match naive implementations and split hot keys."""

import random
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from corpus_stats.operators.graph import connected_components
from corpus_stats.operators.index import build_posting_blocks, get_postings
from corpus_stats.operators.recurrence import recurrence_gaps
from corpus_stats.plans.gram import column_products
from corpus_stats.plans.lineage import get_checkpoint_dir
from corpus_stats.plans.lookup import HotKeys, LookupTable
from corpus_stats.plans.ordering import top_n_per_group, with_running_totals
from corpus_stats.plans.sparse import SparseMatrix
from corpus_stats.session import default_settings
from tests.helpers import (
    collect_by_key,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_texts_df,
)

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def keyed(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, keyed, without_broadcasts, how):
    joined_df = LookupTable(keyed, "key").join(skewed, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(keyed, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_materialized_lookup_is_filtered_before_shuffle(
    skewed, keyed, without_broadcasts, tmp_path, how
):
    left_df = skewed.filter("key < 100")
    joined_df = LookupTable(keyed, "key", folder=str(tmp_path / "standing")).join(
        left_df, how
    )
    plan = get_physical_plan(joined_df)
    above_scan = plan[: plan.index("FileScan parquet")]
    assert "Exchange" not in above_scan[above_scan.rindex("LeftSemi") :]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(keyed, "key", how)
    )


def test_lookup_is_broadcast_only_below_threshold(spark, skewed, keyed):
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable(keyed, "key").join(skewed)
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        assert "Broadcast" not in get_physical_plan(
            LookupTable(keyed, "key").join(skewed)
        )


def test_salted_join_splits_hot_key_across_partitions(
    spark, skewed, keyed, without_broadcasts
):
    assert len(HotKeys.count(skewed, ["key"]).hashes) == 1
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = LookupTable(keyed, "key").join(skewed, "left")
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < NUM_ROWS / 4


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, skewed, keyed, without_broadcasts
):
    sc = spark.sparkContext
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_rdd = LookupTable(keyed, "key").join(skewed.distinct()).rdd
    rows_before_loss = sc.runJob(joined_rdd, list, range(4))
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(joined_rdd, list, range(4, 8))
    assert sorted(rows_before_loss + rows_after_loss) == sorted(
        skewed.join(keyed, "key").collect()
    )


def test_sparse_product_with_hot_key_matches_naive_join(skewed, keyed):
    entries_df = skewed.selectExpr(
        "key", "id % 7 AS target", "double(id % 5) AS weight"
    )
    expected_df = (
        entries_df.join(keyed, "key")
        .groupBy("target")
        .agg(expr("array(sum(weight * value))"))
    )
    source_counts_df = entries_df.groupBy("key").agg(count("*").alias("cells"))
    with SparseMatrix(entries_df, "key", "target", source_counts_df) as matrix:
        product_df = matrix.times(
            keyed.select("key", array("value").alias("vec")), width=1
        )
        assert collect_sorted_rows(product_df) == collect_sorted_rows(expected_df)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 10, "place"))
    assert "Partial" in plan.partition("Exchange")[2]


def test_join_in_place_broadcasts_blocks_without_shuffle(
    skewed, keyed, without_broadcasts
):
    joined_df = LookupTable(keyed, "key").join_in_place(skewed, block_bytes=12_000)
    plan = get_physical_plan(joined_df)
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(keyed, "key")
    )


def test_running_totals_span_ranges_without_single_partition(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS size")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = {"rank": lit(1), "running": col("size")}
        ranked_df = with_running_totals(df, [desc("size"), "id"], totals)
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    ids = sorted(range(500), key=lambda n: (-(n % 7), n))
    expected = zip(ids, range(1, 501), accumulate(n % 7 for n in ids))
    assert sorted(map(tuple, ranked_df.drop("size").collect())) == sorted(expected)


def test_posting_blocks_span_id_ranges(spark):
    texts = [f"common w{n % 3} " * (1 + n % 2) for n in range(200)]
    index_df = build_posting_blocks(make_texts_df(spark, texts), block_size=30)
    blocks = {
        row.block_no: row.para_ids
        for row in index_df.filter("word = 'common'").collect()
    }
    assert blocks == {n: list(range(200))[30 * n : 30 * n + 30] for n in range(7)}
    assert sorted(get_postings(index_df, "w1").collect()) == [
        (n, 1 + n % 2) for n in range(1, 200, 3)
    ]


@pytest.mark.parametrize("columns_per_tile", [3, 256])
def test_column_products_are_independent_of_tile_size(spark, columns_per_tile):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 9, (40, 10)) * (rng.random((40, 10)) < 0.2)
    entries = [(f"r{r}", f"c{c}", int(matrix[r, c])) for r, c in zip(*matrix.nonzero())]
    df = make_df(spark, entries, "r STRING, c STRING, n BIGINT")
    indicator = np.sign(matrix)
    assert collect_sorted_rows(
        column_products(df, "r", "c", "n", columns_per_tile)
    ) == [
        (
            f"c{a}",
            f"c{b}",
            indicator[:, a] @ indicator[:, b],
            matrix[:, a] @ matrix[:, b],
        )
        for a, b in combinations(range(10), 2)
    ]


def test_recurrence_gaps_within_and_across_line_ranges(spark):
    rng = random.Random(9)
    lines_by_word = {
        f"w{n}": sorted(rng.sample(range(-bound, bound), rng.randint(2, 12)))
        for n, bound in enumerate([8, 64, 70, 5000, 2**19, 2**40] * 10)
    } | {"ends": [0, 4095], "neighbours": [4095, 4096], "full": list(range(64))}
    rows = [
        (n % 2, line, word)
        for n, word in enumerate(lines_by_word)
        for line in lines_by_word[word] * 2
    ]
    paragraphs_df = make_df(spark, rows, "book_id BIGINT, line_no BIGINT, text STRING")
    gaps_by_word = {word: np.diff(lines) for word, lines in lines_by_word.items()}
    expected = {
        word: (len(gaps), gaps.mean(), gaps.max())
        for word, gaps in gaps_by_word.items()
    }
    assert collect_by_key(recurrence_gaps(paragraphs_df)) == expected


def test_long_chain_and_cycle_form_two_connected_components(spark):
    chain = [f"c{n:04}" for n in range(600)]
    random.Random(5).shuffle(chain)
    cycle = ["z", "x", "y", "é", "z"]
    edges = [sorted(pair) for path in (chain, cycle) for pair in zip(path, path[1:])]
    components_df = connected_components(
        make_df(spark, edges, "word_a STRING, word_b STRING")
    )
    assert collect_by_key(components_df) == dict.fromkeys(
        chain, ("c0000", 600)
    ) | dict.fromkeys(cycle, ("x", 4))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
