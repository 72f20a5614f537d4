"""Exact closed frequent itemset mining over the words in each paragraph.

An itemset is closed if adding any word would reduce its support. A boilerplate line of 60 words
yields 2^60 frequent itemsets but only one closed itemset, so filtering all frequent itemsets, as
MLlib's FP-growth would require, is infeasible. Instead, each closed itemset is enumerated exactly
once by prefix-preserving closure extension (Uno et al., 2004), one search tree level per pass.

Paragraphs are materialized once as baskets of their frequent words and never shuffled again. Data
movement per pass depends on the number of itemsets, and a relative support threshold keeps that
number from growing with the corpus.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from corpus_stats.operators.counting import word_moments_with_counters, term_counts
from corpus_stats.plans.lineage import materialize, materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import with_running_totals
from corpus_stats.plans.supports import ITEMS_PER_CHUNK, find_frequent_extensions

MIN_SUPPORT_COUNT = 10
MIN_SUPPORT_FRACTION = Fraction(1, 200)


def _index_frequent_words(word_counts: DataFrame, min_support: int) -> DataFrame:
    """Assign frequent words a zero-based ``item`` ID, rarest first to keep the search tree narrow."""
    frequent_words = word_counts.filter(
        col("word").isNotNull() & (col("doc_count") >= min_support)
    )
    order = ["doc_count", "word"]
    ranked = with_running_totals(frequent_words.select(*order), order, {"rank": lit(1)})
    return ranked.select(*order, (col("rank") - 1).cast("int").alias("item"))


def _compute_closures(candidates: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each candidate with the items common to all its paragraphs; keep the rest in ``others``.

    A candidate is pruned if a common item precedes ``added``, as another branch reaches that itemset.
    """
    extensions_by_set = extensions.groupBy("set_no").agg(
        sort_array(collect_list(struct("item", "support"))).alias("found")
    )
    all_extensions = coalesce("found", array())
    doc_count = col("doc_count")
    closure_items = F.filter(all_extensions, lambda ext: ext.support == doc_count)[
        "item"
    ]
    remaining_extensions = F.filter(all_extensions, lambda ext: ext.support < doc_count)
    return (
        candidates.drop("others")
        .join(extensions_by_set.hint("merge"), "set_no", "left")
        .filter(forall(closure_items, lambda item: item > col("added")))
        .select(
            concat("members", closure_items).alias("members"),
            "doc_count",
            remaining_extensions["item"].alias("others"),
            F.filter(
                remaining_extensions, lambda ext: ext["item"] > col("added")
            ).alias("steps"),
        )
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidate itemsets by moving each row's ``item`` from ``others`` to ``members``."""
    return itemsets.select(
        monotonically_increasing_id().alias("set_no"),
        array_append("members", col("item")).alias("members"),
        col("item").alias("added"),
        col("support").alias("doc_count"),
        array_remove("others", col("item")).alias("others"),
    )


def _closed_sets_by_level(
    baskets: DataFrame,
    items: DataFrame,
    item_count: int,
    min_support: int,
    piece_items: int,
) -> Iterator[DataFrame]:
    """Yield each level's closed itemsets (``members``, ``doc_count``) until none can be extended."""
    frontier = items.select(
        array().cast("array<int>").alias("members"),
        sequence(lit(0), lit(max(item_count - 1, 0))).alias("others"),
        "item",
        col("doc_count").alias("support"),
    )
    while True:
        total_items = F.sum(size("members") + size("others"))
        candidates, metrics = materialize_with_metrics(
            _generate_candidates(frontier), listed=total_items
        )
        num_chunks = (metrics["listed"] or 0) / piece_items
        extensions = find_frequent_extensions(
            baskets, candidates, item_count, min_support, num_chunks
        )
        closed_sets, metrics = materialize_with_metrics(
            _compute_closures(candidates, extensions), steps=F.sum(size("steps"))
        )
        yield closed_sets.select("members", "doc_count")
        if not metrics["steps"]:
            return
        frontier = closed_sets.select("members", "others", inline("steps"))


def mine_closed_word_sets(
    paragraphs: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    min_share: Fraction = MIN_SUPPORT_FRACTION,
    piece_items: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Find closed itemsets of two or more words whose support meets ``min_count`` and ``min_share``.

    ``para_id`` must be unique. Null and wordless texts count as paragraphs. ``words`` lists the
    itemset in UTF-8 byte order, ``doc_count`` is the number of paragraphs containing it, and
    ``confidence`` divides that by the document frequency of its most common word. ``piece_items``
    sets the broadcast chunk size and does not affect the result.
    """
    if min_count < 1 or piece_items < 1:
        raise ValueError("min_count and piece_items must be positive")
    word_counts, metrics = materialize_with_metrics(
        word_moments_with_counters(paragraphs).select(
            "word", "doc_count", "paragraphs_ended"
        ),
        paragraphs=F.sum("paragraphs_ended"),
    )
    min_support = max(min_count, math.ceil(min_share * (metrics["paragraphs"] or 0)))
    item_lookup = LookupTable(
        _index_frequent_words(word_counts, min_support),
        "word",
        frequency="doc_count",
        measures={"n": count("*")},
    )
    baskets = materialize(
        item_lookup.join(term_counts(paragraphs, ["para_id"]))
        .groupBy("para_id")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )

    levels = _closed_sets_by_level(
        baskets, item_lookup.table, item_lookup.measured["n"], min_support, piece_items
    )
    itemsets = reduce(DataFrame.union, levels).filter(size("members") > 1)
    word_lookup = LookupTable(
        item_lookup.table.withColumnRenamed("doc_count", "word_count"), "item"
    )
    indexed_sets = itemsets.withColumn("set_no", monotonically_increasing_id())
    return (
        word_lookup.join(
            indexed_sets.select("set_no", "doc_count", explode("members").alias("item"))
        )
        .groupBy("set_no", "doc_count")
        .agg(
            sort_array(collect_list("word")).alias("list"),
            F.max("word_count").alias("most"),
        )
        .select(
            array_join("list", " ").alias("words"),
            size("list").alias("set_size"),
            "doc_count",
            (col("doc_count") / col("most")).alias("confidence"),
        )
    )
