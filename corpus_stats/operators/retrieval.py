"""BM25 ranking and phrase matching for batches of search queries.

Queries are joined to the paragraphs in place. Each paragraph is evaluated in the row that holds its
tokens, so (paragraph, word) pairs are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    ln,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from corpus_stats.functions.text import words
from corpus_stats.operators.counting import count_terms, term_counts
from corpus_stats.plans.lineage import materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Scores are compared at this precision so that floating-point error does not affect the ranking.
SEARCH_DECIMALS = 6


def _bm25_tf_weight(tf: Column, mean_length: float | None) -> Column:
    relative_length = try_divide("paragraph_length", lit(mean_length))
    return (BM25_K1 + 1) * tf / (tf + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))


def _term_score_stats(
    postings: DataFrame, corpus_metrics: dict, limit: int
) -> DataFrame:
    """Return each term's ``idf`` and its ``limit``-th highest TF weight (``reached``)."""
    doc_count = col("doc_count")
    tf_weight = col("strength")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("word").orderBy(tf_weight.desc())
    )
    return (
        postings.groupBy("word", "tf", "paragraph_length")
        .count()
        .withColumn(
            "strength", _bm25_tf_weight(col("tf"), corpus_metrics["mean_length"])
        )
        .withColumn("reached", when(cumulative_count >= limit, tf_weight))
        .groupBy("word")
        .agg(F.sum("count").alias("doc_count"), F.max("reached").alias("reached"))
        .withColumn(
            "idf",
            ln(
                1 + (corpus_metrics["paragraphs"] - doc_count + 0.5) / (doc_count + 0.5)
            ),
        )
    )


def _with_score_thresholds(query_terms: DataFrame) -> DataFrame:
    """Add each query term's pruning threshold (``quota``) and the list of its query's ``terms``.

    The k-th best score from any single term is a lower bound on the score of a top-k hit. That
    bound is split across the query's terms in proportion to their document frequency.
    """
    query_window = Window.partitionBy("search_id")
    doc_count = col("doc_count")
    lower_bound = coalesce(
        F.max(col("idf") * col("reached")).over(query_window), lit(0.0)
    )
    threshold = (
        (lower_bound - 2 * 10**-SEARCH_DECIMALS)
        * doc_count
        / F.sum(doc_count).over(query_window)
    )
    terms = sort_array(collect_list(struct("word", "idf", "quota")).over(query_window))
    thresholds = query_terms.select(
        "search_id", "word", "idf", threshold.alias("quota")
    )
    return thresholds.withColumn("terms", terms)


def search(paragraphs: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` paragraphs by BM25 for each query's ``phrase``.

    ``para_id`` must be unique. A paragraph in which every term is below its threshold cannot be a
    hit and is pruned before scoring. The ranking is exact, and each task shuffles only its local
    top ``limit`` rows per query.
    """
    bags_of_words, corpus_metrics = materialize_with_metrics(
        paragraphs.select("para_id", sort_array(words("text")).alias("bag")),
        paragraphs=count("*"),
        mean_length=avg(size("bag")),
    )
    postings = count_terms(bags_of_words, col("bag"), keep=["para_id", "bag"])
    query_terms = term_counts(queries, ["search_id"], "phrase").drop("tf")
    query_postings = LookupTable(
        query_terms.select("word").distinct(), "word"
    ).join_in_place(postings)
    thresholds = _with_score_thresholds(
        query_terms.join(
            _term_score_stats(query_postings, corpus_metrics, limit), "word"
        )
    )

    def term_score(term: Column) -> Column:
        tf = size("bag") - size(array_remove("bag", term.word))
        return term.idf * _bm25_tf_weight(tf, corpus_metrics["mean_length"])

    def meets_threshold(term: Column) -> Column:
        return array_contains("bag", term.word) & (term_score(term) >= term.quota)

    is_candidate = col("idf") * _bm25_tf_weight(
        col("tf"), corpus_metrics["mean_length"]
    ) >= col("quota")
    # A paragraph can qualify through several terms. Score it only for the first to avoid duplicates.
    first_match = get(F.filter("terms", meets_threshold), 0).word
    score = aggregate("terms", lit(0.0), lambda acc, term: acc + term_score(term))
    candidates = (
        LookupTable(thresholds, "word").join_in_place(postings).filter(is_candidate)
    )
    first_match_score = explode(when(first_match == col("word"), array(score))).alias(
        "score"
    )
    scores = candidates.select("search_id", "para_id", first_match_score)
    order_by = [F.round("score", SEARCH_DECIMALS).desc(), "para_id"]
    top_hits = top_n_per_group(scores, ["search_id"], order_by, limit, "hit_rank")
    return top_hits.select("search_id", "para_id", "hit_rank", "score")


def concordance(
    paragraphs: DataFrame, queries: DataFrame, context_size: int = 5
) -> DataFrame:
    """Find every exact match of each query's ``phrase``, with its surrounding context.

    Each hit has the ``search_id``, all paragraph columns except ``text``, the ``pos`` of its first
    word and up to ``context_size`` words on either side. Hits may overlap. A phrase with no words
    has no hits.
    """
    phrases = queries.select("search_id", words("phrase").alias("phrase"))
    first_word_lookup = LookupTable(
        phrases.withColumn("word", get("phrase", 0)).dropna(subset="word"), "word"
    )
    columns = paragraphs.drop("text").columns
    tokenized = paragraphs.select(*columns, words("text").alias("sequence"))
    # posexplode_outer stops Spark from tokenizing the text a second time to filter out empty arrays.
    tokens = tokenized.select("*", posexplode_outer("sequence").alias("pos", "word"))
    pos = col("pos")
    phrase_length = size("phrase")
    left_size = least(pos, lit(context_size))
    matches_phrase = F.slice("sequence", pos + 1, phrase_length) == col("phrase")
    hits = first_word_lookup.join_in_place(tokens).filter(matches_phrase)
    return hits.select(
        "search_id",
        *columns,
        pos,
        array_join(F.slice("sequence", pos - left_size + 1, left_size), " ").alias(
            "left_context"
        ),
        array_join(
            F.slice("sequence", pos + phrase_length + 1, context_size), " "
        ).alias("right_context"),
    )
