"""Word association statistics: bigrams, windowed co-occurrence and per-paragraph correlation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    col,
    concat,
    count,
    desc,
    lit,
    size,
    sqrt,
    substring_index,
    try_divide,
    zip_with,
)

from corpus_stats.functions.moments import STATISTIC_COLUMNS, moment_aggregates, wide
from corpus_stats.functions.text import words
from corpus_stats.operators.counting import (
    count_terms,
    with_mean_and_variance,
    word_moments,
)
from corpus_stats.operators.word_pairs import CooccurrenceCounts
from corpus_stats.plans.gram import term_products
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable


def consecutive_pair_stats(paragraphs: DataFrame) -> DataFrame:
    """Compute all five statistics for each bigram (ordered pair of consecutive words)."""
    tokens = col("words")
    # zip_with pairs the last word with null, which concat propagates.
    bigrams = zip_with(
        tokens,
        F.slice(tokens, 2, size(tokens)),
        lambda first, second: concat(first, lit(" "), second),
    )
    moments = (
        count_terms(
            paragraphs.select(words("text").alias("words")), array_compact(bigrams)
        )
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(*moment_aggregates("tf"))
    )
    return with_mean_and_variance(moments).select(
        substring_index("word", " ", 1).alias("first_word"),
        substring_index("word", " ", -1).alias("second_word"),
        *STATISTIC_COLUMNS,
    )


def count_cooccurrences(
    paragraphs: DataFrame, reach: int, min_count: int = 1
) -> DataFrame:
    """Count how often words ``word_a < word_b`` co-occur within ``reach`` tokens, as ``pair_count``."""
    return (
        CooccurrenceCounts(paragraphs, reach)
        .table(min_count)
        .select("word_a", "word_b", "pair_count")
    )


def with_word_values(
    pairs: DataFrame,
    word_values: DataFrame,
    value_col: str,
    frequency: str | None = None,
) -> DataFrame:
    """Look up a column for both words of each pair, as ``<value_col>_a`` and ``<value_col>_b``."""
    lookup = LookupTable(word_values, "word", frequency=frequency)
    for side in "ab":
        joined = lookup.join(pairs.withColumn("word", col(f"word_{side}")))
        pairs = joined.select(
            *pairs.columns, col(value_col).alias(f"{value_col}_{side}")
        )
    return pairs


def cooccurrence_lift(
    paragraphs: DataFrame, reach: int = 5, min_count: int = 5
) -> DataFrame:
    """Compute the lift (observed over expected count) of frequently co-occurring word pairs."""
    cooccurrences = CooccurrenceCounts(paragraphs, reach)
    expected = (
        col("meetings_a").cast("double") * col("meetings_b") / cooccurrences.pair_ends
    )
    lift = (col("pair_count") / expected).alias("lift")
    return cooccurrences.table(min_count).select("word_a", "word_b", "pair_count", lift)


def word_count_correlations(paragraphs: DataFrame, word_limit: int = 200) -> DataFrame:
    """Compute covariance and correlation of per-paragraph counts for the top words by ``doc_count``."""
    top_words = materialize(
        word_moments(paragraphs)
        .orderBy(desc("doc_count"), "word")
        .limit(word_limit)
        .select("word", "total_count", "sum_squares")
    )
    vocabulary = [row.word for row in top_words.collect()]
    pairs = term_products(
        paragraphs.select(words("text").alias("words")), "words", vocabulary
    )
    for side in "ab":
        side_moments = top_words.toDF(side, f"sum_{side}", f"squares_{side}")
        pairs = pairs.join(broadcast(side_moments), side)  # At most word_limit rows.

    def scaled_covariance(product_sum: str, first_sum: str, second_sum: str) -> Column:
        """Return N squared times the covariance, computed exactly to avoid catastrophic cancellation."""
        exact = wide("paragraphs") * wide(product_sum) - wide(first_sum) * wide(
            second_sum
        )
        return exact.cast("double")

    scaled_cov = scaled_covariance("product", "sum_a", "sum_b")
    scaled_var_a, scaled_var_b = (
        scaled_covariance(f"squares_{s}", f"sum_{s}", f"sum_{s}") for s in "ab"
    )
    return pairs.withColumn("paragraphs", paragraphs.agg(count("*")).scalar()).select(
        col("a").alias("word_a"),
        col("b").alias("word_b"),
        col("shared_rows").alias("shared_paragraphs"),
        (scaled_cov / F.pow("paragraphs", 2)).alias("covariance"),
        try_divide(scaled_cov, sqrt(scaled_var_a * scaled_var_b)).alias("correlation"),
    )
