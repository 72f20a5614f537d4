"""TF-IDF weighting for paragraphs and keyword extraction for books."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, ln, sqrt

from corpus_stats.operators.counting import (
    word_moments_with_counters,
    term_counts,
    word_totals,
)
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group

# Scores are rounded to this many decimals for ranking, so floating-point noise never breaks a tie.
KEYWORD_DECIMALS = 9


def tf_idf(paragraphs: DataFrame) -> DataFrame:
    """Compute L2-normalised weights of tf x (1 + ln(N / doc_count)) for each unique ``para_id``.

    The text is tokenised twice, which is cheaper than materializing its (paragraph, word) pairs.
    """
    word_counts = word_moments_with_counters(paragraphs).select(
        "word", "doc_count", "paragraphs_ended"
    )
    doc_counts = LookupTable(word_counts, "word", frequency="doc_count")
    paragraph_count = doc_counts.table.agg(F.sum("paragraphs_ended")).scalar()
    raw_weight = col("raw")
    # Each window partition is bounded: it holds the distinct words of a single input row.
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("para_id")))
    return (
        doc_counts.join(term_counts(paragraphs, ["para_id"]))
        .withColumn("raw", col("tf") * (1 + ln(paragraph_count / col("doc_count"))))
        .select(
            "para_id", "word", "tf", "doc_count", (raw_weight / l2_norm).alias("weight")
        )
    )


def compute_book_idf(book_words: DataFrame) -> DataFrame:
    """Compute each word's ``book_count`` and ``idf`` from a table with one row per book and word."""
    num_books = book_words.agg(count_distinct("book_id")).scalar()
    book_counts = book_words.groupBy("word").agg(count("*").alias("book_count"))
    return book_counts.withColumn("idf", ln(num_books / col("book_count")))


def extract_keywords(paragraphs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each book's top keywords, scored by term frequency times inverse book frequency."""
    book_words = materialize(word_totals(paragraphs, by=["book_id"]))
    idf_lookup = LookupTable(
        compute_book_idf(book_words), "word", frequency="book_count"
    )
    scored_df = idf_lookup.join(book_words).withColumn(
        "score", col("total_count") * col("idf")
    )
    order = [F.round("score", KEYWORD_DECIMALS).desc(), "word"]
    top_df = top_n_per_group(scored_df, ["book_id"], order, limit, "word_rank")
    return top_df.select(
        "book_id", "word", "word_rank", "total_count", "book_count", "score"
    )
