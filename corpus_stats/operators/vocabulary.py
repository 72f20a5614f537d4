"""Vocabulary statistics: word ranks, frequency spectrum, growth and overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    sqrt,
)

from corpus_stats.functions.moments import STATISTIC_COLUMNS
from corpus_stats.functions.text import bare_word, words
from corpus_stats.operators.counting import word_stats, word_totals
from corpus_stats.operators.distribution import with_written_date
from corpus_stats.plans.gram import column_products
from corpus_stats.plans.lineage import materialize, materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import top_n_per_group, with_running_totals
from corpus_stats.session import get_shuffle_partitions

# Ranks for words of equal frequency are generated in buckets of at most this size.
_RANKS_PER_BUCKET = 10_000


def top_words(
    paragraphs: DataFrame, group_col: str = "corpus", limit: int = 50
) -> DataFrame:
    """Return each group's most frequent words and their statistics, breaking ties by UTF-8 bytes."""
    stats = word_stats(paragraphs, by=[group_col])
    top_df = top_n_per_group(
        stats, [group_col], [desc("total_count"), "word"], limit, "word_rank"
    )
    return top_df.select(group_col, "word", "word_rank", *STATISTIC_COLUMNS)


def rank_vocabulary(paragraphs: DataFrame) -> DataFrame:
    """Rank words by frequency and compute the cumulative token coverage at each rank."""
    totals, metrics = materialize_with_metrics(
        word_totals(paragraphs), tokens=F.sum("total_count")
    )
    ranked = with_running_totals(
        totals,
        order=[desc("total_count"), asc("word")],
        totals={"word_rank": lit(1), "running_count": col("total_count")},
    )
    return ranked.withColumn("coverage", col("running_count") / metrics["tokens"])


def _count_words_by_frequency(paragraphs: DataFrame, group_col: str) -> DataFrame:
    """Count words per group and frequency. A group of n tokens yields fewer than sqrt(2n) rows."""
    totals = word_totals(paragraphs, by=[group_col])
    return totals.groupBy(group_col, "total_count").agg(
        F.count("*").alias("word_count")
    )


def spectrum(texts: DataFrame, group_col: str) -> DataFrame:
    """Count each group's words at each frequency, with their vocabulary and token shares."""
    group_window = Window.partitionBy(group_col)
    word_count = col("word_count")
    token_count = word_count * col("total_count")
    return _count_words_by_frequency(texts, group_col).withColumns(
        {
            "vocabulary_share": word_count / F.sum(word_count).over(group_window),
            "token_share": token_count / F.sum(token_count).over(group_window),
        }
    )


def fit_zipf(paragraphs: DataFrame, group_col: str = "corpus") -> DataFrame:
    """Fit a least-squares regression of log frequency on log rank per group, one point per word.

    Ranks are derived from the frequency spectrum, which avoids sorting the vocabulary. Groups
    whose words all have the same frequency are omitted.
    """
    frequency_window = Window.partitionBy(group_col).orderBy(desc("total_count"))
    last_rank = col("last_rank")
    start = col("start")
    bucket_starts = sequence(
        last_rank - col("word_count") + 1, last_rank, lit(_RANKS_PER_BUCKET)
    )
    ranks = sequence(start, least(start + _RANKS_PER_BUCKET - 1, last_rank))
    points = (
        _count_words_by_frequency(paragraphs, group_col)
        .withColumn("last_rank", F.sum("word_count").over(frequency_window))
        .withColumn("start", explode(bucket_starts))
        .repartition(
            get_shuffle_partitions(paragraphs.sparkSession), group_col, "start"
        )
        .withColumn("rank", explode(ranks))
    )
    y, x = ln("total_count"), ln("rank")
    fits = points.groupBy(group_col).agg(
        F.count("*").alias("vocabulary_size"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
        regr_r2(y, x).alias("r_squared"),
        (F.min("total_count") < F.max("total_count")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")


def daily_vocabulary_growth(paragraphs: DataFrame) -> DataFrame:
    """Count tokens, distinct words and first-seen words per written date, with running totals."""
    word, day = col("word"), col("day")
    daily_counts = (
        with_written_date(paragraphs)
        .select(day, explode_outer(words("text")).alias("word"))
        .groupBy(day, word)
        .agg(F.count(word).alias("tokens"))
        .withColumn(
            "is_new",
            word.isNotNull() & (day == F.min(day).over(Window.partitionBy(word))),
        )
        .groupBy(day)
        .agg(
            F.sum("tokens").alias("token_count"),
            F.count(word).alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    totals = {"running_tokens": col("token_count"), "vocabulary_size": col("new_words")}
    return with_running_totals(daily_counts, [day], totals)


def pairwise_vocabulary_overlap(
    paragraphs: DataFrame, group_col: str = "corpus"
) -> DataFrame:
    """Compute shared words, Jaccard index and frequency cosine for each pair of non-empty groups."""
    totals = materialize(
        word_totals(paragraphs.filter(col(group_col).isNotNull()), by=[group_col])
    )
    count = col("total_count").cast("double")
    group_stats = totals.groupBy(group_col).agg(
        F.count("*").alias("words"), F.sum(count * count).alias("squares")
    )
    pairs = materialize(
        column_products(totals, row="word", column=group_col, value="total_count")
    )
    for side in "ab":
        side_stats = group_stats.toDF(side, f"words_{side}", f"squares_{side}")
        pairs = pairs.join(side_stats, side)
    shared_words = col("shared_rows")
    return pairs.select(
        col("a").alias(f"{group_col}_a"),
        col("b").alias(f"{group_col}_b"),
        shared_words.alias("shared_words"),
        (shared_words / (col("words_a") + col("words_b") - shared_words)).alias(
            "jaccard"
        ),
        (col("product") / sqrt(col("squares_a") * col("squares_b"))).alias("cosine"),
    )


def find_punctuated_variants(paragraphs: DataFrame) -> DataFrame:
    """Find punctuated variants such as ``dog!``, with the counts of the variant and the bare word."""
    totals = materialize(
        word_totals(paragraphs).withColumn("bare_word", bare_word("word"))
    )
    is_bare = col("bare_word") == col("word")
    variants = totals.filter(~is_bare & (col("bare_word") != ""))
    bare_counts = totals.filter(is_bare).select(
        "bare_word", col("total_count").alias("bare_count")
    )
    return (
        LookupTable(bare_counts, "bare_word")
        .join(variants, "left")
        .fillna(0, ["bare_count"])
        .select("word", "bare_word", "total_count", "bare_count")
    )
