"""Distribution of word occurrences across paragraphs, books, corpora and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    elt,
    grouping_id,
    inline,
    lit,
    posexplode_outer,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from corpus_stats.functions.dates import utc_date
from corpus_stats.functions.moments import MOMENT_COLUMNS, mean, sum_moments, variance
from corpus_stats.functions.text import words
from corpus_stats.operators.counting import (
    term_counts,
    with_mean_and_variance,
    word_moments,
)
from corpus_stats.plans.lookup import LookupTable


def with_written_date(paragraphs: DataFrame) -> DataFrame:
    """Filter to paragraphs with a non-null ``written_at`` and add its UTC date as ``day``."""
    dated = paragraphs.filter(col("written_at").isNotNull())
    return dated.withColumn("day", utc_date("written_at"))


def catalogue_rollup(paragraphs: DataFrame, books: DataFrame) -> DataFrame:
    """Roll up word statistics by language and genre, by language and overall, labelled by ``grain``.

    The text is counted once, at the finest grain; the subtotals are sums of those moments.
    """
    catalogue = LookupTable(books.select("book_id", "lang", "genre"), "book_id")
    genre_moments = word_moments(
        catalogue.join(paragraphs, "left"), by=["lang", "genre"]
    )
    grain = elt(bit_count(grouping_id()) + 1, lit("genre"), lit("lang"), lit("all"))
    grouping_sets = [["lang", "genre", "word"], ["lang", "word"], ["word"]]
    rolled_up = genre_moments.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"), *sum_moments()
    )
    return with_mean_and_variance(
        rolled_up.select("grain", "lang", "genre", "word", *MOMENT_COLUMNS)
    )


def rolling_stats(paragraphs: DataFrame, days: int = 7) -> DataFrame:
    """Compute each word's statistics over a trailing window of ``days``, for each day it occurs."""
    # The window runs over daily moments, so a word has at most one row per day.
    trailing_window = (
        Window.partitionBy("word").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    daily_moments = word_moments(with_written_date(paragraphs), by=["day"])
    rolling_moments = (
        F.sum(name).over(trailing_window).alias(name) for name in MOMENT_COLUMNS
    )
    return with_mean_and_variance(daily_moments.select("word", "day", *rolling_moments))


def burstiness(paragraphs: DataFrame) -> DataFrame:
    """Compute the mean and variance of each word's count over all paragraphs, including zeros.

    ``dispersion`` is near 1 for a randomly distributed word and much higher for a bursty one.
    """
    paragraph_count = paragraphs.agg(count("*")).scalar()
    return (
        word_moments(paragraphs)
        .withColumn("paragraphs", paragraph_count)
        .select(
            "word",
            (col("doc_count") / col("paragraphs")).alias("doc_share"),
            mean(paragraphs="paragraphs").alias("mean_all"),
            variance(paragraphs="paragraphs").alias("variance_all"),
        )
        .withColumn("dispersion", col("variance_all") / col("mean_all"))
    )


def count_percentiles(
    df: DataFrame, group_col: str, count_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of a word count per group: ``rows`` and ``p<percent>``.

    Percentiles are derived from a histogram. Counts that sum to n have at most sqrt(2n) distinct
    values, so the histogram stays small even for a heavily skewed group.
    """
    group_window = Window.partitionBy(group_col)
    histogram = df.groupBy(group_col, count_col).agg(count("*").alias("rows"))
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("rows").over(group_window.orderBy(count_col)),
            "all": F.sum("rows").over(group_window),
        }
    )
    percentiles = [
        F.min(when(100 * col("reached") >= percent * col("all"), col(count_col)))
        .cast("long")
        .alias(f"p{percent}")
        for percent in percents
    ]
    return cumulative.groupBy(group_col).agg(F.sum("rows").alias("rows"), *percentiles)


def word_percentiles(
    paragraphs: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles and the maximum of each word's count in the paragraphs that contain it."""
    percentiles = count_percentiles(
        term_counts(paragraphs), "word", "tf", sorted({*percents, 100})
    )
    return percentiles.select(
        "word",
        col("rows").alias("doc_count"),
        *(col(f"p{percent}").alias(f"tf_p{percent}") for percent in percents),
        col("p100").alias("tf_max"),
    )


def length_percentiles(
    paragraphs: DataFrame,
    group_col: str = "corpus",
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of paragraph length in words, with one row per group and ``pct``."""
    lengths = paragraphs.select(group_col, F.size(words("text")).alias("length"))
    percentile_structs = [
        struct(
            lit(percent).alias("pct"),
            col("rows").alias("paragraph_count"),
            col(f"p{percent}").alias("word_count"),
        )
        for percent in percents
    ]
    percentiles = count_percentiles(lengths, group_col, "length", percents)
    return percentiles.select(group_col, inline(array(*percentile_structs)))


def compare_groups(paragraphs: DataFrame, group_col: str = "corpus") -> DataFrame:
    """Compute Welch's t-score of each word's per-paragraph count in a group versus all other groups.

    Paragraphs without the word count as zeros; paragraphs with a null group are excluded.
    """
    filtered = paragraphs.filter(col(group_col).isNotNull())
    group_sizes = LookupTable(
        filtered.groupBy(group_col).agg(count("*").alias("size")),
        group_col,
        frequency="size",
    )
    word_window = Window.partitionBy("word")
    moments = word_moments(filtered, by=[group_col]).withColumns(
        {
            f"other_{name}": F.sum(name).over(word_window) - col(name)
            for name in ("total_count", "sum_squares")
        }
    )
    size = col("size")
    other_size = col("other_size")
    mean_inside = mean("total_count", size)
    mean_outside = mean("other_total_count", other_size)
    # try_divide returns null if either sample has only one paragraph or both variances are zero.
    squared_std_error = try_divide(
        variance("sum_squares", "total_count", size), size - 1
    )
    squared_std_error += try_divide(
        variance("other_sum_squares", "other_total_count", other_size), other_size - 1
    )
    return (
        group_sizes.join(moments)
        .withColumn("other_size", group_sizes.table.agg(F.sum("size")).scalar() - size)
        .select(
            group_col,
            "word",
            mean_inside.alias("mean_inside"),
            mean_outside.alias("mean_outside"),
            try_divide(mean_inside - mean_outside, sqrt(squared_std_error)).alias(
                "t_score"
            ),
        )
    )


def compute_book_profiles(paragraphs: DataFrame, books: DataFrame) -> DataFrame:
    """Compute size and vocabulary metrics for each book that has paragraphs or a catalogue entry."""
    position = col("pos")
    occurrences = col("occurrences")
    # A paragraph without words yields one row with a null position, so one pass also counts paragraphs.
    word_counts = (
        paragraphs.select(
            "book_id", posexplode_outer(words("text")).alias("pos", "word")
        )
        .groupBy("book_id", "word")
        .agg(
            count(position).alias("occurrences"),
            count_if(position.isNull() | (position == 0)).alias("paragraphs_opened"),
            F.max(position + 1).cast("long").alias("reach"),
        )
    )
    aggregates = {
        "paragraph_count": F.sum("paragraphs_opened"),
        "token_count": F.sum(occurrences),
        "distinct_words": count("word"),
        "single_words": count_if(occurrences == 1),
        "longest_paragraph": F.max("reach"),
    }
    book_metrics = word_counts.groupBy("book_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    catalogue = books.select("book_id", lit(True).alias("in_catalogue"), "title")
    return catalogue.join(book_metrics, "book_id", "full").fillna(
        {"in_catalogue": False, **dict.fromkeys(aggregates, 0)}
    )
