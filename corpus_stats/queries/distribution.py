"""Word distributions across paragraphs, books, corpora and time. Each input row is a paragraph."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.operators import distribution
from corpus_stats.operators.recurrence import recurrence_gaps
from corpus_stats.queries import sql
from corpus_stats.sources.tables import read_table, read_text_table

WORD_STATS_ROLLUP_SQL = sql.stats_sql(
    """(
    SELECT grain, if(grain = 'all', NULL, lang) AS lang,
           if(grain = 'genre', genre, NULL) AS genre, text
    FROM (SELECT *, unnest(['genre', 'lang', 'all']) AS grain
          FROM paragraphs LEFT JOIN books USING (book_id)))""",
    "grain",
    "lang",
    "genre",
)


def word_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up word statistics by the catalogue's language and genre, by language, and overall."""
    paragraphs = read_text_table(spark, data_dir, "paragraphs")
    return distribution.catalogue_rollup(
        paragraphs, read_table(spark, data_dir, "books")
    )


ROLLING_WORD_STATS_SQL = sql.mean_and_variance_sql(f"""(
    WITH daily AS {sql.moments_sql(sql.DATED_PARAGRAPHS, "day")}
    SELECT word, today AS day, {sql.SUMMED_MOMENTS}
    FROM daily JOIN (SELECT word, day AS today FROM daily) USING (word)
    WHERE today - daily.day BETWEEN 0 AND 6 GROUP BY word, today)""")


def rolling_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's statistics over a trailing seven-day window, for each day it occurs."""
    return distribution.rolling_stats(read_text_table(spark, data_dir, "paragraphs"))


WORD_BURSTINESS_SQL = f"""
    SELECT word, doc_count / n AS doc_share, total_count / n AS mean_all,
           sum_squares / n - mean_all * mean_all AS variance_all,
           variance_all / mean_all AS dispersion
    FROM (SELECT *, (SELECT count(*) FROM paragraphs) AS n FROM {sql.moments_sql("paragraphs")})"""


def word_burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's mean, variance and dispersion over all paragraphs, including zeros."""
    return distribution.burstiness(read_text_table(spark, data_dir, "paragraphs"))


WORD_COUNT_PERCENTILES_SQL = f"""
    SELECT word, doc_count, tfs[(50 * doc_count + 99) // 100] AS tf_p50,
           tfs[(90 * doc_count + 99) // 100] AS tf_p90,
           tfs[(99 * doc_count + 99) // 100] AS tf_p99, tfs[-1] AS tf_max
    FROM (SELECT word, count(*) AS doc_count, list(tf ORDER BY tf) AS tfs
          FROM {sql.term_counts("paragraphs")} GROUP BY word)"""


def word_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of each word's count per paragraph."""
    return distribution.word_percentiles(read_text_table(spark, data_dir, "paragraphs"))


APPROX_LENGTH_QUANTILES_SQL = f"""
    SELECT corpus, pct, paragraph_count, lengths[(pct * paragraph_count + 99) // 100] AS word_count
    FROM (SELECT corpus, unnest([25, 50, 75, 90, 99]) AS pct, count(*) AS paragraph_count,
                 list_sort(list(len({sql.words("text")}))) AS lengths
          FROM paragraphs GROUP BY corpus)"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of paragraph length per corpus.

    The results are exact, since a length histogram is as small and mergeable as a quantile sketch.
    """
    return distribution.length_percentiles(
        read_text_table(spark, data_dir, "paragraphs")
    )


WORD_RECURRENCE_GAPS_SQL = f"""
    SELECT word, count(*) AS gap_count, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM (SELECT word,
                 line_no - lag(line_no) OVER (PARTITION BY book_id, word ORDER BY line_no) AS gap
          FROM (SELECT DISTINCT book_id, word, line_no FROM {sql.tokens("paragraphs")}))
    WHERE gap IS NOT NULL GROUP BY word"""


def word_recurrence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps, in lines, between consecutive occurrences of each word within a book."""
    return recurrence_gaps(read_text_table(spark, data_dir, "paragraphs"))


COMPARE_CORPORA_SQL = f"""
    WITH placed AS (SELECT * FROM paragraphs WHERE corpus IS NOT NULL),
    sizes AS (
        SELECT corpus, count(*) AS n1, nullif(sum(count(*)) OVER () - count(*), 0) AS n2
        FROM placed GROUP BY corpus
    ), sides AS (
        SELECT *, total_count / n1 AS mean_inside,
               (sum(total_count) OVER by_word - total_count) / n2 AS mean_outside,
               sum_squares / n1 - mean_inside * mean_inside AS v1,
               (sum(sum_squares) OVER by_word - sum_squares) / n2
                   - mean_outside * mean_outside AS v2
        FROM {sql.moments_sql("placed", "corpus")} JOIN sizes USING (corpus)
        WINDOW by_word AS (PARTITION BY word)
    )
    SELECT corpus, word, mean_inside, mean_outside,
           CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 + v2 > 0
                THEN (mean_inside - mean_outside) / sqrt(v1 / (n1 - 1) + v2 / (n2 - 1))
           END AS t_score
    FROM sides"""


def compare_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's mean count per paragraph in a corpus against the rest (Welch's t)."""
    return distribution.compare_groups(
        read_text_table(spark, data_dir, "paragraphs"), "corpus"
    )


BOOK_PROFILES_SQL = f"""
    WITH sizes AS (
        SELECT book_id, count(*) AS paragraphs, sum(length)::BIGINT AS tokens,
               max(length) AS longest
        FROM (SELECT book_id, len({sql.words("text")}) AS length FROM paragraphs) GROUP BY book_id
    ), vocabularies AS (
        SELECT book_id, count(*) AS words, count(*) FILTER (total_count = 1) AS singles
        FROM {sql.moments_sql("paragraphs", "book_id")} GROUP BY book_id
    )
    SELECT book_id, books.book_id IS NOT NULL AS in_catalogue, title,
           coalesce(paragraphs, 0) AS paragraph_count, coalesce(tokens, 0) AS token_count,
           coalesce(words, 0) AS distinct_words, coalesce(singles, 0) AS single_words,
           coalesce(longest, 0) AS longest_paragraph
    FROM sizes LEFT JOIN vocabularies USING (book_id) FULL JOIN books USING (book_id)"""


def book_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and vocabulary metrics per book, full outer joined with the catalogue."""
    paragraphs = read_text_table(spark, data_dir, "paragraphs")
    return distribution.compute_book_profiles(
        paragraphs, read_table(spark, data_dir, "books")
    )
