"""Vocabulary ranks, spectrum, growth and overlap. Each input row counts as one paragraph."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.operators import spelling, vocabulary
from corpus_stats.queries import sql
from corpus_stats.sources.tables import read_text_table

TOP_WORDS_PER_CORPUS_SQL = f"""
    SELECT corpus, word,
           row_number() OVER (PARTITION BY corpus ORDER BY total_count DESC, word)::INT
               AS word_rank,
           * EXCLUDE (corpus, word)
    FROM ({sql.stats_sql("paragraphs", "corpus")}) QUALIFY word_rank <= 50"""


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in each corpus, with their statistics."""
    return vocabulary.top_words(read_text_table(spark, data_dir, "paragraphs"))


VOCABULARY_RANKS_SQL = f"""
    SELECT word, total_count, row_number() OVER ranking AS word_rank,
           (sum(total_count) OVER ranking)::BIGINT AS running_count,
           running_count / sum(total_count) OVER () AS coverage
    FROM {sql.moments_sql("paragraphs")} WINDOW ranking AS (ORDER BY total_count DESC, word)"""


def vocabulary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute cumulative token coverage."""
    return vocabulary.rank_vocabulary(read_text_table(spark, data_dir, "paragraphs"))


FREQUENCY_SPECTRUM_SQL = f"""
    SELECT *, word_count / sum(word_count) OVER by_lang AS vocabulary_share,
           word_count * total_count / sum(word_count * total_count) OVER by_lang AS token_share
    FROM (SELECT lang, total_count, count(*) AS word_count
          FROM {sql.moments_sql(sql.DOCUMENT_LINES, "lang")} GROUP BY ALL)
    WINDOW by_lang AS (PARTITION BY lang)"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency, per document language."""
    return vocabulary.spectrum(read_text_table(spark, data_dir, "documents"), "lang")


ZIPF_FIT_SQL = f"""
    SELECT corpus, count(*) AS vocabulary_size, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
    FROM (SELECT corpus, ln(total_count) AS y,
                 ln(row_number() OVER (PARTITION BY corpus ORDER BY total_count DESC)) AS x
          FROM {sql.moments_sql("paragraphs", "corpus")})
    GROUP BY corpus HAVING min(y) < max(y)"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each corpus by regressing log frequency on log rank."""
    return vocabulary.fit_zipf(read_text_table(spark, data_dir, "paragraphs"))


VOCABULARY_GROWTH_SQL = f"""
    WITH daily AS (
        SELECT *, day = min(day) OVER (PARTITION BY word) AS is_new
        FROM {sql.moments_sql(sql.DATED_PARAGRAPHS, "day")}
    )
    SELECT day, coalesce(sum(total_count), 0)::BIGINT AS token_count, count(word) AS distinct_words,
           count(*) FILTER (is_new) AS new_words,
           (sum(token_count) OVER (ORDER BY day))::BIGINT AS running_tokens,
           (sum(new_words) OVER (ORDER BY day))::BIGINT AS vocabulary_size
    FROM (SELECT DISTINCT day FROM {sql.DATED_PARAGRAPHS}) LEFT JOIN daily USING (day)
    GROUP BY day"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative token counts and vocabulary size."""
    return vocabulary.daily_vocabulary_growth(
        read_text_table(spark, data_dir, "paragraphs")
    )


VOCABULARY_OVERLAP_SQL = f"""
    WITH counts AS (
        SELECT corpus, word, total_count::DOUBLE AS n FROM {sql.moments_sql("paragraphs", "corpus")}
    ), sizes AS (
        SELECT corpus, count(*) AS words, sum(n * n) AS squares FROM counts GROUP BY corpus
    ), shared AS (
        SELECT a.corpus AS first, b.corpus AS second, count(*) AS words, sum(a.n * b.n) AS product
        FROM counts a JOIN counts b USING (word) GROUP BY ALL
    )
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(shared.words, 0) AS shared_words,
           shared_words / (a.words + b.words - shared_words) AS jaccard,
           coalesce(product, 0) / sqrt(a.squares * b.squares) AS cosine
    FROM sizes a JOIN sizes b ON a.corpus < b.corpus
    LEFT JOIN shared ON first = a.corpus AND second = b.corpus"""


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard (vocabulary) and cosine (frequency) similarity for each pair of corpora."""
    return vocabulary.pairwise_vocabulary_overlap(
        read_text_table(spark, data_dir, "paragraphs")
    )


PUNCTUATION_VARIANTS_SQL = rf"""
    WITH totals AS (
        SELECT word, regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS bare_word,
               total_count
        FROM {sql.moments_sql("paragraphs")}
    )
    SELECT variant.*, coalesce(bare.total_count, 0) AS bare_count
    FROM totals variant LEFT JOIN totals bare ON bare.word = variant.bare_word
    WHERE variant.bare_word NOT IN ('', variant.word)"""


def punctuation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words counted separately because of leading or trailing punctuation, like ``dog!``."""
    return vocabulary.find_punctuated_variants(
        read_text_table(spark, data_dir, "paragraphs")
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match likely misspellings to words ten times as frequent and within edit distance 2."""
    return spelling.suggest_spellings(read_text_table(spark, data_dir, "paragraphs"))
