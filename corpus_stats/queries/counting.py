"""Queries that run the word statistics pipeline on tables, end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpus_stats.functions import text
from corpus_stats.operators import counting
from corpus_stats.operators.paragraphs import (
    decode_files,
    deduplicate_paragraphs,
    split_blocks,
    split_keys,
    split_lines,
)
from corpus_stats.queries import sql
from corpus_stats.sources.tables import read_table, read_text_table

WORD_STATS_SQL = sql.stats_sql(sql.DOCUMENT_LINES)


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five statistics per word, treating each document line as a paragraph."""
    return counting.document_word_stats(
        read_text_table(spark, data_dir, "documents"), "text"
    )


WORD_DOC_COUNT_SQL = f"SELECT word, doc_count FROM ({WORD_STATS_SQL})"


def word_doc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the document lines that contain each word."""
    return word_stats(spark, data_dir).select("word", "doc_count")


WORD_TOTAL_COUNT_SQL = f"SELECT word, total_count FROM ({WORD_STATS_SQL})"


def word_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return counting.word_totals(read_text_table(spark, data_dir, "documents"))


WORD_SUM_SQUARES_SQL = f"SELECT word, sum_squares FROM ({WORD_STATS_SQL})"


def word_sum_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each word's squared counts per document line."""
    return word_stats(spark, data_dir).select("word", "sum_squares")


WORD_MEAN_SQL = f"SELECT word, mean FROM ({WORD_STATS_SQL})"


def word_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's mean count over the document lines that contain it."""
    return word_stats(spark, data_dir).select("word", "mean")


WORD_VARIANCE_SQL = f"SELECT word, variance FROM ({WORD_STATS_SQL})"


def word_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population variance of each word's count over document lines that contain it."""
    return word_stats(spark, data_dir).select("word", "variance")


NORMALIZE_PUNCTUATION_SQL = f"SELECT para_id, {sql.normalize_sql('text')} AS normalized FROM {sql.DISTINCT_PARAGRAPHS}"


def normalize_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the punctuation normalization step to each paragraph."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return paragraphs.select(
        "para_id", text.normalize_punctuation("text").alias("normalized")
    )


LOWERCASE_TEXT_SQL = f"SELECT para_id, {sql.lowercase_sql('text')} AS lowercased FROM {sql.DISTINCT_PARAGRAPHS}"


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the lowercasing step to each paragraph."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return paragraphs.select("para_id", text.lowercase("text").alias("lowercased"))


STANDARDIZE_TEXT_SQL = f"""
    SELECT para_id, {sql.lowercase_sql(sql.normalize_sql("text"))} AS standardized
    FROM {sql.DISTINCT_PARAGRAPHS}"""


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each paragraph for word counting: normalize punctuation, then lowercase."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return paragraphs.select("para_id", text.standardize("text").alias("standardized"))


TOKENIZE_SQL = f"SELECT para_id, pos, word FROM {sql.tokens(sql.DISTINCT_PARAGRAPHS)}"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each paragraph into words, with their positions."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return counting.tokenize(paragraphs, keep=["para_id"])


TERM_FREQUENCY_SQL = f"""
    SELECT doc_id, line_no, word, tf, tf * tf AS tf_squared
    FROM {sql.term_counts(sql.DOCUMENT_LINES)}"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequency and its square for each word in each document line."""
    lines = split_lines(read_text_table(spark, data_dir, "documents"))
    counts = counting.term_counts(lines, keep=["doc_id", "line_no"])
    return counts.withColumn("tf_squared", col("tf") * col("tf"))


TERM_MOMENTS_SQL = f"""
    SELECT para_id, word, 1::BIGINT AS doc_count, tf AS total_count, tf * tf AS sum_squares
    FROM {sql.term_counts(sql.DISTINCT_PARAGRAPHS)}"""


def term_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paragraph's contribution to the moments of each of its words."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return counting.term_moments(counting.term_counts(paragraphs, keep=["para_id"]))


SCAN_KEYED_TEXT_SQL = f"SELECT * FROM {sql.KEYED_TEXTS}"


def scan_keyed_text(
    spark: SparkSession, data_dir: str, separator: str = text.KEY_SEPARATOR
) -> DataFrame:
    """Split each keyed line into its key and text."""
    keyed_lines = split_keys(
        read_table(spark, data_dir, "keyed_lines"), separator=separator
    )
    return keyed_lines.select("line_id", "line_key", "text", "has_separator")


CORPUS_COUNTERS_SQL = f"""
    SELECT (SELECT count(*) FROM {sql.FILE_LINES}) AS input_documents,
           count(*) AS output_words, count(DISTINCT word) AS input_words
    FROM {sql.term_counts(sql.FILE_LINES)}"""


def corpus_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, (line, word) pairs and distinct words in the stored text files."""
    files = decode_files(read_text_table(spark, data_dir, "text_files"))
    return counting.corpus_counters(split_lines(files))


WORD_STATS_BLOCKS_SQL = sql.stats_sql(rf"""(
    SELECT string_agg(text, ' ' ORDER BY line_no) AS text
    FROM (SELECT *, count_if(regexp_full_match(text, '[ \t]*'))
                        OVER (PARTITION BY file_id ORDER BY line_no) AS blank_lines_so_far
          FROM {sql.FILE_LINES})
    GROUP BY file_id, blank_lines_so_far)""")


def word_stats_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics for hard-wrapped files, where blank lines delimit paragraphs."""
    files = decode_files(read_text_table(spark, data_dir, "text_files"))
    return counting.word_stats(split_blocks(files))


WORD_STATS_BY_KEY_SQL = sql.stats_sql(
    f"(SELECT string_agg(text, ' ') AS text FROM {sql.KEYED_TEXTS} GROUP BY line_key)"
)


def word_stats_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics, treating all lines with the same key as one paragraph."""
    keyed_lines = split_keys(read_text_table(spark, data_dir, "keyed_lines"))
    return counting.scattered_word_stats(keyed_lines, key=["line_key"])
