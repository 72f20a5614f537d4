"""Approximate queries using sketches and sampling. Each input row counts as one paragraph."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.functions.dates import utc_date
from corpus_stats.operators import sketches
from corpus_stats.operators.counting import tokenize
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.session import default_settings
from corpus_stats.sources.tables import read_table, read_text_table, save_table


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct words from sketches per corpus and arrival date, per corpus and overall."""
    group_cols = ["corpus", "day"]
    paragraphs = read_text_table(spark, data_dir, "paragraphs")
    dated_df = paragraphs.withColumn("day", utc_date("received_at"))
    with default_settings(spark, sketches.VOCABULARY_SKETCH_SETTINGS):
        daily_df = sketches.vocabulary_sketches(dated_df, group_cols)
        saved_df = save_table(
            daily_df, output or new_scratch_path(spark, "vocabulary-sketches")
        )
    return sketches.roll_up_vocabulary(saved_df, group_cols)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words above 0.1% of all tokens) without a full word count."""
    return sketches.frequent_words(read_text_table(spark, data_dir, "paragraphs"))


def approx_word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the frequency of each search term from a stored, fixed-size count-min sketch."""
    sketch = sketches.CountMinSketch()
    counters = sketch.build(read_text_table(spark, data_dir, "paragraphs"))
    saved_df = save_table(counters, output or new_scratch_path(spark, "count-min"))
    return sketch.estimate(
        saved_df, tokenize(read_table(spark, data_dir, "searches"), text="phrase")
    )


def sampled_word_stats(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute word statistics on a random sample of rows, deterministic for a given ``seed``."""
    # The file name and row index distinguish duplicate deliveries of the same paragraph.
    key_cols = ["para_id", "_metadata.file_name", "_metadata.row_index"]
    paragraphs = read_table(spark, data_dir, "paragraphs")
    return sketches.compute_sample_stats(
        sketches.sample_rows(paragraphs, key_cols, fraction, seed)
    )
