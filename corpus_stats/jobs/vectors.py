"""Sum and export keyed vector tables, writing rejected rows to a quarantine table."""

from pyspark.sql import DataFrame

from corpus_stats.operators.vectors import sum_vectors
from corpus_stats.sources.filesystem import validate_output_path
from corpus_stats.sources.tables import save_table, write_table
from corpus_stats.sources.text_output import (
    validate_for_text_output,
    write_vectors_text,
)


def write_vector_sums(
    vectors: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Sum ``vec`` by ``vec_key`` and write ``<output>/sums`` and ``<output>/quarantine``."""
    validate_output_path(vectors.sparkSession, output)
    sums_df, rejected_df = sum_vectors(vectors, strict=strict)
    write_table(rejected_df, f"{output}/quarantine")
    return save_table(sums_df, f"{output}/sums")


def export_vectors(
    vectors: DataFrame, output: str, num_files: int | None = None
) -> str:
    """Write ``<output>/quarantine`` and the text export ``<output>/lines``; return the latter."""
    validate_output_path(vectors.sparkSession, output)
    valid_df, rejected_df = validate_for_text_output(vectors)
    write_table(rejected_df, f"{output}/quarantine")
    write_vectors_text(valid_df, f"{output}/lines", num_files)
    return f"{output}/lines"
