"""Read and write word statistics and keyed vectors as ``key<TAB>v1,v2,...`` text files.

All rows for a key go to the same file, and each file is sorted by key in UTF-8 byte order. The
``_SUCCESS`` marker appears only once the whole folder is written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    split,
    when,
    xxhash64,
)

from corpus_stats.functions.moments import MOMENT_COLUMNS, STATISTIC_COLUMNS
from corpus_stats.functions.text import BYTE_ORDER_MARK, KEY_SEPARATOR
from corpus_stats.functions.vectors import (
    ELEMENT_SEPARATOR,
    format_vector,
    parse_vector,
    vector_validation_error,
)
from corpus_stats.operators.screening import ValidationResult
from corpus_stats.plans.lookup import HotKeys
from corpus_stats.sources.filesystem import escape_glob, validate_output_path
from corpus_stats.sources.text_files import read_keyed_lines

# monotonically_increasing_id stores the row number within a partition in its lowest 33 bits.
_IDS_PER_PARTITION = 1 << 33


def repartition_and_sort(
    df: DataFrame, key: str, num_files: int | None = None
) -> DataFrame:
    """Repartition by ``key`` into one sorted partition per output file.

    Input that was just aggregated by ``key`` needs no additional shuffle.
    """
    partitioned_df = (
        df.repartition(num_files, key) if num_files else df.repartition(key)
    )
    return partitioned_df.sortWithinPartitions(key)


def write_sorted_lines(
    sorted_df: DataFrame, key: str, value: Column, path: str
) -> None:
    """Write the output of ``repartition_and_sort`` to a new folder of text files."""
    validate_output_path(sorted_df.sparkSession, path)
    # Readers strip a leading byte-order mark, so add another if a file's first key starts with one.
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = when(
        is_first_row & col(key).startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    lines_df = sorted_df.select(
        concat_ws("", bom_prefix, key, lit(KEY_SEPARATOR), value)
    )
    lines_df.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def format_stats_value() -> Column:
    """Format a line's value as ``doc_count,total_count,sum_squares,mean,variance``."""
    return concat_ws(ELEMENT_SEPARATOR, *STATISTIC_COLUMNS)


def write_stats_text(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write word statistics to a new folder of text files."""
    write_sorted_lines(
        repartition_and_sort(df, "word", num_files), "word", format_stats_value(), path
    )


def read_stats_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read folders of word statistics in the exact text format this library writes."""
    fields = split("text", ELEMENT_SEPARATOR)
    stat_cols = [
        fields[index].cast("long" if name in MOMENT_COLUMNS else "double").alias(name)
        for index, name in enumerate(STATISTIC_COLUMNS)
    ]
    lines_df = read_keyed_lines(spark, [escape_glob(path) for path in paths])
    return lines_df.select(col("line_key").alias("word"), *stat_cols)


def validate_for_text_output(df: DataFrame) -> ValidationResult:
    """Reject vector rows that cannot be written as text: nulls, or keys with tabs or newlines."""
    is_invalid_key = col("vec_key").isNull() | col("vec_key").rlike(r"[\t\r\n]")
    return ValidationResult.by_reason(
        df, vector_validation_error("vec").when(is_invalid_key, "unwritable_key")
    )


def write_vectors_text(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write ``vec_key`` and ``vec`` to a new folder. Rows must pass ``validate_for_text_output``.

    Vectors are formatted before the shuffle. Unless ``num_files`` is set, each hot key is written
    to a dedicated file, so its task can skip the sort.
    """
    lines_df = df.select("vec_key", format_vector("vec").alias("value"))
    hot_hashes = () if num_files else HotKeys.count(df, ["vec_key"]).hashes
    if hot_hashes:
        file_no = array_position(
            lit(hot_hashes).cast("array<bigint>"), xxhash64("vec_key")
        )
        hot_df = lines_df.filter(file_no > 0).repartitionById(
            len(hot_hashes), file_no.cast("int")
        )
        output_df = repartition_and_sort(
            lines_df.filter(file_no == 0), "vec_key"
        ).union(hot_df)
    else:
        output_df = repartition_and_sort(lines_df, "vec_key", num_files)
    write_sorted_lines(output_df, "vec_key", col("value"), path)


def read_vectors_text(spark: SparkSession, path: str, element_type: str) -> DataFrame:
    """Read back ``vec_key`` and ``vec``, with elements of type ``bigint`` or ``double``."""
    lines_df = read_keyed_lines(spark, [escape_glob(path)])
    vector = parse_vector("text", element_type)
    return lines_df.select(col("line_key").alias("vec_key"), vector.alias("vec"))
