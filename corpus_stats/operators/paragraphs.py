"""Convert documents, binary files, key-value lines and feeds into one row per paragraph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
)

from corpus_stats.functions.text import (
    KEY_SEPARATOR,
    blocks,
    decode_file,
    is_blank,
    is_hidden_file,
    split_key_value,
    lines,
)
from corpus_stats.plans.ordering import RANGE_ID_COLUMN, with_offsets

_LINES_PER_RANGE = 1 << 16


def split_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode a multi-line text column into one row per line, with a 1-based ``line_no``."""
    exploded = documents.select(
        "*", posexplode(lines(text_col)).alias("_index", "_line")
    )
    return exploded.withColumns(
        {"line_no": col("_index").cast("long") + 1, text_col: col("_line")}
    ).drop("_index", "_line")


def split_blocks(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode a hard-wrapped text column into one row per block, splitting on blank lines."""
    return documents.withColumn(text_col, explode(blocks(text_col)))


def number_blocks(numbered_lines: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Add ``block_no``, the number of preceding blank lines in the file, ordered by ``line_no``.

    Unlike ``split_blocks``, this does not require a file or a block to fit in a single row.
    """
    flagged = numbered_lines.withColumns(
        {
            RANGE_ID_COLUMN: expr(f"line_no DIV {_LINES_PER_RANGE}"),
            "_blank": is_blank("text").cast("int"),
        }
    )
    offsets = with_offsets(flagged, group=file_col, order="line_no", size="_blank")
    return offsets.withColumnRenamed("offset", "block_no").drop("_blank")


def decode_files(files: DataFrame) -> DataFrame:
    """Decode binary ``content`` into ``text``, skipping hidden files based on ``file_name``."""
    visible_files = files.filter(~is_hidden_file("file_name"))
    return visible_files.withColumn("text", decode_file("content")).drop("content")


def split_keys(
    df: DataFrame, line_col: str = "line", separator: str = KEY_SEPARATOR
) -> DataFrame:
    """Parse key-value lines into ``line_key``, ``text`` and ``has_separator``.

    If a line has no separator, the whole line is the key and ``text`` is empty.
    """
    key_value = col("_halves")
    return (
        df.withColumn("_halves", split_key_value(line_col, separator))
        .withColumns(
            {
                "line_key": key_value[0],
                "text": coalesce(get(key_value, 1), lit("")),
                "has_separator": size(key_value) == 2,
            }
        )
        .drop("_halves")
    )


def deduplicate_paragraphs(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate an at-least-once feed, returning ``para_id``, ``text`` and ``columns``.

    Rows with the same ``para_id`` are assumed to be exact duplicates. Each task drops all its local
    duplicates before the shuffle, and the result is partitioned by ``para_id``.
    """
    return feed.select("para_id", "text", *columns).dropDuplicates(["para_id"])
