"""Build and query an inverted index that maps each word to the paragraphs containing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
)

from corpus_stats.operators.counting import term_counts
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.ordering import (
    RANGE_ID_COLUMN,
    with_offsets,
    with_quantile_ranges,
)

# Postings are shuffled as arrays, each covering a span of ids that differ only in these low bits.
_SPAN_BITS = 16


def build_posting_blocks(paragraphs: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build each word's posting list, sorted by ``para_id`` and split into numbered blocks.

    Postings are collected per word and narrow id span, which bounds the size of every array. The
    cumulative size of a word's preceding spans gives each span's offset in the posting list, which
    determines the block boundaries.
    """
    with_ranges = with_quantile_ranges(paragraphs, "para_id")
    # Pack each posting into one long, with the id's low bits above tf so that it sorts by id.
    posting = expr(f"shiftleft(para_id & {(1 << _SPAN_BITS) - 1}, 32) | tf")
    spans = materialize(
        term_counts(with_ranges, keep=["para_id", RANGE_ID_COLUMN])
        .groupBy(
            "word", RANGE_ID_COLUMN, shiftright("para_id", _SPAN_BITS).alias("span")
        )
        .agg(
            sort_array(collect_list(posting)).alias("postings"),
            count("*").alias("size"),
        )
    )
    block_range = (
        f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
    )
    block_start = col("block_no") * block_size - col("offset")
    slice_start = greatest(block_start, lit(0))
    block_slice = F.slice(
        "postings",
        (slice_start + 1).cast("int"),
        (block_start + block_size - slice_start).cast("int"),
    )
    block_part = struct(
        "span",
        expr(
            f"transform(cut, p -> shiftleft(span, {_SPAN_BITS}) | shiftright(p, 32)) AS ids"
        ),
        expr(f"transform(cut, p -> p & {(1 << 32) - 1}) AS tfs"),
    )
    return (
        with_offsets(spans, group="word", order="span", size="size")
        .withColumn("block_no", explode(expr(block_range)))
        .withColumn("cut", block_slice)
        .groupBy("word", "block_no")
        .agg(sort_array(collect_list(block_part)).alias("parts"))
        .selectExpr(
            "word", "block_no", "flatten(parts.ids) para_ids", "flatten(parts.tfs) tfs"
        )
    )


def get_postings(index: DataFrame, word: str) -> DataFrame:
    """Return a word's postings (``para_id``, ``tf``) from the output of ``build_posting_blocks``."""
    blocks = index.filter(col("word") == word)
    return blocks.select(inline(arrays_zip("para_ids", "tfs")).alias("para_id", "tf"))
