"""Segment books into sections at vocabulary shifts, based on TextTiling (Hearst, 1997).

Paragraphs are numbered globally in reading order, book by book, and processed in fixed-size chunks
that overlap slightly. A task holds at most one chunk at a time, so a single book can make up any
fraction of the corpus. A gap is identified by the position (``place``) of the paragraph after it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    ln,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from corpus_stats.functions.text import words
from corpus_stats.operators.counting import word_moments_with_counters, term_counts
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.ordering import (
    RANGE_ID_COLUMN,
    with_offsets,
    with_running_totals,
)

PARAGRAPHS_PER_BLOCK = 5
PARAGRAPHS_PER_CHUNK = 4096

# Cohesion is compared at this precision so that floating-point error does not affect boundaries.
COHESION_DECIMALS = 9


def _assign_overlapping_chunks(
    df: DataFrame, chunk_size: int, before: int, after: int
) -> DataFrame:
    """Assign rows to chunks (``stretch``), replicating rows where chunks overlap.

    Each chunk gets its own rows (``is_own``), plus the rows up to ``before`` positions before it
    and ``after`` positions after it.
    """
    first_chunk = f"(place - {after}) DIV {chunk_size}"
    last_chunk = f"(place + {before}) DIV {chunk_size}"
    replicated = df.withColumn(
        "stretch", explode(expr(f"sequence({first_chunk}, {last_chunk})"))
    )
    return replicated.withColumn("is_own", expr(f"stretch = place DIV {chunk_size}"))


def _neighbor_dot_products(
    indexed: DataFrame, max_distance: int, chunk_size: int
) -> DataFrame:
    """Compute the TF-IDF dot ``product`` of each paragraph with itself and nearby ``later`` ones.

    Pairs are at most ``max_distance`` positions apart. Pairs that share no words or belong to
    different books are omitted.
    """
    term_stats = word_moments_with_counters(indexed).select(
        "word", "doc_count", "paragraphs_ended"
    )
    doc_counts = LookupTable(
        term_stats,
        "word",
        frequency="doc_count",
        measures={"total": F.sum("paragraphs_ended")},
    )
    tf_idf = col("tf") * (
        1 + ln((doc_counts.measured["total"] or 0) / col("doc_count"))
    )
    keep_cols = ["stretch", "is_own", "book_id", "place"]
    terms = doc_counts.join(
        term_counts(
            _assign_overlapping_chunks(indexed, chunk_size, 0, max_distance), keep_cols
        )
    )

    lookahead_window = (
        Window.partitionBy("stretch", "book_id", "word")
        .orderBy("place")
        .rangeBetween(0, max_distance)
    )
    neighbor = struct(col("place").alias("later"), col("weight").alias("later_weight"))
    return (
        terms.select(*keep_cols, "word", tf_idf.alias("weight"))
        # Repartition once so that the window and the aggregation share a single shuffle.
        .repartition("stretch", "book_id")
        .withColumn("partners", collect_list(neighbor).over(lookahead_window))
        .filter("is_own")
        .select("stretch", "book_id", "place", "weight", inline("partners"))
        .groupBy("stretch", "book_id", "place", "later")
        .agg(F.sum(col("weight") * col("later_weight")).alias("product"))
    )


def _cohesion_scores(indexed: DataFrame, block: int, chunk_size: int) -> DataFrame:
    """Compute the cosine similarity across each gap with ``block`` same-book paragraphs per side.

    Block vectors are never materialized. Their dot product and squared norms are sums of pairwise
    paragraph dot products, each of which is computed once and reused for several gaps.
    """
    position, later_position, gap, product = map(
        col, ["place", "later", "gap", "product"]
    )
    symmetric_product = when(position == later_position, product).otherwise(2 * product)
    block_dot_product = F.sum(
        when((position < gap) & (later_position >= gap), product).otherwise(0)
    )
    left_norm_sq = F.sum(when(later_position < gap, symmetric_product))
    right_norm_sq = F.sum(when(position >= gap, symmetric_product))
    return (
        _neighbor_dot_products(indexed, 2 * block - 1, chunk_size)
        .withColumn(
            "gap", explode(sequence(later_position - block + 1, position + block))
        )
        .groupBy("book_id", "gap")
        .agg(
            (block_dot_product / sqrt(left_norm_sq * right_norm_sq)).alias("cohesion"),
            count_if(position == later_position).alias("paragraphs"),
        )
        .filter(col("paragraphs") == 2 * block)
        .select("book_id", gap.alias("place"), "cohesion")
    )


def _cuts(gaps: DataFrame, radius: int, chunk_size: int) -> DataFrame:
    """Return section boundaries: gaps whose cohesion is a local minimum below the book's average.

    The minimum is taken over ``radius`` gaps on either side, and ties go to the earliest gap.
    """
    rounded_cohesion = col("level")
    book_averages = gaps.groupBy("book_id").agg(
        F.round(avg("cohesion"), COHESION_DECIMALS).alias("average"),
        count("*").alias("gaps"),
    )
    chunk_window = Window.partitionBy("stretch", "book_id").orderBy("place")
    rolling_min = F.min(struct(rounded_cohesion, "place")).over(
        chunk_window.rowsBetween(-radius, radius)
    )
    local_minima = (
        _assign_overlapping_chunks(gaps, chunk_size, radius, radius)
        .withColumn("level", F.round("cohesion", COHESION_DECIMALS))
        .withColumn("lowest", rolling_min)
        .filter("is_own AND lowest.place = place")
    )
    with_average = LookupTable(book_averages, "book_id", frequency="gaps").join(
        local_minima
    )
    return with_average.filter(rounded_cohesion < col("average")).select(
        "place", "cohesion"
    )


def label_sections(
    paragraphs: DataFrame,
    block: int = PARAGRAPHS_PER_BLOCK,
    stretch: int = PARAGRAPHS_PER_CHUNK,
) -> DataFrame:
    """Return ``para_id``, ``book_id``, ``line_no`` and ``section_no`` for each paragraph with words.

    ``para_id`` must be unique and ``book_id`` non-null. Each book is ordered by ``line_no``, then
    ``para_id``; paragraphs with null text or no words are dropped. A gap's cohesion is the cosine
    similarity between the ``block`` paragraphs before it and those after it, using the TF-IDF
    weight tf x (1 + ln(paragraph count / document frequency)). A boundary is placed where cohesion
    is below the book's average and is the minimum within ``block`` gaps on either side; ties go to
    the earliest gap.

    Sections are numbered from 1. ``cohesion`` is set only on the first paragraph after a boundary.
    ``stretch`` is the chunk size, i.e. the number of paragraphs a task holds at a time, and does
    not affect the result.
    """
    if block < 1 or stretch < 1:
        raise ValueError("block and stretch must be positive")
    order_by = ["book_id", "line_no", "para_id"]
    non_empty = paragraphs.select(*order_by, "text").filter(size(words("text")) > 0)
    indexed = with_running_totals(non_empty, order_by, {"place": lit(1)})
    boundaries = _cuts(
        materialize(_cohesion_scores(indexed, block, stretch)), block, stretch
    )
    helper_cols = {
        RANGE_ID_COLUMN: expr(f"place DIV {stretch}"),
        "opens": col("cohesion").isNotNull().cast("int"),
    }
    flagged = (
        indexed.drop("text")
        .join(boundaries.hint("merge"), "place", "left")
        .withColumns(helper_cols)
    )
    offsets = with_offsets(
        materialize(flagged), group="book_id", order="place", size="opens"
    )
    section_no = (col("offset") + col("opens") + 1).alias("section_no")
    return offsets.select("para_id", "book_id", "line_no", section_no, "cohesion")


def summarize_sections(labelled: DataFrame) -> DataFrame:
    """Aggregate the output of ``label_sections`` into one row per section.

    Each row has the line range, the paragraph count and the cohesion at the opening boundary.
    """
    return labelled.groupBy("book_id", "section_no").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        count("*").alias("paragraph_count"),
        F.max("cohesion").alias("cohesion"),
    )
