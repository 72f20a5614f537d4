"""Detect likely misspellings: rare words within two edits of a much more frequent word.

Two words within edit distance two can be made equal by deleting up to two characters from each
(the symmetric delete algorithm). The vocabulary is therefore joined to its frequent words on these
deletion variants, avoiding an all-pairs comparison. Long words have too many variants and are
joined on segments instead: at least one of the frequent word's three segments must be unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from corpus_stats.operators.counting import word_totals
from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable

MAX_EDIT_DISTANCE = 2

_MAX_DELETION_WORD_LENGTH = 24
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def _deletion_keys(words: DataFrame, max_deletions: Column) -> DataFrame:
    """Generate a join ``key`` for each way to delete up to ``max_deletions`` characters.

    Deletions are applied from left to right.
    """
    variant = col("variant")
    delete_pos = col("at")
    variants = words.withColumns({"variant": col("word"), "at": lit(1)})
    for step in range(MAX_EDIT_DISTANCE):
        # Deleting at the position past the last character is a no-op.
        end = F.length(variant) + 1
        start = when(max_deletions > step, delete_pos).otherwise(end)
        shortened = concat(
            left(variant, delete_pos - 1), substr(variant, delete_pos + 1)
        )
        variants = variants.withColumn("at", explode(sequence(start, end)))
        variants = variants.withColumn("variant", shortened)
    return variants.select(*words.columns, xxhash64(variant).alias("key"))


def _segment_keys(words: DataFrame, tolerance: int) -> DataFrame:
    """Generate a join ``key`` for each segment of a long word.

    The word length and the segment position may each differ by up to ``tolerance``.
    """
    offsets = explode(sequence(lit(-tolerance), lit(tolerance)))
    target_length = F.length("word") + col("stretch")
    start, end = (
        floor(target_length * (col("part") + n) / _NUM_SEGMENTS).cast("int")
        for n in range(2)
    )
    segment = substr("word", start + col("shift") + 1, end - start)
    return (
        words.filter(F.length("word") + tolerance > _MAX_DELETION_WORD_LENGTH)
        .withColumn("stretch", offsets)
        .withColumn("shift", offsets)
        .withColumn("part", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 1))))
        .select(*words.columns, xxhash64(target_length, "part", segment).alias("key"))
    )


def suggest_spellings(paragraphs: DataFrame, min_count_ratio: int = 10) -> DataFrame:
    """Return each word's closest ``suggestion`` that is at least ``min_count_ratio`` times as common.

    ``distance`` is the Levenshtein distance in code points. It is at most two and less than half
    the word's length. Ties are broken by higher frequency, then lexicographically. Words without a
    suggestion are omitted.
    """
    totals = materialize(word_totals(paragraphs))
    length = F.length("word")
    count = col("total_count")
    max_edits = least(floor((length - 1) / 2), lit(MAX_EDIT_DISTANCE))
    frequent_words = totals.filter(count >= min_count_ratio)
    words_to_check = totals.filter(max_edits > 0)
    suggestion_keys = _deletion_keys(
        frequent_words.filter(length <= _MAX_DELETION_WORD_LENGTH),
        lit(MAX_EDIT_DISTANCE),
    )
    suggestion_keys = suggestion_keys.union(_segment_keys(frequent_words, 0)).toDF(
        "suggestion", "suggestion_count", "key"
    )
    probe_keys = _deletion_keys(
        words_to_check.filter(length <= _MAX_DELETION_WORD_LENGTH + MAX_EDIT_DISTANCE),
        max_edits,
    )
    distance = col("distance")
    best_match = F.min(
        struct(distance, (-col("suggestion_count")).alias("rarity"), "suggestion")
    )
    return (
        LookupTable(suggestion_keys, "key")
        .join(probe_keys.union(_segment_keys(words_to_check, MAX_EDIT_DISTANCE)))
        .filter(col("suggestion_count") >= min_count_ratio * count)
        .withColumn("distance", levenshtein("word", "suggestion", MAX_EDIT_DISTANCE))
        .filter(distance.between(1, max_edits))
        .groupBy("word", count)
        .agg(best_match.alias("best"))
        .select(
            "word",
            "best.suggestion",
            "best.distance",
            count,
            (-col("best.rarity")).alias("suggestion_count"),
        )
    )
