"""Repetition-based quality filters: the share of a text covered by duplicate n-grams and lines.

Metrics are computed per batch of texts with rolling hashes. Rules are applied separately as Spark
expressions, so stored metrics can be re-evaluated under different rules. The job is a single pass
with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    inline,
    size,
    struct,
    when,
)

from corpus_stats.llm.batches import (
    apply_arrow_udf,
    mix_hash64,
    lengths_to_offsets,
    run_start_mask,
)
from corpus_stats.llm.corpus import sanitized_text
from corpus_stats.llm.words import WordSpans, split_on_whitespace, dictionary_encode

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Maximum percentage of characters in duplicate n-grams, keyed by n. Thresholds for n >= 5 are from
# Rae et al. (2021); shorter n-grams recur in any long text, so their thresholds are higher.
MAX_DUP_NGRAM_PERCENTS = {3: 40, 4: 25, 5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}

_BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LINE_COUNT_COLUMNS = ["n_lines", "dup_line_chars"]
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _ngram_column(length: int) -> str:
    return f"dup_{length}gram_chars"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: a minimum word count and maximum percentages, all inclusive."""

    min_words: int = 50
    repeat_word_percent: int = 50
    dup_line_percent: int = 20
    symbol_percent: int = 10
    ngram_percents: Mapping[int, int] = field(
        default_factory=MAX_DUP_NGRAM_PERCENTS.copy
    )

    def __post_init__(self) -> None:
        if any(length < 1 for length in self.ngram_percents):
            raise ValueError("an n-gram has at least one word")

    def base_faults(self) -> dict[str, Column]:
        """Return the failure conditions of the basic word count rules, keyed by rule name."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repeat_words": _exceeds_percent(
                "n_repeat_words", self.repeat_word_percent, "n_words"
            ),
        }

    def coverage_faults(self) -> dict[str, Column]:
        """Return the failure conditions on duplicate and symbol coverage, keyed by rule name."""
        return {
            "dup_line_chars": _exceeds_percent(
                "dup_line_chars", self.dup_line_percent, "word_chars"
            ),
            **{
                _ngram_column(length): _exceeds_percent(
                    _ngram_column(length), percent, "word_chars"
                )
                for length, percent in sorted(self.ngram_percents.items())
            },
            "symbols": _exceeds_percent("n_symbols", self.symbol_percent, "word_chars"),
        }


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _find_duplicate_ngrams(
    words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, all_starts, repeat_starts)`` for the n-grams duplicated within a text.

    ``repeat_starts`` excludes the first occurrence of each n-gram. Hashes are seeded with the text
    index and extended by one word per length. An n-gram can repeat only if its prefix does, so each
    length sorts only the candidates left by the previous one.
    """
    text_numbers = words.text_numbers
    starts = np.arange(len(words.ids))
    hashes = mix_hash64(~text_numbers.astype(np.uint64))
    words_remaining = words.word_offsets[1:][text_numbers] - starts
    word_hashes = mix_hash64(words.ids.astype(np.uint64) + 1)
    for length in range(1, max_length + 1):
        in_bounds = words_remaining[starts] >= length
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + length - 1]
        order = np.argsort(hashes)
        is_group_start = run_start_mask(hashes[order])
        is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_duplicate]]
        hashes = hashes[order[is_duplicate]]
        is_group_start = is_group_start[is_duplicate]
        first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
        yield length, starts, starts[
            starts != first_starts[np.cumsum(is_group_start) - 1]
        ]


def _ngram_coverage(
    words: WordSpans, starts: np.ndarray, length: int, prefix_sums: np.ndarray
) -> np.ndarray:
    """Return the size of the union of the n-grams per text, given ``prefix_sums`` of word sizes."""
    starts = np.sort(starts)
    ends = np.minimum(starts + length, np.append(starts[1:], len(words.ids)))
    cumulative_coverage = lengths_to_offsets(prefix_sums[ends] - prefix_sums[starts])
    return np.diff(cumulative_coverage[np.searchsorted(starts, words.word_offsets)])


def _count_duplicate_lines(
    words: WordSpans, char_prefix_sums: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the non-blank lines, duplicate lines and characters in duplicate lines per text."""
    is_newline = words.data == ord("\n")
    newlines = np.flatnonzero(is_newline)
    bounds = np.union1d(newlines, words.text_offsets)
    line_ids = dictionary_encode(
        words.data[~is_newline], bounds - np.searchsorted(newlines, bounds)
    )
    line_chars = np.diff(char_prefix_sums[np.searchsorted(words.starts, bounds)])
    text_idx = np.searchsorted(words.text_offsets, bounds[:-1], "right") - 1
    is_duplicate = line_chars > 0
    is_duplicate[
        np.unique(text_idx * len(line_ids) + line_ids, return_index=True)[1]
    ] = False
    first_lines = np.searchsorted(bounds, words.text_offsets)
    per_line = {
        "n_lines": line_chars > 0,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": line_chars * is_duplicate,
    }
    return {
        name: np.diff(lengths_to_offsets(values)[first_lines])
        for name, values in per_line.items()
    }


def _compute_metrics(
    lengths: Sequence[int], result: pa.StructType, texts: pa.Array
) -> pa.Array:
    words = split_on_whitespace(texts)
    char_prefix_sums = lengths_to_offsets(words.code_points)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    symbol_positions = np.flatnonzero(is_symbol[words.data])
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_prefix_sums[words.word_offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        **_count_duplicate_lines(words, char_prefix_sums),
    }
    for length, all_starts, repeat_starts in _find_duplicate_ngrams(
        words, max([WINDOW_WORDS, *lengths])
    ):
        if length == WINDOW_WORDS:
            word_prefix_sums = np.arange(len(char_prefix_sums))
            metrics["n_repeat_words"] = _ngram_coverage(
                words, all_starts, length, word_prefix_sums
            )
        if length in lengths:
            metrics[_ngram_column(length)] = _ngram_coverage(
                words, repeat_starts, length, char_prefix_sums
            )
    return pa.StructArray.from_arrays(
        [metrics[name] for name in result.names], result.names
    )


def repetition_metrics(
    text: Column, lengths: Sequence[int] = tuple(MAX_DUP_NGRAM_PERCENTS)
) -> Column:
    """Return a struct of repetition metrics for a non-null text column.

    Characters are counted as code points within words. ``n_words``, ``word_chars`` and
    ``n_symbols`` count words, characters and ``SYMBOLS``. ``n_lines`` counts newline-delimited
    lines that contain a word, ``n_dup_lines`` those byte-identical to an earlier line, and
    ``dup_line_chars`` the characters in those duplicates. ``n_repeat_words`` counts words in any
    three-word window that occurs more than once, including its first occurrence. For each n in
    ``lengths``, ``dup_<n>gram_chars`` counts characters in repeated n-grams, excluding the first
    occurrence. Overlaps count once, and n-grams are compared by 64-bit hash.
    """
    names = [*_BASE_COUNT_COLUMNS, *_LINE_COUNT_COLUMNS, *map(_ngram_column, lengths)]
    result = pa.struct(dict.fromkeys(names, pa.int64()))
    return apply_arrow_udf(text, partial(_compute_metrics, lengths, result), result)


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``faults`` (the failed rule names) to the metric columns."""
    base_checks = rules.base_faults()
    fault_names = (
        when(failed, name)
        for name, failed in (base_checks | rules.coverage_faults()).items()
    )
    faults = array_compact(array(*fault_names))
    base_failed = greatest(*base_checks.values())
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": size(faults) == 0, "faults": faults}
    )


def _evaluate_documents(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    metrics = repetition_metrics(sanitized_text(), sorted(rules.ngram_percents))
    # Expand the struct with a generator so that filtering on the result does not rerun the UDF.
    return apply_quality_rules(
        docs.select(passthrough_col, inline(array(metrics))), rules
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``repetition_metrics`` and the ``apply_quality_rules`` result per row.

    A text that is null or has no words gets all-zero metrics and fails as too short. A text exactly
    at a threshold passes. Rows are evaluated independently, so null and duplicate ids pass through.
    """
    return _evaluate_documents(docs, col("doc_id"), rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    return (
        _evaluate_documents(docs, struct("*").alias("row"), rules)
        .filter("kept")
        .select("row.*")
    )
