"""Language identification for texts that may mix languages.

A word's script determines its candidate languages. These are scored by the word's character
n-grams, and Viterbi decoding with a language switch penalty labels spans of words. Training counts
n-grams in all labelled rows and shuffles only the counts; inference requires no shuffle.

A language's weights depend only on its own training text, regardless of the number of languages.
Weights are stored per script, in blocks of a few languages. The driver holds one block at a time,
and a task loads only the blocks for the scripts in its input, at most 384 KiB per language.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from corpus_stats.llm.batches import (
    CHUNK_BYTES,
    byte_lengths,
    limit_arrow_batch_size,
    apply_arrow_udf,
    lengths_to_offsets,
    release_memory,
    slice_by_size,
)
from corpus_stats.llm.corpus import materialize_parquet, sanitized_text
from corpus_stats.llm.scripts import (
    NUM_FEATURES,
    MAX_NGRAM_LENGTH,
    TokenizedTexts,
    extract_ngrams_by_script,
    script_table,
    split_words,
)
from corpus_stats.llm.viterbi import decode_best_spans

UNDETERMINED = "und"
SWITCH_PENALTY = 25.0
MIN_FIT = 0.3

# Exceeds the number of real (language, script) pairs, so a column with more is not a language label.
MAX_WRITTEN_LANGUAGES = 20_000

# An n-gram's weight is log(1 + _TRUST * rate / mean rate), quantized to sixteenths of a nat.
_TRUST = 20
_STEPS_PER_NAT = 16
_FAMILIAR_WEIGHT = round(_STEPS_PER_NAT * np.log1p(_TRUST))
_SCORE_PER_NAT = _STEPS_PER_NAT * MAX_NGRAM_LENGTH
_RULED_OUT = -(1 << 29)
# Pseudocount of known n-grams added to every text, so that one unusual word cannot dominate its fit.
_BENEFIT_OF_DOUBT = 8

_MIN_SCRIPT_SHARE = 0.01
_BLOCK_LANGUAGES = 8
_TALLIES_HELD = 32
_SPAN = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LABEL = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN),
        "fit": pa.float64(),
    }
)


class NgramWeights(NamedTuple):
    """Weight matrix with one column per language and one row per used feature. Row 0 is all zeros.

    ``familiar_share`` is, per language, the expected fraction of known maximum-length n-grams in
    unseen text.
    """

    row_of_feature: np.ndarray
    rows: np.ndarray
    familiar_share: np.ndarray


class ScriptBlock(NamedTuple):
    """The indices of a block of ``languages`` that use a ``script``, and their ``NgramWeights``.

    The weights are broadcast as a plain tuple so workers can deserialize them without this package.
    """

    script: int
    languages: list[int]
    weights: Broadcast


class _LanguageScores(NamedTuple):
    """Scores and observed and expected counts of known n-grams, per distinct word and language."""

    scores: np.ndarray
    familiar: np.ndarray
    expected: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained model: languages by descending frequency, weight blocks and a script lookup table."""

    languages: list[str]
    blocks: list[ScriptBlock]
    scripts: np.ndarray

    def _evidence(self, words: TokenizedTexts) -> _LanguageScores:
        shape = len(words.spellings), len(self.languages)
        result = _LanguageScores(
            np.full(shape, _RULED_OUT), *np.zeros((2, *shape), np.float32)
        )
        for script, word_ids, sizes, ngrams in extract_ngrams_by_script(
            words.spellings, self.scripts
        ):
            sum_by_word = partial(
                np.add.reduceat, indices=lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            for block in (block for block in self.blocks if block.script == script):
                weights = NgramWeights(*block.weights.value)
                cells = np.ix_(word_ids, block.languages)
                ngram_weights = weights.rows.take(
                    weights.row_of_feature.take(ngrams), axis=0
                )
                result.scores[cells] = sum_by_word(
                    ngram_weights.sum(axis=0, dtype=np.uint16)
                )
                result.familiar[cells] = sum_by_word(
                    ngram_weights[-1] >= _FAMILIAR_WEIGHT
                )
                result.expected[cells] = sizes[:, None] * weights.familiar_share
        return result

    def label(self, texts: pa.Array, penalty: float = SWITCH_PENALTY) -> pa.Array:
        """Return ``lang``, ``score``, ``spans`` and ``fit`` per text. See ``identify_languages``."""
        words = split_words(texts, self.scripts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        word_stats = self._evidence(words)
        max_scores = word_stats.scores.max(axis=1, keepdims=True)
        scores = np.maximum(word_stats.scores - max_scores, _RULED_OUT).astype(np.int32)
        is_supported = max_scores >= 0
        odds = np.exp(scores / np.float32(_SCORE_PER_NAT))
        probabilities = is_supported * odds / odds.sum(axis=1, keepdims=True)

        sum_by_text = partial(np.bincount, words.text_no, minlength=len(texts))
        word_counts = sum_by_text()
        switch_cost = round(penalty * _SCORE_PER_NAT)
        first_words, labels = decode_best_spans(
            scores, words.spelling_no, word_counts, switch_cost
        )
        span_sizes = np.diff(first_words, append=len(words.starts))
        last_words = first_words + span_sizes - 1
        word_labels = np.repeat(labels, span_sizes)
        fields = [
            lang_names.take(labels),
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
        ]
        spans = pa.LargeListArray.from_arrays(
            np.searchsorted(first_words, lengths_to_offsets(word_counts)),
            pa.StructArray.from_arrays(fields, _SPAN.names),
        )

        num_languages = len(self.languages)
        letter_counts = np.maximum(sum_by_text(words.lengths), 1)
        flat_idx = words.spelling_no * np.int64(num_languages) + word_labels
        support = np.bincount(
            words.text_no * num_languages + word_labels,
            words.lengths * probabilities.take(flat_idx),
            len(texts) * num_languages,
        ).reshape(len(texts), num_languages)
        primary_lang = np.where(word_counts > 0, support.argmax(axis=1), num_languages)
        score = np.minimum(support.max(axis=1) / letter_counts, 1)

        observed, expected = (
            sum_by_text(n.take(flat_idx)) + _BENEFIT_OF_DOUBT for n in word_stats[1:]
        )
        script_coverage = (
            sum_by_text(words.lengths * is_supported.take(words.spelling_no))
            / letter_counts
        )
        fit = script_coverage * np.minimum(observed / expected, 1)
        return pa.StructArray.from_arrays(
            [lang_names.take(primary_lang), score, spans, fit], _LABEL.names
        )


def _count_features(labelled_df: DataFrame) -> DataFrame:
    """Count the occurrences of each n-gram ``feature`` per ``lang`` and ``script``."""
    scripts = script_table()

    def count_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
            words = split_words(texts[chunk], scripts)
            word_counts = np.bincount(words.spelling_no)
            for script, word_ids, sizes, ngrams in extract_ngrams_by_script(
                words.spellings, scripts
            ):
                occurrences = np.tile(
                    np.repeat(word_counts[word_ids], sizes), MAX_NGRAM_LENGTH
                )
                yield script, np.bincount(ngrams.ravel(), occurrences, NUM_FEATURES)

    def to_record_batch(key: tuple[str, int], counts: np.ndarray) -> pa.RecordBatch:
        features = np.flatnonzero(counts)
        columns = [
            *(pa.repeat(part, len(features)) for part in key),
            features,
            counts[features].astype(int),
        ]
        return pa.record_batch(columns, ["lang", "script", "feature", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for script, counts in count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    totals[lang, script] += counts
                    if len(totals) > _TALLIES_HELD:
                        yield to_record_batch(*totals.popitem())
        yield from (to_record_batch(*item) for item in totals.items())
        release_memory()

    limit_arrow_batch_size(labelled_df.sparkSession)
    partial_counts = labelled_df.mapInArrow(
        count_partition, "lang STRING, script BIGINT, feature BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("script", "lang", "feature").agg(
        F.sum("count").alias("count")
    )


def _compute_weights(
    counts: DataFrame, script: int, totals: dict[str, int]
) -> NgramWeights:
    """Compute one block's weights. ``totals`` maps its languages to n-gram counts over all scripts."""
    lang_index = array_position(lit(list(totals)), col("lang")) - 1
    block_counts = counts.filter((col("script") == script) & col("lang").isin(*totals))
    table = block_counts.select(
        lang_index.cast("byte"), col("feature").cast("int"), "count"
    ).toArrow()
    column, feature, count = (values.to_numpy() for values in table.columns)
    rate = count / np.array(list(totals.values()))[column]
    weight = np.rint(_STEPS_PER_NAT * np.log1p(_TRUST * NUM_FEATURES * rate))

    row_of_feature = np.zeros(NUM_FEATURES, np.int32)
    used_features = np.unique(feature[weight > 0])
    row_of_feature[used_features] = 1 + np.arange(len(used_features))
    rows = np.zeros((1 + len(used_features), len(totals)), np.uint8)
    rows[row_of_feature[feature], column] = weight
    # Good-Turing estimate (Good, 1953): n-grams seen once approximate the rate of unseen ones. Nearly
    # all rare n-grams have the maximum length, which makes up only 1 / MAX_NGRAM_LENGTH of the counts.
    is_rare = (count == 1) | (weight < _FAMILIAR_WEIGHT)
    rare_fraction = np.bincount(column, count * is_rare) / np.bincount(column, count)
    return NgramWeights(
        row_of_feature, rows, np.maximum(1 - MAX_NGRAM_LENGTH * rare_fraction, 0)
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang`` and a ``text`` that contains letters.

    If there are no such rows, the model labels every text ``und`` with score 0.
    Raises ``ValueError`` if there are more than ``MAX_WRITTEN_LANGUAGES`` (language, script) pairs.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    sort_keys = ["script", "lang", "feature"]
    counts = (
        _count_features(labelled_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    counts = materialize_parquet(counts, "ngram-counts")
    pair_totals = (
        counts.groupBy("script", "lang")
        .sum("count")
        .limit(MAX_WRITTEN_LANGUAGES + 1)
        .collect()
    )
    if len(pair_totals) > MAX_WRITTEN_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_WRITTEN_LANGUAGES} values, counted once per script"
        )

    totals = Counter()
    langs_by_script = defaultdict(list)
    for _, lang, ngram_count in pair_totals:
        totals[lang] += ngram_count
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    lang_ids = {lang: index for index, lang in enumerate(languages)}
    for script, lang, ngram_count in sorted(
        pair_totals, key=lambda row: lang_ids[row.lang]
    ):
        if ngram_count >= _MIN_SCRIPT_SHARE * totals[lang]:
            langs_by_script[script].append(lang)

    blocks = []
    broadcast = docs.sparkSession.sparkContext.broadcast
    for script, script_langs in langs_by_script.items():
        for start in range(0, len(script_langs), _BLOCK_LANGUAGES):
            block_langs = script_langs[start : start + _BLOCK_LANGUAGES]
            weights = tuple(
                _compute_weights(
                    counts, script, {lang: totals[lang] for lang in block_langs}
                )
            )
            blocks.append(
                ScriptBlock(
                    script, [lang_ids[lang] for lang in block_langs], broadcast(weights)
                )
            )
    return LanguageModel(languages or [UNDETERMINED], blocks, script_table())


def _predict_language(model: LanguageModel, switch_penalty: float) -> Column:
    chunk_bytes = min(CHUNK_BYTES, 16 * CHUNK_BYTES // len(model.languages))
    label_fn = partial(model.label, penalty=switch_penalty)
    return apply_arrow_udf(sanitized_text(), label_fn, _LABEL, chunk_bytes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, primary ``lang``, ``score``, ``spans`` (lang, start, end) and ``fit`` per row.

    ``score`` (0 to 1) is the fraction of letters in spans of the primary language, with each word
    weighted by its probability of being in that language. Similar languages lower the score but not
    the fit. ``fit`` (0 to 1) is the fraction of letters in a supported script, multiplied by the
    ratio of observed to expected known 4-grams for the spans' languages.

    Span offsets are in code points, end exclusive. Null texts and texts without letters get ``und``
    with zero score and fit. Ties resolve to the more frequent language, so a text in unsupported
    scripts gets the most frequent one, with zero score and fit. Null and duplicate ids pass through.
    """
    labelled_df = docs.select(
        "doc_id", _predict_language(model, switch_penalty).alias("label")
    )
    return labelled_df.select("doc_id", "label.*")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT
) -> DataFrame:
    """Keep rows whose ``fit`` to the trained languages is at least ``min_fit``, with all columns.

    A text may be in any trained language or a mix of them. Null texts, texts without letters,
    unsupported scripts and random strings of letters are dropped. If the model has no trained
    languages, every text that contains a letter is kept.
    """
    if not model.blocks:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(_predict_language(model, SWITCH_PENALTY)["fit"] >= min_fit)
