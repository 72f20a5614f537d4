"""Two-Poisson mixture model per word: a background rate and a higher rate in topical paragraphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from corpus_stats.operators.counting import term_counts

INITIAL_MIXTURE_WEIGHT = 0.1
MIN_RATE = 1e-9


def _term_frequency_histograms(paragraphs: DataFrame, min_paragraphs: int) -> DataFrame:
    """Build each word's histogram ``bars``: the number of ``paragraphs`` per ``tf``, including zero."""
    zero_count = paragraphs.agg(count("*")).scalar() - col("doc_count")
    zero_bin = struct(lit(0).cast("long").alias("tf"), zero_count.alias("paragraphs"))
    return (
        term_counts(paragraphs)
        .groupBy("word", "tf")
        .agg(count("*").alias("paragraphs"))
        .groupBy("word")
        .agg(
            F.sum("paragraphs").alias("doc_count"),
            collect_list(struct("tf", "paragraphs")).alias("bars"),
        )
        .filter(col("doc_count") >= min_paragraphs)
        .select("word", array_prepend(sort_array("bars"), zero_bin).alias("bars"))
    )


def fit_count_mixtures(
    paragraphs: DataFrame, min_paragraphs: int = 20, iterations: int = 20
) -> DataFrame:
    """Estimate each common word's ``share`` of topical paragraphs, ``base_rate`` and ``burst_rate``.

    Expectation-maximization needs only the histogram of a word's counts, which has fewer than
    sqrt(2n) bins for n occurrences. All iterations therefore run after a single pass over the text.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx = pc.list_parent_indices(batch["bars"]).to_numpy()
            offsets = np.flatnonzero(np.diff(word_idx, prepend=-1))
            tf, bin_counts = (
                field.to_numpy() for field in batch["bars"].flatten().flatten()
            )
            paragraph_count, doc_count, total_count = np.add.reduceat(
                [bin_counts, bin_counts * (tf > 0), bin_counts * tf], offsets, axis=1
            )
            # The first row is the topical component and the second the background.
            weights = np.outer(
                [INITIAL_MIXTURE_WEIGHT, 1 - INITIAL_MIXTURE_WEIGHT],
                np.ones(len(offsets)),
            )
            rates = np.array(
                [total_count / doc_count, total_count / (2 * paragraph_count)]
            )
            for _ in range(iterations):
                # Work in log space, since Poisson probabilities underflow for counts in the hundreds.
                log_joint = (np.log(weights) - rates)[:, word_idx] + tf * np.log(rates)[
                    :, word_idx
                ]
                expected_counts = bin_counts * np.exp(
                    log_joint - np.logaddexp(*log_joint)
                )
                component_sizes = np.add.reduceat(
                    expected_counts, offsets, axis=1
                ).clip(np.finfo(float).tiny)
                weights = component_sizes / paragraph_count
                rates = (
                    np.add.reduceat(expected_counts * tf, offsets, axis=1)
                    / component_sizes
                ).clip(MIN_RATE)
            params = {
                "share": weights[0],
                "base_rate": rates[1],
                "burst_rate": rates[0],
            }
            yield pa.record_batch({"word": batch["word"], **params})

    schema = "word STRING, share DOUBLE, base_rate DOUBLE, burst_rate DOUBLE"
    return _term_frequency_histograms(paragraphs, min_paragraphs).mapInArrow(
        fit_batches, schema
    )
