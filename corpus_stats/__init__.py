"""Per-word statistics for large text corpora on Apache Spark.

For each word, the library reports the number of paragraphs that contain it and the sum, sum of
squares, mean and population variance of its count in those paragraphs. The first three are additive
across any partitioning of the text, so results can be stored, merged, updated and streamed exactly.
"""

import sys

from pyspark import cloudpickle

from corpus_stats.operators.counting import document_word_stats, term_counts, word_stats
from corpus_stats.operators.summaries import merge_summaries

__all__ = ["document_word_stats", "merge_summaries", "term_counts", "word_stats"]

# Pickle task code by value so executors need only this package's dependencies, not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
