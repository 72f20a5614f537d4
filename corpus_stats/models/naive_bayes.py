"""Multinomial naive Bayes classifier that predicts book genres from the full vocabulary."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_distinct,
    ln,
    log1p,
    posexplode_outer,
    struct,
    transform,
    when,
)

from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.sources.filesystem import escape_glob, validate_output_path
from corpus_stats.sources.tables import write_table

# Scores are compared at this precision so that floating-point noise never decides a prediction.
SCORE_DECIMALS = 6

_GENRES_SCHEMA = "genre STRING, log_prior DOUBLE, log_unseen DOUBLE"
_WORDS_SCHEMA = "word STRING, genre STRING, total_count BIGINT"


def _genre_sort_key(genre: Column, gain: Column | float = 0.0) -> Column:
    """Return a book's score for a genre as a struct that sorts the predicted genre first."""
    score = genre.log_prior + col("known_tokens") * genre.log_unseen + gain
    rank = (-F.round(score, SCORE_DECIMALS)).alias("rank")
    return struct(rank, genre.genre.alias("predicted_genre"), score.alias("log_score"))


@dataclass(frozen=True)
class GenreModel:
    """Sparse model with add-one smoothing: ``words`` has only the (word, genre) pairs seen in training.

    ``log_unseen`` in ``genres`` is ln P(word | genre) for a vocabulary word not seen in that genre.
    """

    genres: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, book_words: DataFrame, books: DataFrame) -> Self:
        """Train on ``total_count`` per book and word, using the books with a non-null ``genre``."""
        labels = books.filter(col("genre").isNotNull()).select("book_id", "genre")
        labelled = LookupTable(labels, "book_id").join(book_words)
        token_count = F.sum("total_count").alias("total_count")
        words = materialize(labelled.groupBy("word", "genre").agg(token_count))
        book_totals = labelled.groupBy("book_id", "genre").agg(token_count)
        genres = materialize(
            book_totals.groupBy("genre").agg(token_count, F.count("*").alias("books"))
        )
        vocabulary_size = words.agg(count_distinct("word")).scalar()
        num_training_books = genres.agg(F.sum("books")).scalar()
        return cls(
            genres.select(
                "genre",
                ln(col("books") / num_training_books).alias("log_prior"),
                (-ln(col("total_count") + vocabulary_size)).alias("log_unseen"),
            ),
            words,
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        validate_output_path(self.genres.sparkSession, path)
        write_table(self.words, f"{path}/words")
        write_table(self.genres, f"{path}/genres")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            spark.read.schema(_GENRES_SCHEMA).parquet(f"{escape_glob(path)}/genres"),
            spark.read.schema(_WORDS_SCHEMA).parquet(f"{escape_glob(path)}/words"),
        )

    def _fallbacks(self) -> Column:
        """Return the genres that can be predicted for a book without sharing any word with it.

        Among genres with the same prior, these are the ones with the fewest tokens and the first
        by name. B training books yield fewer than sqrt(2B) distinct priors, regardless of the
        number of genres.
        """
        prior_window = Window.partitionBy("log_prior")
        log_unseen = col("log_unseen")
        is_near_max = (
            log_unseen >= F.max(log_unseen).over(prior_window) - 2 * 10**-SCORE_DECIMALS
        )
        is_candidate = is_near_max | (col("genre") == F.min("genre").over(prior_window))
        deduplicated = self.genres.groupBy("log_prior", log_unseen).agg(
            F.min("genre").alias("genre")
        )
        candidates = deduplicated.withColumn("can_win", is_candidate).filter("can_win")
        return candidates.agg(
            collect_list(struct("genre", "log_prior", log_unseen))
        ).scalar()

    def predict(self, book_words: DataFrame) -> DataFrame:
        """Return each book's ``predicted_genre`` and ``log_score``, ignoring out-of-vocabulary words.

        A book is scored only against the genres it shares a word with, plus a few fallback genres.
        """
        # Each known token contributes log_unseen; pairs seen in training add ln(1 + count) on top.
        gain = struct("genre", log1p("total_count").alias("gain"))
        gain_lookup = LookupTable(
            self.words.groupBy("word").agg(collect_list(gain).alias("gains")), "word"
        )
        count = col("total_count")
        book_genre_gains = materialize(
            gain_lookup.join(book_words, "left")
            .select("book_id", count, posexplode_outer("gains").alias("pos", "pair"))
            .groupBy("book_id", "pair.genre")
            .agg(
                F.sum(count * col("pair.gain")).alias("gain"),
                F.sum(when(col("pos") == 0, count).otherwise(0)).alias("known_tokens"),
            )
            .withColumn(
                "known_tokens",
                F.sum("known_tokens").over(Window.partitionBy("book_id")),
            )
        )
        genre_params = struct("genre", "log_prior", "log_unseen")
        matched = LookupTable(self.genres, "genre").join(book_genre_gains)
        books = book_genre_gains.select("book_id", "known_tokens").distinct()
        best_fallback = array_min(
            transform("fallbacks", lambda genre: _genre_sort_key(genre))
        )
        scores = matched.select(
            "book_id", _genre_sort_key(genre_params, col("gain")).alias("score")
        ).union(
            books.withColumn("fallbacks", self._fallbacks()).select(
                "book_id", best_fallback
            )
        )
        predictions = (
            scores.groupBy("book_id").agg(F.min("score").alias("best")).dropna()
        )
        return predictions.select("book_id", "best.predicted_genre", "best.log_score")
