"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so an executor failure
recomputes at most part of one stage. All stages except the last preserve the input schema.

Every stage handles nulls in any column, duplicate rows, extra columns and empty input. When rows
with the same ID and text are deduplicated, the one whose other columns sort first as JSON is kept.
Dropped row counts are logged per stage, with a warning if more than half of the rows are dropped.
"""

import argparse
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from corpus_stats.llm.bpe import ByteBpe, encode_documents
from corpus_stats.llm.corpus import read_input, materialize_parquet
from corpus_stats.llm.decontamination import drop_contaminated
from corpus_stats.llm.exact_duplicates import drop_exact_duplicates
from corpus_stats.llm.language import filter_known_languages, train_language_model
from corpus_stats.llm.near_duplicates import drop_near_duplicates
from corpus_stats.session import build_session
from corpus_stats.sources.filesystem import validate_output_path
from corpus_stats.sources.tables import repartition_if_needed, write_table

_log = logging.getLogger(__name__)


class StageReport(NamedTuple):
    """Input and dropped row counts for a pipeline stage."""

    stage: str
    rows: int
    dropped: int


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language learned from ``docs``, or a mix of those languages.

    The 0.3 score threshold rejects null text, text without letters, unknown scripts and gibberish.
    """
    return filter_known_languages(docs, train_language_model(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Texts without words are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null texts are retained.

    Items such as ``A`` that match many documents by chance are logged and ignored.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with SHA-256 hashes of the IDs and the decoded text."""
    return encode_documents(docs, ByteBpe.from_file(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_stages(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[StageReport]]:
    """Run all ``STAGES`` on the ``documents`` table and return the result and per-stage reports."""
    docs = read_input(spark, sf_dir, "documents")
    reports = []
    row_count = docs.count()
    for name, stage in STAGES:
        docs = materialize_parquet(
            stage(spark, repartition_if_needed(docs), sf_dir), name
        )
        reports.append(report := StageReport(name, row_count, row_count - docs.count()))
        level = logging.WARNING if 2 * report.dropped > row_count else logging.INFO
        _log.log(level, "%s dropped %d of %d rows", name, report.dropped, row_count)
        row_count -= report.dropped
    return docs, reports


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final result."""
    return run_stages(spark, sf_dir)[0]


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    validate_output_path(spark, args.output)
    write_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
