"""Queries that run each operator on its full input table, as functions of (spark, data_dir).

The results are compact reports: large values such as texts and token ids are replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from corpus_stats.llm.alignment import align_documents, score_links
from corpus_stats.llm.bpe import ByteBpe, encode_documents
from corpus_stats.llm.corpus import read_documents, read_input, sanitized_text
from corpus_stats.llm.decontamination import Contamination, find_contamination
from corpus_stats.llm.exact_duplicates import DigestIndex, find_exact_duplicates
from corpus_stats.llm.identifiers import IDENTIFIER_KINDS
from corpus_stats.llm.language import identify_languages, train_language_model
from corpus_stats.llm.near_duplicates import find_near_duplicates
from corpus_stats.llm.periodicity import find_periodic_runs
from corpus_stats.llm.personal_data import find_personal_data
from corpus_stats.llm.quality import assess_quality
from corpus_stats.llm.repeated_passages import remove_repeated_passages
from corpus_stats.llm.secret_scan import SECRET_KINDS, find_secrets
from corpus_stats.llm.sharding import SHARD_BYTES, read_directory, write_shards
from corpus_stats.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from corpus_stats.llm.vocabularies import load_vocabulary
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.plans.lookup import LookupTable

SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: list[str]
) -> list[Column]:
    """Return per-kind counts and a digest of ``base_spans``, then all ``spans`` as a string."""

    def count_kind(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as repeats of 100+ bytes, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linked by 75% five-word shingle overlap."""
    clusters = find_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
        "fit",
    )


def hash_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    path = output or new_scratch_path(spark, "shards")
    sharded = write_shards(read_input(spark, data_dir, "documents"), path, max_bytes)
    shards = read_directory(spark, path).withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    n_bytes = octet_length(sanitized_text()).cast("long").alias("n_bytes")
    assignments = LookupTable(shards, "shard", frequency="shard_docs").join(
        sharded.select("doc_id", n_bytes, "shard")
    )
    return assignments.select("doc_id", "n_bytes", *shards.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document. The counts and digest cover only unencoded secrets."""
    findings = col("findings")
    plaintext_findings = F.filter(findings, lambda finding: size(finding.layers) == 0)
    scanned = find_secrets(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *_span_report_columns(findings, plaintext_findings, SECRET_KINDS),
        "complete",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``SITE_RULES``, falling back to trees trained on rule-labelled URLs."""
    pages = read_input(spark, data_dir, "pages")
    return classify_urls(
        pages, SITE_RULES, train_url_model(label_by_rules(pages, SITE_RULES))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data in each document. Per-kind counts and the digest cover only seeds."""

    def add_sort_key(span: Column) -> Column:
        kind_no = array_position(lit(IDENTIFIER_KINDS), span.kind).alias("kind_no")
        return struct(
            kind_no, *(span[name].alias(name) for name in ("start", "end", "kind"))
        )

    all_spans = concat(
        transform("seeds", add_sort_key), transform("discovered", add_sort_key)
    )
    return find_personal_data(read_documents(spark, data_dir)).documents.select(
        "doc_id",
        *_span_report_columns(sort_array(all_spans), col("seeds"), IDENTIFIER_KINDS),
        size("discovered").cast("long").alias("n_discovered"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(ranks_file)
    return encode_documents(
        read_documents(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each document to the copy kept by deduplication. ``output`` is the digest index path."""
    index = DigestIndex(spark, output) if output else None
    return find_exact_duplicates(read_documents(spark, data_dir), index).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match.

    Ties are broken by the smallest item id. Generic items are only counted.
    """
    items = read_input(spark, data_dir, "benchmark")
    closest = get("matches", 0)
    return find_contamination(read_documents(spark, data_dir), items).select(
        "doc_id",
        closest.isNotNull().alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        closest["item_id"].alias("item_id"),
        closest["distance"].alias("distance"),
        "n_generic",
    )


def benchmark_item_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents containing each benchmark item, and flag possible chance matches."""
    items = read_input(spark, data_dir, "benchmark")
    return Contamination(read_documents(spark, data_dir), items).by_item()


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, pass/fail result, failed rules and duplicate coverage."""
    assessed = assess_quality(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    faults = array_join("faults", ",").alias("faults")
    return assessed.select(
        *leading_cols, faults, *assessed.drop(*leading_cols, "faults").columns
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, its most repeated run, and two digests.

    Ties go to the first run. One digest covers a ``start,length,period`` line per run; the other
    covers the remaining words, joined by single spaces.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    def format_run(run: Column) -> Column:
        return concat(concat_ws(",", run.start, run.length, run.period), lit("\n"))

    most_repeated_run = aggregate("runs", get("runs", 0), max_by_repeats)
    single_spaced = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    docs_with_runs = find_periodic_runs(docs).withColumn("strongest", most_repeated_run)
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2(single_spaced, 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and score how common its links are."""
    vocabularies = (
        load_vocabulary(name, tokenizer_dir) for name in ALIGNED_VOCABULARIES
    )
    alignments = align_documents(read_documents(spark, data_dir), *vocabularies).select(
        "doc_id",
        "n_a",
        "n_b",
        size("cuts").cast("long").alias("n_groups"),
        size("links").cast("long").alias("n_links"),
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "links",
    )
    scored = score_links(alignments)
    return scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")
