"""Detect personal data (PII) by bootstrapping context patterns from known seed identifiers.

A single pass extracts mentions of seeds and other identifier-like tokens. These form a bipartite
graph of distinct identifiers and the word patterns around them. As in Snowball (Agichtein and
Gravano, 2000), a pattern is trusted when most of its identifiers are of one kind, and an identifier
is trusted when it usually occurs in a trusted pattern. The two are scored alternately until
convergence.
"""

from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from corpus_stats.llm.batches import apply_arrow_udf
from corpus_stats.llm.corpus import materialize_parquet, sanitized_text
from corpus_stats.llm.identifiers import find_mentions
from corpus_stats.plans.lookup import LookupTable

MIN_CONFIDENCE = 0.6

# Negative pseudo-count added to every pattern, so that a few seeds are not enough to trust it.
_PRIOR_MISSES = 2

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "instance": pa.binary(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


class PersonalDataResult(NamedTuple):
    """The spans per document, and the trusted ``patterns`` with their kind and confidence.

    ``converged`` is true if the last of the ``iterations`` found no new identifiers, in which case
    further iterations would not either.
    """

    documents: DataFrame
    patterns: DataFrame
    iterations: int
    converged: bool


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Build one edge per (identifier, pattern) pair.

    An edge is ``usual`` if at least half of the identifier's mentions have that pattern.
    """
    instances = mentions.groupBy("instance").agg(
        F.count("*").alias("mentions"), F.min("kind").alias("seed_kind")
    )
    occurrences = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = LookupTable(instances, "instance", frequency="mentions").join(
        occurrences.groupBy("instance", "pattern").count()
    )
    is_usual = (2 * col("count") >= col("mentions")).alias("usual")
    return materialize_parquet(
        edges.select("instance", "pattern", "seed_kind", is_usual), "pattern-graph"
    )


def _score_patterns(edges: DataFrame, discovered: LookupTable) -> DataFrame:
    """Score each pattern as its top kind's total confidence over its smoothed identifier count."""
    confidence = when(col("seed_kind").isNotNull(), 1.0).otherwise(col("confidence"))
    # Decimal sums are order-independent, so the results do not depend on partitioning.
    support = F.sum(confidence.cast("decimal(7, 6)")).cast("double").alias("support")
    best = F.max(struct("support", "kind"))
    return (
        discovered.join(edges, "left")
        .groupBy("pattern", coalesce("seed_kind", "kind").alias("kind"))
        .agg(F.count("*").alias("instances"), support)
        .groupBy("pattern")
        .agg(
            best["kind"].alias("kind"),
            (best["support"] / (F.sum("instances") + _PRIOR_MISSES)).alias(
                "confidence"
            ),
            F.sum("instances").alias("instances"),
        )
    )


def _bootstrap_identifiers(
    edges: DataFrame, min_confidence: float, max_iterations: int | None
) -> tuple[LookupTable, DataFrame, int, bool]:
    """Return the discovered identifiers, trusted patterns, iteration count and convergence flag.

    An identifier keeps the kind and confidence it had when first discovered. It therefore cannot
    reinforce its own score, and an iteration that adds no identifier leaves all scores unchanged.
    """
    candidate_edges = edges.filter("usual AND seed_kind IS NULL")
    n_discovered = 0
    template = candidate_edges.selectExpr(
        "instance", "0 AS age", "0D AS confidence", "seed_kind AS kind"
    )
    discovered = LookupTable(template.limit(0), "instance")
    best = F.max(struct("age", "confidence", "kind")).alias("best")
    for iteration in count(1):
        scored = _score_patterns(edges, discovered).filter(
            col("confidence") >= min_confidence
        )
        trusted_patterns = LookupTable(scored, "pattern", frequency="instances")
        proposed = trusted_patterns.join(candidate_edges).withColumn(
            "age", lit(-iteration)
        )
        merged = discovered.table.union(proposed.select(discovered.table.columns))
        earliest = merged.groupBy("instance").agg(best).select("instance", "best.*")
        discovered = LookupTable(earliest, "instance", measures={"n": F.count("*")})
        converged = discovered.measured["n"] == n_discovered
        n_discovered = discovered.measured["n"]
        if converged or iteration == max_iterations:
            return discovered, trusted_patterns.table, iteration, converged


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_iterations: int | None = None,
) -> PersonalDataResult:
    """Return ``doc_id``, ``seeds`` and ``discovered`` spans per row, plus the learned patterns.

    Seeds are email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers, sorted in that order and then by start. Each span has a ``kind``, a
    ``start`` and an exclusive ``end`` in code points; discovered spans also have a ``confidence``.
    Every mention of a discovered identifier is reported. Short numbers are scored like any other
    token, and their many unrelated occurrences keep them from being flagged. Scoring runs until
    convergence or ``max_iterations``. Confidence decays with each hop from the seeds, which bounds
    semantic drift.

    Support is counted over distinct identifiers, so duplicate texts add none. Ties between kinds go
    to the last one alphabetically. Null and duplicate ids pass through.
    """
    if max_iterations is not None and max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")

    def extract_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_mentions(text) for text in texts.to_pylist()], _MENTIONS_TYPE
        )

    scanned = docs.select(
        "doc_id",
        apply_arrow_udf(sanitized_text(), extract_mentions, _MENTIONS_TYPE).alias(
            "mentions"
        ),
    )
    scanned = materialize_parquet(
        scanned.withColumn("row_no", monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row_no", inline("mentions"))
    identifiers, *result_fields = _bootstrap_identifiers(
        _build_pattern_graph(mentions), min_confidence, max_iterations
    )

    span = struct("start", "end", "kind", "confidence")
    discovered_spans = (
        identifiers.join(mentions.drop("kind"))
        .groupBy("row_no")
        .agg(sort_array(collect_list(span)).alias("discovered"))
    )
    seeds = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda seed: struct(
            *(seed[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    documents = scanned.join(discovered_spans, "row_no", "left").select(
        "doc_id",
        seeds.alias("seeds"),
        coalesce("discovered", array()).alias("discovered"),
    )
    return PersonalDataResult(documents, *result_fields)
