"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are
compared by their 64-byte odd sketches to form candidate clusters. Their texts are fetched from the
corpus with a Bloom filter, and each cluster is split into connected components by exact similarity.

Shared boilerplate puts unrelated documents in the same oversized LSH bucket. Counting the unique
shingles of these documents proves that most cannot match any other, so they skip comparison.

Pages generated from one template form a large, sparsely connected cluster. Such a cluster is
compressed before further comparison: shingles that occur in exactly the same members are merged
into one weighted part.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from corpus_stats.llm.batches import apply_arrow_udf
from corpus_stats.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    filter_kept_documents,
    materialize_parquet,
    sanitized_text,
    join_texts,
)
from corpus_stats.llm.linking import Comparison, link_within_groups
from corpus_stats.llm.minhash import SIGNATURE_TYPE, JaccardSimilarity
from corpus_stats.plans.lookup import LookupTable

TILE_SIZE = 512

# Longer texts occupy multiple slots in a tile, capped at half the tile.
_SHINGLES_PER_PLACE = 512
_PROFILES_PER_PLACE = 4


def _join_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    return join_texts(
        materialize_parquet(nodes.select("*", "first.*"), "wanted-texts"), docs
    )


def _extract_shingles(text: Column, rule: JaccardSimilarity) -> Column:
    return_type = pa.list_(pa.int64())

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view("int64") for hashes in rule.shingle_sets(texts)], return_type
        )

    return apply_arrow_udf(text, compute_shingles, return_type)


def _build_shingle_profiles(
    rule: JaccardSimilarity, tile_size: int, members: DataFrame
) -> tuple[DataFrame, Comparison]:
    """Replace texts with compact profiles that preserve intersection and union sizes within a group.

    A pair's union contains at least one member's shingles plus those unique to the other. Members
    that share too few shingles to reach the threshold even for the smallest such union are pruned.
    """
    shingle_sets = members.select(
        "group", "node", _extract_shingles(col("payload"), rule).alias("shingles")
    )
    node_shingles = materialize_parquet(shingle_sets, "family-shingles").select(
        "group",
        "node",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    parts = (
        node_shingles.groupBy("group", "shingle")
        .agg(count("*").alias("holders"), bit_xor(xxhash64("node")).alias("part"))
        .filter("holders > 1")
        .groupBy("group", "part")
        .agg(count("*").cast("int").alias("weight"), F.min("shingle").alias("shingle"))
    )
    profiles = (
        LookupTable(parts, "group", "shingle")
        .join(node_shingles)
        .groupBy("group", "node", "size")
        .agg(
            expr("collect_list(struct(part, weight)) AS parts"),
            F.sum("weight").alias("shared"),
        )
    )
    profiles = materialize_parquet(profiles, "profiles")
    min_unique = F.min(col("size") - col("shared")).alias("private")
    lower_bounds = profiles.groupBy("group").agg(min_unique, count("*").alias("n"))
    candidates = LookupTable(lower_bounds, "group", frequency="n").join(profiles)
    candidates = candidates.filter(f"100 * shared >= {rule.percent} * (size + private)")
    slots = greatest(
        F.size("parts") / _SHINGLES_PER_PLACE, lit(1 / _PROFILES_PER_PLACE)
    )
    share = least(slots / tile_size, lit(0.5)).alias("share")
    payload = struct("size", "parts.part", "parts.weight").alias("payload")
    return candidates.select("group", "node", share, payload), rule.alike_by_profile


def _find_isolated_nodes(nodes: DataFrame, rule: JaccardSimilarity) -> DataFrame:
    """Return the nodes that have too many unique shingles to match any other input node."""
    size = col("n_shingles")
    return (
        nodes.withColumn("shingle", explode(_extract_shingles(col("text"), rule)))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min(size).alias("size"),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .count()
        .filter(f"100 * (size - count) < {rule.percent} * size")
        .select("node")
    )


def _find_band_candidates(
    nodes: DataFrame, docs: DataFrame, rule: JaccardSimilarity, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that share an LSH band, and one row per node and comparison ``group``."""
    node_bands = nodes.select("node", explode("bands").alias("band"))
    # Near-duplicates share most of their bands, so keep only one band per distinct member set.
    shared_bands = (
        node_bands.groupBy("band")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("members"))
        .filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("band").alias("band"))
    )
    shared_bands = materialize_parquet(shared_bands.drop("members"), "shared-bands")
    is_oversized = col("size") > tile_size
    buckets = LookupTable(
        shared_bands,
        "band",
        frequency="size",
        measures={"crowded": count_if(is_oversized)},
    )
    memberships = (
        buckets.join(node_bands)
        .groupBy("node")
        .agg(
            collect_set(when(~is_oversized, col("band"))).alias("small_bands"),
            collect_set(when(is_oversized, col("band"))).alias("crowded_bands"),
            F.sum("size").alias("degree"),
        )
    )
    candidates = materialize_parquet(
        nodes.drop("bands").join(memberships, "node"), "candidates"
    )
    members = candidates.withColumn("group", explode("small_bands"))
    if buckets.measured["crowded"]:
        oversized_members = candidates.filter(F.size("crowded_bands") > 0)
        isolated_nodes = materialize_parquet(
            _find_isolated_nodes(_join_node_texts(oversized_members, docs), rule),
            "loners",
        )
        oversized_members = oversized_members.join(isolated_nodes, "node", "anti")
        members = members.unionByName(
            oversized_members.withColumn("group", explode("crowded_bands"))
        )
    return candidates, members


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, rule: JaccardSimilarity, tile_size: int
) -> DataFrame:
    def select_payload(
        members: DataFrame, payload_col: str, slots: Column
    ) -> DataFrame:
        share = (slots / tile_size).alias("share")
        return members.select(
            "group", "node", "degree", share, col(payload_col).alias("payload")
        )

    candidates, members = _find_band_candidates(nodes, docs, rule, tile_size)
    stars = link_within_groups(
        select_payload(members, "sketch", lit(1)), rule.alike_by_sketch
    )
    clusters = stars.union(stars.select("component", "component").distinct()).toDF(
        "group", "node"
    )
    cluster_texts = _join_node_texts(clusters.join(candidates, "node"), docs)
    slots = least(ceil(col("n_shingles") / _SHINGLES_PER_PLACE), lit(tile_size / 2))
    build_profiles = partial(_build_shingle_profiles, rule, tile_size)
    return link_within_groups(
        select_payload(cluster_texts, "text", slots), rule.alike_by_text, build_profiles
    )


def find_near_duplicates(
    docs: DataFrame,
    rule: JaccardSimilarity = JaccardSimilarity(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``DOCUMENT_KEY`` per row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    produces one shingle; a null or blank text produces none and never matches. Every match is
    verified on the full shingle sets. The false negative rate for a pair exactly at the threshold
    is about one in a million.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    ``kept``. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and all get the same result. ``tile_size``
    affects only the execution plan.
    """
    signature = apply_arrow_udf(
        sanitized_text(), rule.signatures, SIGNATURE_TYPE
    ).alias("signature")
    signatures_df = docs.select("doc_id", *document_key(), signature)
    signatures_df = materialize_parquet(
        signatures_df.select("doc_id", *DOCUMENT_KEY, "signature.*"), "signatures"
    )
    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    distinct_sets = (
        signatures_df.filter("n_shingles > 0")
        .groupBy(SIGNATURE_TYPE.names)
        .agg(F.min(doc_key).alias("first"), count("*").alias("copies"))
    )
    nodes = materialize_parquet(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )

    node_components = nodes.join(
        _find_connected_components(docs, nodes, rule, tile_size), "node", "left"
    ).select(
        "set_digest",
        "copies",
        "first",
        coalesce("component", "node").alias("component"),
    )
    canonical_docs = node_components.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("size")
    )
    canonical_by_set = LookupTable(canonical_docs, "component", frequency="size").join(
        node_components
    )
    canonical_key = coalesce("keeper", doc_key)
    return (
        LookupTable(
            canonical_by_set.select("set_digest", "copies", "keeper"),
            "set_digest",
            frequency="copies",
        )
        .join(signatures_df, "left")
        .select(
            "doc_id",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == doc_key).alias("kept"),
            *DOCUMENT_KEY,
        )
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` component, keeping all columns.

    Null and blank texts are retained. Among rows with the same id and text, the one whose other
    columns sort first when serialized as JSON is kept.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs, rule))
