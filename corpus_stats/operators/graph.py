"""Graph algorithms on the word adjacency graph, where an edge connects two adjacent words."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from corpus_stats.operators.associations import count_cooccurrences, with_word_values
from corpus_stats.operators.counting import word_totals
from corpus_stats.operators.word_pairs import CooccurrenceCounts, unpack_pairs
from corpus_stats.plans.components import component_stars
from corpus_stats.plans.lineage import cached, materialize, materialize_with_metrics
from corpus_stats.plans.lookup import LookupTable
from corpus_stats.plans.packing import pack, positions_by_part, unpack
from corpus_stats.plans.placement import count_parts, every_part, meet, place

EDGES_PER_TILE = 1 << 23

_ITERATIONS_PER_CHECKPOINT = 5


def _tile_count(num_parts: int | np.ndarray) -> int | np.ndarray:
    """Return the number of tiles for ``num_parts`` vertex partitions.

    Edges between partitions ``low <= high`` belong to tile ``_tile_count(high) + low``.
    """
    return num_parts * (num_parts + 1) // 2


def _partition_edges_into_tiles(edges: DataFrame, num_parts: int) -> DataFrame:
    """Partition edges by tile.

    Endpoints are stored as local indices into the tile's ``lower`` and ``higher`` vertex partitions.
    """
    num_tiles = _tile_count(num_parts)

    def split_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for src, dst, weights in unpack_pairs(batches):
            endpoints = np.where(
                src % num_parts <= dst % num_parts, [src, dst], [dst, src]
            )
            (lower_idx, higher_idx), (low_part, high_part) = np.divmod(
                endpoints, num_parts
            )
            indices_by_tile = positions_by_part(
                _tile_count(high_part) + low_part, num_tiles
            )
            arrays = lower_idx.astype(np.uint32), higher_idx.astype(np.uint32), weights
            packed = (
                [pack(array[indices]) for indices in indices_by_tile]
                for array in arrays
            )
            columns = [np.arange(num_tiles, dtype=np.int32), *packed]
            yield pa.record_batch(columns, ["tile", "lower", "higher", "weights"])

    chunks = edges.mapInArrow(
        split_by_tile, "tile INT, lower BINARY, higher BINARY, weights BINARY"
    )
    return place(chunks, "tile", num_tiles)


def _compute_contributions(
    tiles: DataFrame, scores: DataFrame, num_parts: int
) -> DataFrame:
    """Compute each tile's PageRank contributions to the vertices in its two partitions."""

    def propagate_scores(chunks: pa.Table, part_scores: pa.Table) -> pa.Table:
        part_scores = part_scores.sort_by("part")
        outflows = [unpack(values) for values in part_scores["outflows"]]
        inflows = [np.zeros_like(values) for values in outflows]
        for chunk in zip(chunks["lower"], chunks["higher"], chunks["weights"]):
            lower_idx, higher_idx, weights = (
                unpack(array).astype(np.int64) for array in chunk
            )
            if len(weights):
                np.add.at(inflows[0], lower_idx, outflows[-1][higher_idx] * weights)
                np.add.at(inflows[-1], higher_idx, outflows[0][lower_idx] * weights)
        packed = pa.array(map(pack, inflows), pa.binary())
        return pa.table({"part": part_scores["part"], "inflows": packed})

    tile_expr = "int(greatest(part, other) * (greatest(part, other) + 1) DIV 2) + least(part, other)"
    messages = scores.withColumn("other", every_part(num_parts))
    messages = messages.selectExpr(f"{tile_expr} AS tile", "part", "outflows")
    return meet(
        tiles,
        messages,
        ["tile"],
        _tile_count(num_parts),
        propagate_scores,
        "part INT, inflows BINARY",
    )


def weighted_pagerank(
    paragraphs: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_tile: int = EDGES_PER_TILE,
) -> DataFrame:
    """Return the PageRank ``score`` and weighted degree (``strength``) of each word with an edge.

    Vertices are partitioned, and the edges between two partitions form a cached tile. Each
    iteration shuffles only the packed score arrays. ``links_per_tile`` does not affect the result.
    """
    pairs = CooccurrenceCounts(paragraphs, reach=1)
    edges, metrics = materialize_with_metrics(pairs.packed(), links=F.sum("pairs"))
    target_tiles = count_parts(
        paragraphs.sparkSession, metrics["links"], links_per_tile
    )
    num_parts = round(math.sqrt(2 * target_tiles))
    vertices = pairs.words.withColumn("part", (col("word_no") % num_parts).cast("int"))
    uniform_score = 1 / max(vertices.filter("meetings > 0").count(), 1)

    def pack_strengths(part: pa.Table) -> pa.Table:
        packed = pack(part.sort_by("word_no")["meetings"].to_numpy())
        return pa.table({"part": part["part"][:1], "strengths": [packed]})

    def pack_scores(part: pa.Table, scores: np.ndarray | float) -> pa.Table:
        strengths = unpack(part["strengths"][0])
        scores = np.full(len(strengths), scores)
        outflows = pack(scores / np.maximum(strengths, 1))
        return pa.table(
            {"part": part["part"], "scores": [pack(scores)], "outflows": [outflows]}
        )

    def update_scores(part: pa.Table, contributions: pa.Table) -> pa.Table:
        inflow = sum(map(unpack, contributions["inflows"]))
        return pack_scores(part, (1 - damping) * uniform_score + damping * inflow)

    def attach_words(part: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("word_no")
        scores = unpack(part["scores"][0])
        return pa.table(
            {"word": words["word"], "strength": words["meetings"], "score": scores}
        )

    by_part = place(vertices.drop("word"), "part", num_parts).groupBy("part")
    packed_strengths = by_part.applyInArrow(
        pack_strengths, "part INT, strengths BINARY"
    )
    score_schema = "part INT, scores BINARY, outflows BINARY"
    with cached(_partition_edges_into_tiles(edges, num_parts)) as tiles, cached(
        place(packed_strengths, "part", num_parts)
    ) as vertex_parts:
        scores = vertex_parts.groupBy("part").applyInArrow(
            lambda part: pack_scores(part, uniform_score), score_schema
        )
        for iteration in range(1, iterations + 1):
            scores = meet(
                vertex_parts,
                _compute_contributions(tiles, scores, num_parts),
                ["part"],
                num_parts,
                update_scores,
                score_schema,
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    result_schema = "word STRING, strength BIGINT, score DOUBLE"
    word_scores = meet(
        place(scores, "part", num_parts),
        vertices,
        ["part"],
        num_parts,
        attach_words,
        result_schema,
    )
    return word_scores.filter("strength > 0")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each word's component label (``group_word``) and component size (``group_size``).

    Edges must satisfy ``word_a < word_b``.
    """
    stars = component_stars(edges.select("word_a", "word_b").toDF("low", "high"))
    members = stars.select("high", "low").toDF("word", "group_word")
    sizes = members.groupBy("group_word").agg((count("*") + 1).alias("group_size"))
    members_with_size = LookupTable(sizes, "group_word", frequency="group_size").join(
        members
    )
    roots = sizes.select(col("group_word").alias("word"), "*")
    return roots.unionByName(members_with_size)


def phrase_groups(
    paragraphs: DataFrame, min_count: int = 3, max_count_ratio: int = 10
) -> DataFrame:
    """Group words into connected components of strongly associated adjacent pairs.

    Two words share an edge if they are adjacent at least ``min_count`` times and their combined
    total count is at most ``max_count_ratio`` times their pair count.
    """
    pair_count = col("pair_count")
    pairs = count_cooccurrences(paragraphs, reach=1, min_count=min_count)
    # Each occurrence has at most two neighbours, so rarer words cannot appear in these pairs.
    totals = word_totals(paragraphs).filter(2 * col("total_count") >= min_count)
    is_strong = max_count_ratio * pair_count >= col("total_count_a") + col(
        "total_count_b"
    )
    edges = with_word_values(materialize(pairs), totals, "total_count").filter(
        is_strong
    )
    return connected_components(edges)
