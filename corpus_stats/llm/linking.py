"""Connected components of similar nodes within groups of any size, without materializing pairs.

Each task compares one tile of a group as a similarity matrix and emits a spanning forest, so there
are fewer edges than members. A multi-tile group is hash-partitioned twice with different seeds, and
its hub node is replicated to every tile of the first partitioning. This connects a large cluster of
duplicates in linear time. Members still outside the group's main component are called strays. Each
round compares the strays with more tiles, and those that merge into the main component stop being
strays. The final round compares the rest with all other members, so no link is missed.
"""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from corpus_stats.llm.batches import lengths_to_offsets
from corpus_stats.llm.contraction import EDGE_SCHEMA, contract_to_stars
from corpus_stats.llm.corpus import materialize_parquet
from corpus_stats.plans.lookup import LookupTable

Comparison = Callable[[pa.Array], np.ndarray]

# Number of partner tiles per stray tile in the first round, and its growth factor per round.
_FIRST_PARTNERS = 2
_GROWTH = 4


def _spanning_forest(
    alike: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(labels), bool)
    while unvisited.any():
        frontier, reached_labels = unvisited.argmax(keepdims=True), set()
        while len(frontier):
            unvisited[frontier] = False
            reached_labels.update(labels[frontier].tolist())
            frontier = np.flatnonzero(alike[frontier].any(axis=0) & unvisited)
        root = min(reached_labels)
        yield from ((root, label) for label in reached_labels if label != root)


def _links_in_cells(members: DataFrame, alike: Comparison) -> DataFrame:
    """Return edges ``low < high`` that connect the components of similar members in each ``cell``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components, payloads = batch[0].flatten().flatten()
            labels, edges = components.to_numpy(), set()
            for start, end in pairwise(
                lengths_to_offsets(pc.list_value_length(batch[0]).to_numpy())
            ):
                if (labels[start:end] != labels[start]).any():
                    edges.update(
                        _spanning_forest(alike(payloads[start:end]), labels[start:end])
                    )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"low": endpoints[:, 0], "high": endpoints[:, 1]})

    member_list = collect_list(struct("component", "payload")).alias("members")
    cells = members.groupBy("group", "cell").agg(member_list).select("members")
    return cells.mapInArrow(find_edges, EDGE_SCHEMA)


def _assign_tile(num_tiles: Column, deal: int = 0) -> Column:
    return pmod(xxhash64("group", "node", lit(deal)), num_tiles)


def _initial_cells() -> Column:
    num_tiles = col("tiles")
    return (
        when(num_tiles == 1, array(lit(0)))
        .when(col("node") == col("hub"), sequence(lit(0), num_tiles - 1))
        .otherwise(
            array(_assign_tile(num_tiles), num_tiles + _assign_tile(num_tiles, deal=1))
        )
    )


def _unlinked_cells(deal: int) -> Column:
    """Return the tile pairs in which a member is compared, using ``deal`` as the hash seed.

    Tiles form a ring with the stray tiles first. Each stray tile is paired with ``partners`` tiles
    spaced evenly around the ring.
    """
    stray_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    num_partners = col("partners")
    is_main = col("component") == col("main")
    num_tiles = stray_tiles + main_tiles
    tile = when(is_main, stray_tiles + _assign_tile(main_tiles, deal)).otherwise(
        _assign_tile(stray_tiles, deal)
    )
    stride = floor(num_tiles / (num_partners + 1))
    offsets = sequence(stride, stride * num_partners, stride)
    preceding = transform(offsets, lambda offset: pmod(tile - offset, num_tiles))
    incoming = F.filter(preceding, lambda other: other < stray_tiles)
    outgoing = transform(offsets, lambda offset: (tile + offset) % num_tiles)
    # In an exhaustive round, list a main tile's partners directly, as there may be very few of them.
    main_partners = when(
        num_partners == num_tiles - 1, sequence(lit(0), stray_tiles - 1)
    ).otherwise(incoming)
    return transform(
        when(is_main, main_partners).otherwise(array_union(outgoing, incoming)),
        lambda other: array(least(tile, other), greatest(tile, other)),
    )


def _find_disconnected_groups(
    members: DataFrame, stars: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of multi-component groups and the maximum stray tile count of any group."""
    labelled_df = members.join(stars, col("node") == col("high"), "left")
    component = coalesce("low", "node").alias("component")
    labelled_df = materialize_parquet(
        labelled_df.select("group", "node", "share", "payload", component), "tiled"
    )
    main_component = F.max(struct("share", "component"))
    group_stats = (
        labelled_df.groupBy("group", "component")
        .agg(F.sum("share").alias("share"), F.count("*").alias("size"))
        .groupBy("group")
        .agg(
            F.count("*").alias("components"),
            F.sum("size").alias("size"),
            main_component["component"].alias("main"),
            ceil(main_component["share"]).alias("main_tiles"),
            ceil(F.sum("share") - main_component["share"]).alias("stray_tiles"),
        )
        .filter("components > 1")
    )
    group_stats = LookupTable(
        group_stats, "group", frequency="size", measures={"most": F.max("stray_tiles")}
    )
    return group_stats.join(labelled_df), group_stats.measured["most"] or 0


def _link_remaining_nodes(
    disconnected_df: DataFrame, most: int, stars: DataFrame, alike: Comparison
) -> DataFrame:
    """Add all missing edges to ``stars``. ``most`` is the maximum stray tile count of any group.

    Once a group has few strays left, it gets one final, exhaustive round.
    """
    for round_index in count():
        if not most:
            return stars
        num_partners = _FIRST_PARTNERS * _GROWTH**round_index
        is_final_round = col("stray_tiles") <= 2 * num_partners
        max_partners = col("stray_tiles") + col("main_tiles") - 1
        round_df = disconnected_df.withColumn(
            "partners", when(is_final_round, max_partners).otherwise(num_partners)
        )
        edges = _links_in_cells(
            round_df.withColumn("cell", explode(_unlinked_cells(2 + round_index))),
            alike,
        )
        stars = contract_to_stars(stars.union(edges))
        if most <= 2 * num_partners:
            return stars
        disconnected_df, most = _find_disconnected_groups(
            disconnected_df.filter(~is_final_round), stars
        )


def link_within_groups(
    members: DataFrame,
    alike: Comparison,
    condense: Callable[[DataFrame], tuple[DataFrame, Comparison]] | None = None,
) -> DataFrame:
    """Return ``component`` and ``node`` for each linked node, excluding component roots.

    A component's root is its smallest node, which also serves as the component id.

    ``members`` has one row per ``group`` and ``node``, with the ``payload`` to compare, the
    ``share`` of a tile that it occupies, and a ``degree`` that is highest for the best hub
    candidate. ``alike`` maps payloads to a symmetric boolean similarity matrix. The first pass
    replicates each payload to at most three tiles on average. Groups that still have strays are
    passed to the optional ``condense``, which returns smaller payloads and their comparison
    function, and may drop members that are not similar to any other.
    """
    members = materialize_parquet(members, "members")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        ceil(F.sum("share")).alias("tiles"),
        F.max(struct("degree", "node"))["node"].alias("hub"),
    )
    measures = {"tiled": count_if(col("tiles") > 1)}
    group_stats = LookupTable(group_stats, "group", frequency="size", measures=measures)
    joined_df = group_stats.join(members)
    cell_members = joined_df.withColumns(
        {"component": col("node"), "cell": explode(_initial_cells())}
    )
    stars = contract_to_stars(_links_in_cells(cell_members, alike))
    if group_stats.measured["tiled"]:
        disconnected_df, max_stray_tiles = _find_disconnected_groups(
            joined_df.filter("tiles > 1"), stars
        )
        if max_stray_tiles and condense:
            condensed_df, alike = condense(disconnected_df)
            disconnected_df, max_stray_tiles = _find_disconnected_groups(
                condensed_df, stars
            )
        stars = _link_remaining_nodes(disconnected_df, max_stray_tiles, stars, alike)
    return stars.toDF("component", "node")
