"""Test connected components from blockwise edge contraction against breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from corpus_stats.llm.contraction import EDGES_PER_BLOCK, EDGE_SCHEMA, contract_to_stars


def reference_star_edges(edges):
    neighbours = defaultdict(set)
    star_edges = []
    visited = set()
    for low, high in edges:
        neighbours[low].add(high)
        neighbours[high].add(low)
    for root in sorted(neighbours):
        frontier = {root} - visited
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
            star_edges += [(root, node) for node in frontier]
    return sorted(star_edges)


def make_edge_case_graph():
    """Build a graph with a shuffled chain, a hub with the max ID, random edges and duplicates."""
    rng = random.Random(3)
    chain_edges = pairwise(rng.sample(range(-300, 0), 300))
    hub_edges = ((node, 2**63 - 1) for node in range(200))
    random_edges = (rng.sample(range(1000, 1600), 2) for _ in range(280))
    edges = [tuple(sorted(edge)) for edge in (*chain_edges, *hub_edges, *random_edges)]
    edges += rng.sample(edges, 100)
    rng.shuffle(edges)
    return edges


@pytest.mark.parametrize(
    "block_links", [150, len(make_edge_case_graph()), EDGES_PER_BLOCK]
)
def test_components_are_independent_of_block_size(spark, block_links):
    edges = make_edge_case_graph()
    stars_df = contract_to_stars(spark.createDataFrame(edges, EDGE_SCHEMA), block_links)
    assert sorted(map(tuple, stars_df.collect())) == reference_star_edges(edges)


def test_empty_graph_returns_no_star_edges(spark):
    stars_df = contract_to_stars(spark.createDataFrame([], EDGE_SCHEMA))
    assert (stars_df.columns, stars_df.count()) == (["low", "high"], 0)
