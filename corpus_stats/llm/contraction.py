"""Connected components of a graph with integer node ids, with most merging done within tasks.

Each iteration of ``component_stars`` costs several shuffles, however few edges it changes. So the
edges are first grouped into blocks of bounded size, and each block is contracted to one star per
local component. That removes its cycles and flattens its chains, leaving only the components that
span several blocks for the iterations to merge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from corpus_stats.plans.components import component_stars
from corpus_stats.plans.lineage import materialize, materialize_with_metrics

EDGE_SCHEMA = "low BIGINT, high BIGINT"

# 8 MiB of edges. A task needs about ten times that much memory to contract them.
EDGES_PER_BLOCK = 1 << 19


def _find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component. ``endpoints`` has one column per edge."""
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["low"].to_numpy(), edges["high"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[_find_component_roots(node_indices.reshape(2, -1), len(nodes))]
    return pa.record_batch({"low": roots, "high": nodes}).filter(roots != nodes)


def contract_to_stars(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return an edge from each component's smallest node, ``low``, to each other node, ``high``.

    Duplicate edges are allowed, but endpoints must not be null. A task buffers at most
    ``edges_per_block`` edges plus one Arrow batch. The block size does not affect the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_edges = [], 0
        for batch in batches:
            block.append(batch)
            num_edges += len(batch)
            if num_edges >= edges_per_block:
                yield _to_star_edges(pa.concat_batches(block))
                block, num_edges = [], 0
        if num_edges:
            yield _to_star_edges(pa.concat_batches(block))

    edges, metrics = materialize_with_metrics(edges, links=count("*"))
    num_blocks = max(1, math.ceil(metrics["links"] / edges_per_block))
    stars = edges.coalesce(num_blocks).mapInArrow(contract_partition, EDGE_SCHEMA)
    return component_stars(stars) if num_blocks > 1 else materialize(stars)
