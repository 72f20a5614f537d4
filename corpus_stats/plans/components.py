"""Connected components for graphs of any size, including highly skewed degree distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from corpus_stats.plans.lineage import materialize
from corpus_stats.plans.lookup import LookupTable


def _build_node_lookup(edges: DataFrame) -> LookupTable:
    """Build a lookup of each node's ``degree`` and ``parent`` (minimum of itself and its neighbours)."""
    node, degree = col("node"), count("*")
    endpoints = edges.select("low", explode(array("low", "high")).alias("node"))
    nodes = endpoints.groupBy(node).agg(
        F.min("low").alias("parent"), degree.alias("degree")
    )
    unconverged_count = count_if((col("parent") < node) & (col("degree") > 1))
    return LookupTable(
        nodes, "node", frequency="degree", measures={"unsettled": unconverged_count}
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``low < high`` so that ``low`` is the minimum node in the component of ``high``.

    Every non-root node appears once as ``high``. Each iteration redirects a node's parent edge to
    its grandparent, and any other edge to the parents of its endpoints (Liu and Tarjan, 2019). The
    edge count never grows, and even a very long chain converges in few iterations.
    """
    low, high, low_parent, high_parent = map(
        col, ("low", "high", "low_parent", "high_parent")
    )
    while True:
        edges = materialize(edges.select(low, high).distinct())
        node_lookup = _build_node_lookup(edges)
        if not node_lookup.measured["unsettled"]:
            return edges
        for endpoint in ("low", "high"):
            joined_df = node_lookup.join(edges.withColumn("node", col(endpoint)))
            edges = joined_df.select(
                *edges.columns, col("parent").alias(f"{endpoint}_parent")
            )
        target = when(low == high_parent, high).otherwise(high_parent)
        new_endpoints = least(low_parent, target).alias("low"), greatest(
            low_parent, target
        ).alias("high")
        edges = edges.filter(low_parent != target).select(*new_endpoints)
