"""Gradient-boosted trees for binary classification, using only DataFrame operations.

Rows are aggregated to counts per combination of feature bins. Each level of each tree then takes
one aggregation, which collects only a gradient histogram per node, feature and bin. The trained
model is a plain SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, floor, log1p, posexplode

from corpus_stats.plans.lineage import materialize_with_metrics

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5
_CELLS_PER_TASK = 200_000

# Maps each feature to its bins in order, as (upper edge, gradient sum, hessian sum).
Histogram = dict[int, list[tuple[int, float, float]]]


def quantize_features(features: Sequence[Column]) -> Column:
    """Quantize non-negative features to log-scale levels 1% apart to keep histograms small."""
    return array(*(floor(100 * log1p(feature)).cast("int") for feature in features))


@dataclass
class Tree:
    """A decision tree rooted at node 1.

    Node n routes a row to 2n + 1 if the split feature exceeds the threshold, and otherwise to 2n.
    """

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_numbers: bool = False, node: int = 1) -> str:
        """Return a SQL expression over the ``levels`` array for a row's leaf value or number."""
        if node not in self.splits:
            return str(node) if leaf_numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        right = self.sql(leaf_numbers, 2 * node + 1)
        left = self.sql(leaf_numbers, 2 * node)
        return f"IF(levels[{feature}] > {threshold}, {right}, {left})"


def predict_probability(trees: Sequence[Tree]) -> Column:
    """Return the probability of the positive class for rows with a ``levels`` column."""
    return expr(f"1 / (1 + exp(-({' + '.join(tree.sql() for tree in trees)})))")


def _compute_bin_edges(df: DataFrame) -> list[list[int]]:
    """Return the upper edges of approximately equal-frequency bins for each feature.

    Edges lie midway between bins, so a level unseen in training falls into the nearer bin.
    """
    counts = defaultdict(list)
    histogram = df.select(posexplode("levels")).groupBy("pos", "col").count()
    for feature, level, count in sorted(histogram.collect()):
        counts[feature].append((level, count))
    edges = []
    for level_counts in counts.values():
        cumulative = list(accumulate(count for _, count in level_counts))
        bin_indices = [
            0,
            *(_NUM_BINS * total // cumulative[-1] for total in cumulative),
        ]
        midpoints = [
            (low + high) // 2
            for (low, _), (high, _) in pairwise([*level_counts, level_counts[-1]])
        ]
        edges.append(
            [level for level, (a, b) in zip(midpoints, pairwise(bin_indices)) if a < b]
        )
    return edges


def _aggregate_binned_rows(df: DataFrame) -> tuple[DataFrame, dict]:
    """Count rows and positives per combination of bins, rounding each level up to its bin edge."""
    bin_exprs = (
        f"CASE {' '.join(f'WHEN levels[{feature}] <= {edge} THEN {edge}' for edge in edges)} END"
        for feature, edges in enumerate(_compute_bin_edges(df))
    )
    levels = expr(f"array({', '.join(bin_exprs)})").cast("array<int>").alias("levels")
    cells, totals = materialize_with_metrics(
        df.groupBy(levels).agg(
            F.count("*").alias("n"), count_if("label").alias("positives")
        ),
        cells=F.count("*"),
        n=F.sum("n"),
        positives=F.sum("positives"),
    )
    return cells.coalesce(max(1, math.ceil(totals["cells"] / _CELLS_PER_TASK))), totals


def _build_histograms(
    cells: DataFrame, trees: Sequence[Tree], current_tree: Tree
) -> dict[int, Histogram]:
    p, n = col("p"), col("n")
    node = expr(current_tree.sql(leaf_numbers=True)).alias("node")
    sums = (
        cells.select("*", predict_probability(trees).alias("p"), node)
        .select("*", posexplode("levels"))
        .groupBy("node", "pos", "col")
        .agg(F.sum(n * p - col("positives")), F.sum(n * p * (1 - p)))
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node_id, feature, *bin_stats in sorted(sums.collect()):
        histograms[node_id][feature].append(tuple(bin_stats))
    return histograms


def _split_node(
    tree: Tree, node: int, histogram: Histogram, learning_rate: float
) -> bool:
    """Set a leaf's value by a Newton step, apply its best split if any, and return if it split."""

    def score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + _L2_REGULARIZATION)

    def leaf_value(gradient: float, hessian: float) -> float:
        return round(-learning_rate * gradient / (hessian + _L2_REGULARIZATION), 9)

    best_gain = _MIN_SPLIT_GAIN
    for feature, bins in histogram.items():
        edges, gradients, hessians = zip(*bins)
        total = sum(gradients), sum(hessians)
        tree.values[node] = leaf_value(*total)
        for threshold, *left in zip(
            edges[:-1], accumulate(gradients), accumulate(hessians)
        ):
            right = total[0] - left[0], total[1] - left[1]
            gain = score(*left) + score(*right) - score(*total)
            # Break ties in favor of the first split, regardless of floating-point summation order.
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, (feature, threshold)
                tree.values[2 * node], tree.values[2 * node + 1] = leaf_value(
                    *left
                ), leaf_value(*right)
    return node in tree.splits


def fit_trees(
    df: DataFrame, trees: int, depth: int, learning_rate: float
) -> list[Tree]:
    """Fit trees that minimize logistic loss on ``df``, which has ``levels`` and boolean ``label``.

    The first tree is a single leaf with the prior log-odds, which are 0 for empty input.
    """
    cells, totals = _aggregate_binned_rows(df)
    n = totals["n"] or 0
    positives = totals["positives"] or 0
    model = [Tree(values={1: math.log((positives + 1) / (n - positives + 1))})]
    for _ in range(trees):
        tree = Tree()
        for _ in range(depth):
            leaves = _build_histograms(cells, model, tree).items()
            if not sum(_split_node(tree, *leaf, learning_rate) for leaf in leaves):
                break
        if not tree.splits:
            break
        model.append(tree)
    return model
