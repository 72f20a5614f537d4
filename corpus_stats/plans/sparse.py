"""A distributed sparse matrix for repeated multiplication, with no bound on either dimension."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from corpus_stats.plans.lookup import HotKeys


class SparseMatrix:
    """Matrix cells (``source``, ``target``, ``weight``), partitioned by source once and cached.

    Each multiplication then shuffles only vectors and partial sums. ``source_counts`` has the
    number of cells per source in its ``cells`` column, which is used to find and salt hot keys.

    Pass materialized cells, so that a partition is cheap to recompute after an executor is lost,
    and materialize the results before leaving the ``with`` block.
    """

    def __init__(
        self, cells: DataFrame, source: str, target: str, source_counts: DataFrame
    ) -> None:
        self._target = target
        self._hot = HotKeys.find(source_counts, [source], "cells")
        self._cached = (
            self._hot.scatter(cells.select(source, target, "weight"))
            .repartition(self._hot.partitions, *self._hot.join_key)
            # Sums are hash-aggregated by target, so sorting by it improves memory locality.
            .sortWithinPartitions(target)
            .persist()
        )
        # Populate the cache eagerly, or every product in the first plan would do so concurrently.
        self._cached.write.format("noop").mode("append").save()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()

    def join(self, values: DataFrame) -> DataFrame:
        """Join the cells to ``values`` on the source column."""
        # ``values`` has one row per key, so it is not skewed and a shuffle hash join is safe.
        replicated = self._hot.replicate(values).hint("shuffle_hash")
        return self._cached.join(replicated, self._hot.join_key)

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Multiply by ``vectors``, returning the weighted sum of source ``vec`` per target."""
        sum_exprs = ", ".join(f"sum(weight * vec[{i}])" for i in range(width))
        vector = expr(f"array({sum_exprs})").cast("array<double>").alias("vec")
        return self.join(vectors).groupBy(self._target).agg(vector)
