"""Lloyd's k-means on dense vectors, with deterministic initialization and an iteration limit."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, size

from corpus_stats.functions.vectors import is_finite
from corpus_stats.plans.dense import sum_over_batches


class Clustering(NamedTuple):
    """The cluster assignment of each item, and the cluster centroids."""

    assignments: DataFrame
    centres: DataFrame


def _make_distance_fn(
    centroids: np.ndarray,
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Build a function returning a batch's points and their squared distances to each centroid."""

    def compute_distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = batch["vec"].flatten().to_numpy().reshape(-1, centroids.shape[1])
        return points, np.column_stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    return compute_distances


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    compute_distances = _make_distance_fn(centroids)
    num_clusters, dim = centroids.shape

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        coordinates, distances = compute_distances(batch)
        membership = np.eye(num_clusters)[distances.argmin(axis=1)]
        return np.column_stack([membership.sum(axis=0), membership.T @ coordinates])

    totals = sum_over_batches(
        points.select("vec"), (num_clusters, 1 + dim), aggregate_batch
    )
    counts, sums = totals[:, :1], totals[:, 1:]
    return np.divide(sums, counts, out=centroids.copy(), where=counts > 0)


def _assign_clusters(
    points: DataFrame, key_col: str, centroids: np.ndarray
) -> DataFrame:
    compute_distances = _make_distance_fn(centroids)

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distances = compute_distances(batch)
            columns = [
                batch[key_col],
                distances.argmin(axis=1).astype(np.int32),
                distances.min(axis=1),
            ]
            yield pa.record_batch(
                columns, names=[key_col, "cluster_no", "squared_distance"]
            )

    schema = f"{points.schema[key_col].simpleString()}, cluster_no: int, squared_distance: double"
    return points.mapInArrow(assign_nearest, schema)


def cluster_vectors(
    vectors: DataFrame,
    key_col: str,
    vector_col: str,
    dim: int,
    num_clusters: int = 10,
    max_iterations: int = 10,
) -> Clustering:
    """Cluster the vectors that have exactly ``dim`` elements, all finite, and drop the rest.

    Centroids are initialized from the vectors with the smallest keys, so the result is
    reproducible. Ties go to the lower cluster number, and an empty cluster keeps its previous
    centroid. Only the centroids are collected to the driver.
    """
    vector = col(vector_col).cast("array<double>")
    is_valid = (size(vector) == dim) & forall(vector, is_finite)
    points = vectors.filter(is_valid).select(key_col, vector.alias("vec")).persist()
    try:
        seed_rows = points.orderBy(key_col).limit(num_clusters).collect()
        centroids = np.array([row.vec for row in seed_rows]).reshape(-1, dim)
        for _ in range(max_iterations):
            centroids, previous = _update_centroids(points, centroids), centroids
            if np.array_equal(centroids, previous):
                break
    finally:
        points.unpersist()
    table = pa.table(
        {"vec_key": [str(n) for n in range(len(centroids))], "vec": centroids.tolist()}
    )
    centroids_df = vectors.sparkSession.createDataFrame(
        table, "vec_key STRING, vec ARRAY<DOUBLE>"
    )
    return Clustering(_assign_clusters(points, key_col, centroids), centroids_df)
