"""Tall-and-skinny dense matrices, stored as one short vector per key and aggregated with NumPy.

Executor-side code is written as closures, which Spark serializes by value. Executors therefore
need NumPy and Arrow, but not this package.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from corpus_stats.functions.columns import ColumnOrName

# Partial sums are shuffled in chunks of this many elements, so no reducer receives a whole array.
_CHUNK_SIZE = 16


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting arrays of the given ``shape``."""
    size, chunk_size = math.prod(shape), _CHUNK_SIZE
    num_chunks = math.ceil(size / chunk_size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_chunks * chunk_size)
        for batch in batches:
            total[:size] += batch_fn(batch).ravel()
        bounds = np.arange(num_chunks + 1, dtype=np.int32)
        chunks = pa.ListArray.from_arrays(bounds * chunk_size, total)
        yield pa.record_batch({"piece": bounds[:-1], "cells": chunks})

    sums_sql = ", ".join(f"sum(cells[{i}])" for i in range(chunk_size))
    totals = (
        df.mapInArrow(sum_partition, "piece INT, cells ARRAY<DOUBLE>")
        .groupBy("piece")
        .agg(expr(f"array({sums_sql}) AS cells"))
        .toArrow()
    )
    result = np.zeros((num_chunks, chunk_size))
    values = totals["cells"].combine_chunks().flatten().to_numpy()
    result[totals["piece"].to_numpy()] = values.reshape(-1, chunk_size)
    return result.ravel()[:size].reshape(shape)


def gram_matrix(df: DataFrame, vector: Column, width: int) -> np.ndarray:
    """Compute the ``width`` x ``width`` Gram matrix X^T X, where each vector is a row of X."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        block = batch["vec"].flatten().to_numpy().reshape(batch.num_rows, width)
        return block.T @ block

    return sum_over_batches(
        df.select(vector.alias("vec")), (width, width), compute_batch_gram
    )


def multiply_by_matrix(vector: ColumnOrName, matrix: np.ndarray) -> Column:
    """Right-multiply a vector column by a small local matrix."""
    input_width, output_width = matrix.shape

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = (
            vectors.flatten().to_numpy().reshape(len(vectors), input_width) @ matrix
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * output_width
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return multiply(vector)
