"""Dot products between the columns of a tall sparse matrix.

A self-join on the row key would emit every pair of entries in each row. Instead, tasks multiply
dense blocks of the matrix and shuffle only the partial sums.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from corpus_stats.session import get_total_cores

COLUMNS_PER_TILE = 256

_CELLS_PER_TASK = 500_000
_ROWS_PER_BATCH = 10_000
_PRODUCTS_SCHEMA = "a STRING, b STRING, shared_rows BIGINT, product DOUBLE"


def _sum_partial_products(partial_products: DataFrame) -> DataFrame:
    return partial_products.groupBy("a", "b").agg(
        F.sum("shared_rows").alias("shared_rows"), F.sum("product").alias("product")
    )


def term_products(
    df: DataFrame, terms_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Compute dot products of per-row term counts for a small vocabulary, without shuffling rows.

    ``terms_col`` names an array column; elements outside ``vocabulary`` are ignored. Returns one
    row per term pair ``a < b``, with ``shared_rows`` (rows containing both) and the dot ``product``.
    """
    labels = sorted(vocabulary)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        label_array = pa.array(labels, pa.string())
        width = len(labels)
        shared_rows = np.zeros((width, width))
        product = np.zeros((width, width))
        for batch in batches:
            col_idx = (
                pc.index_in(batch[0].flatten(), label_array).fill_null(-1).to_numpy()
            )
            row_idx = pc.list_parent_indices(batch[0]).to_numpy()
            block = np.zeros((batch.num_rows, width))
            np.add.at(block, (row_idx[col_idx >= 0], col_idx[col_idx >= 0]), 1.0)
            indicator = np.sign(block)
            shared_rows += indicator.T @ indicator
            product += block.T @ block
        a, b = np.triu_indices(width, 1)
        columns = [
            label_array.take(a),
            label_array.take(b),
            shared_rows[a, b].astype(np.int64),
            product[a, b],
        ]
        yield pa.record_batch(columns, names=["a", "b", "shared_rows", "product"])

    return _sum_partial_products(
        df.select(terms_col).mapInArrow(multiply_partition, _PRODUCTS_SCHEMA)
    )


def column_products(
    entries: DataFrame,
    row: str,
    column: str,
    value: str,
    columns_per_tile: int = COLUMNS_PER_TILE,
) -> DataFrame:
    """Like ``term_products``, for any number of string-labelled columns with positive entries.

    Columns are hashed into tiles and rows into buckets. Each task multiplies two tiles over one
    bucket, so its memory use is bounded regardless of the number of rows and columns.
    """
    column_sizes = entries.groupBy(column).count()
    num_columns, num_entries = column_sizes.agg(count("*"), F.sum("count")).first()
    num_tiles = max(1, math.ceil(num_columns / columns_per_tile))
    num_buckets = max(
        4 * get_total_cores(entries.sparkSession),
        math.ceil((num_entries or 0) / _CELLS_PER_TASK),
    )

    def multiply_tiles(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        labels = group["column"].unique().sort()
        col_idx = pc.index_in(group["column"], labels).to_numpy()
        row_idx = pc.index_in(group["row"], group["row"].unique()).to_numpy()
        tile_ids = group["tile"].to_numpy()
        values = group["value"].to_numpy()
        left, right = (
            np.unique(col_idx[tile_ids == tile_id.as_py()]) for tile_id in key[:2]
        )
        shared_rows, product = np.zeros((2, len(left), len(right)))
        block_ids, block_row_idx = np.divmod(row_idx, _ROWS_PER_BATCH)
        for block_id in range(block_ids.max() + 1):
            in_block = block_ids == block_id
            block = np.zeros((block_row_idx[in_block].max() + 1, len(labels)))
            block[block_row_idx[in_block], col_idx[in_block]] = values[in_block]
            shared_rows += np.sign(block[:, left]).T @ np.sign(block[:, right])
            product += block[:, left].T @ block[:, right]
        a, b = np.meshgrid(left, right, indexing="ij")
        pair_mask = (a < b) | (key[0] != key[1])
        return pa.table(
            {
                "a": labels.take(np.minimum(a, b)[pair_mask]),
                "b": labels.take(np.maximum(a, b)[pair_mask]),
                "shared_rows": shared_rows[pair_mask].astype(np.int64),
                "product": product[pair_mask],
            }
        )

    # Add an all-zero matrix row covering every column, so pairs with no shared rows are reported too.
    zero_entries = column_sizes.select(lit(None), column, lit(0))
    partial_products = (
        entries.select(row, column, value)
        .toDF("row", "column", "value")
        .union(zero_entries)
        .withColumn("tile", pmod(xxhash64("column"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .groupBy(
            least("tile", "partner"),
            greatest("tile", "partner"),
            pmod(xxhash64("row"), lit(num_buckets)),
        )
        .applyInArrow(multiply_tiles, _PRODUCTS_SCHEMA)
    )
    return _sum_partial_products(partial_products)
