"""Skew-aware joins from a large DataFrame to a lookup table with one row per key.

Words, books and runs are all heavily skewed, and no table keyed by them has a size bound. The
lookup table is therefore measured first: a small one is broadcast, and a large one uses a shuffle
join in which hot keys are salted to spread their rows across many tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from corpus_stats.plans.lineage import cached, materialize_with_metrics
from corpus_stats.session import get_total_cores, get_shuffle_partitions
from corpus_stats.sources.tables import BucketedTable, save_table

# Higher than Spark's default, which applies to compressed or estimated sizes, not measured ones.
BROADCAST_LIMIT_BYTES = 64 << 20

# Below this size, a partition's scheduling overhead exceeds the cost of joining it.
_MIN_ROWS_PER_PARTITION = 200_000

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload one of ``partitions`` partitions, and their salt count."""

    key: Sequence[str]
    partitions: int
    hashes: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def find(
        cls,
        key_counts: DataFrame,
        key: Sequence[str],
        count_column: str,
        sum_and_max: Sequence[int] | None = None,
    ) -> Self:
        """Find hot keys from the per-key row counts in ``count_column``.

        A key is hot if its row count exceeds the average partition size, so there are fewer hot
        keys than partitions. Only their hashes are collected; a collision just salts an extra key.
        ``sum_and_max`` is the sum and maximum of ``count_column``, if already computed.
        """
        spark = key_counts.sparkSession
        total_rows, max_key_rows = (
            n or 0
            for n in sum_and_max
            or key_counts.agg(F.sum(count_column), F.max(count_column)).first()
        )
        target_partitions = max(
            get_total_cores(spark), math.ceil(total_rows / _MIN_ROWS_PER_PARTITION)
        )
        partitions = min(target_partitions, get_shuffle_partitions(spark))
        rows_per_partition = total_rows / partitions
        if max_key_rows <= rows_per_partition:
            return cls(key, partitions)
        hot_key_hashes = (
            key_counts.filter(col(count_column) > rows_per_partition)
            .select(xxhash64(*key))
            .collect()
        )
        # Four salts per partition's worth of rows keep the load balanced even when salts collide.
        num_salts = math.ceil(4 * max_key_rows / rows_per_partition)
        return cls(key, partitions, [row[0] for row in hot_key_hashes], num_salts)

    @classmethod
    def count(cls, df: DataFrame, key: Sequence[str]) -> Self:
        """Find hot keys by counting the rows per key in ``df``."""
        with cached(df.groupBy(*key).count()) as key_counts:
            return cls.find(key_counts, key, "count")

    @property
    def join_key(self) -> list[str]:
        """The join columns, including the salt column if there are hot keys."""
        return [*self.key, _SALT_COLUMN] if self.hashes else list(self.key)

    def _salts_of_row(self) -> Column:
        return when(xxhash64(*self.key).isin(*self.hashes), self.salts).otherwise(1)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column to the skewed side of the join.

        The salt is derived from the input partition ID. Unlike a random number it is stable across
        task retries, and unlike a row hash it also spreads out exact duplicates.
        """
        if not self.hashes:
            return df
        return df.withColumn(_SALT_COLUMN, spark_partition_id() % self._salts_of_row())

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row of the lookup side once per salt value of its key."""
        if not self.hashes:
            return table
        return table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._salts_of_row() - 1))
        )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return lit(_FIELD_BYTES)
    string_bytes = octet_length(col(field.name).cast("string")).cast("long")
    # In a nested value, an element printed as "1, " still takes a whole 8-byte slot.
    size_factor = 1 if isinstance(field.dataType, StringType) else 3
    return _FIELD_BYTES + size_factor * coalesce(string_bytes, lit(0))


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size of each row in a broadcast hash table, in bytes."""
    return sum(
        map(_estimate_field_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold if set, otherwise ``BROADCAST_LIMIT_BYTES``."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_LIMIT_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


class LookupTable:
    """A table with few rows per key, materialized and measured once for reuse across joins.

    ``frequency`` optionally names a column proportional to the number of rows each key will match,
    which avoids counting those rows when the table is too large to broadcast. Extra aggregates in
    ``measures`` are computed in the same pass and stored in ``measured``. If the table must outlive
    the checkpoint directory, pass a new ``folder`` to save it in. A table too large to broadcast is
    also bucketed there, so that a join shuffles only the matching rows.
    """

    def __init__(
        self,
        table: DataFrame,
        *key: str,
        frequency: str | None = None,
        measures: Mapping[str, Column] | None = None,
        folder: str | None = None,
    ) -> None:
        metric_exprs = {"bytes": F.sum(estimate_row_bytes(table)), **(measures or {})}
        if frequency:
            metric_exprs["spread"] = array(F.sum(frequency), F.max(frequency))
        if folder:
            self.table = save_table(table, f"{folder}/rows")
            self.measured = dict(
                zip(metric_exprs, self.table.agg(*metric_exprs.values()).first())
            )
        else:
            self.table, self.measured = materialize_with_metrics(table, **metric_exprs)
        self.bytes = self.measured["bytes"] or 0
        self._key = list(key)
        self._frequency = frequency
        self._broadcast = self.bytes <= _broadcast_limit(table.sparkSession)
        self._buckets = get_shuffle_partitions(table.sparkSession)
        self._bucketed = (
            self._bucket(folder) if folder and not self._broadcast else None
        )

    def _bucket(self, folder: str) -> DataFrame:
        spark = self.table.sparkSession
        schema_ddl = self.table.schema.toDDL()
        bucketed = BucketedTable(
            spark, f"{folder}/buckets", schema_ddl, self._key[0], self._buckets
        )
        bucketed.append(self.table)
        return bucketed.read()

    def _needed_by(self, df: DataFrame) -> DataFrame:
        """Return the table, filtered to the keys in ``df`` without shuffling it, if bucketed."""
        if self._bucketed is None:
            return self.table
        key = self._key[0]
        distinct_keys = df.select(key).distinct().repartition(self._buckets, key)
        return self._bucketed.join(distinct_keys.hint("merge"), key, "semi")

    @cached_property
    def _frequent_keys(self) -> HotKeys:
        return HotKeys.find(
            self.table, self._key, self._frequency, self.measured["spread"]
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self._broadcast:
            return df.join(broadcast(self.table), self._key, how)
        hot_keys = (
            self._frequent_keys if self._frequency else HotKeys.count(df, self._key)
        )
        replicated = hot_keys.replicate(self._needed_by(df)).hint("merge")
        return (
            hot_keys.scatter(df)
            .join(replicated, hot_keys.join_key, how)
            .drop(_SALT_COLUMN)
        )

    def join_in_place(
        self, df: DataFrame, block_bytes: int = BROADCAST_LIMIT_BYTES
    ) -> DataFrame:
        """Inner join a DataFrame too large or too wide to shuffle, such as a corpus to be searched.

        The table is broadcast in blocks of about ``block_bytes``, and ``df`` is scanned once per
        block.
        """
        num_blocks = max(1, math.ceil(self.bytes / block_bytes))
        block_id = pmod(xxhash64(*self.table.columns), lit(num_blocks))
        blocks = (
            broadcast(self.table.filter(block_id == i)) for i in range(num_blocks)
        )
        return reduce(DataFrame.union, (df.join(block, self._key) for block in blocks))
