"""Ranks and running totals that avoid sorting a whole table or skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from corpus_stats.functions.columns import ColumnOrName
from corpus_stats.plans.lineage import materialize
from corpus_stats.session import get_shuffle_partitions

RANGE_ID_COLUMN = "_range_no"


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_column``.

    Spark applies a limit of up to 1,000 in every task before the shuffle (``WindowGroupLimit``),
    so a skewed group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def with_running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], totals: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive running sums of integer columns over the whole table; summing 1 gives a rank.

    The table is range-partitioned by ``order``. Each range is summed independently and offset by
    the total of the preceding ranges. Only one row per range is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order)
    ranged_df = materialize(
        partitioned.withColumn(RANGE_ID_COLUMN, spark_partition_id())
    )
    range_sums = ranged_df.groupBy(RANGE_ID_COLUMN).agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items())
    )
    sums_by_range = {row[RANGE_ID_COLUMN]: row for row in range_sums.collect()}
    cumulative_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_total(name: str) -> Column:
        preceding_ids = range(max(sums_by_range, default=0))
        offsets = accumulate(
            (
                sums_by_range[i][name] if i in sums_by_range else 0
                for i in preceding_ids
            ),
            initial=0,
        )
        offset = F.expr(f"array({', '.join(map(str, offsets))})[{RANGE_ID_COLUMN}]")
        return offset + F.sum(totals[name]).over(cumulative_window)

    return ranged_df.withColumns({name: running_total(name) for name in totals}).drop(
        RANGE_ID_COLUMN
    )


def with_quantile_ranges(df: DataFrame, column: str) -> DataFrame:
    """Add ``RANGE_ID_COLUMN``, binning a numeric column into ascending approximate quantiles."""
    num_ranges = get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        column, [i / num_ranges for i in range(1, num_ranges + 1)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    ranged_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_ID_COLUMN
    ).transform(df)
    # Spark normalizes floating-point keys, which would prevent it from reusing a partitioning.
    return ranged_df.withColumn(RANGE_ID_COLUMN, col(RANGE_ID_COLUMN).cast("int"))


def with_offsets(df: DataFrame, group: str, order: str, size: str) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over the preceding rows of each group.

    Rows are ordered by ``RANGE_ID_COLUMN`` and ``order``. Sizes are summed within each group and
    range, which holds at most a partition's worth of rows, and then offset by the totals of the
    group's preceding ranges.
    """
    partition_columns = [group, RANGE_ID_COLUMN]

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum(size).over(window) - col(size)

    range_offsets = (
        df.groupBy(*partition_columns)
        .agg(F.sum(size).alias(size))
        .select(
            *partition_columns,
            exclusive_prefix_sum(
                Window.partitionBy(group).orderBy(RANGE_ID_COLUMN)
            ).alias("_start"),
        )
    )
    return (
        df.withColumn(
            "offset",
            exclusive_prefix_sum(Window.partitionBy(*partition_columns).orderBy(order)),
        )
        .join(range_offsets.hint("merge"), partition_columns)
        .withColumn("offset", col("_start") + col("offset"))
        .drop("_start", RANGE_ID_COLUMN)
    )
