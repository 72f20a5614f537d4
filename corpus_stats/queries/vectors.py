"""Aggregate, export and compare keyed vector tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from corpus_stats.functions.moments import MOMENT_COLUMNS, wide
from corpus_stats.jobs.vectors import export_vectors, write_vector_sums
from corpus_stats.operators import vectors
from corpus_stats.operators.summaries import screen_summary
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.queries import sql
from corpus_stats.sources.filesystem import escape_glob
from corpus_stats.sources.tables import read_table
from corpus_stats.sources.text_files import read_lines

_POSITION_SUMS = """
    SELECT vec_key, pos, sum(element)::{total_type} AS total, count(*) AS vector_count
    FROM (SELECT vec_key, (generate_subscripts(vec, 1) - 1)::INT AS pos, unnest(vec) AS element
          FROM (SELECT * FROM {table} WHERE list_count(vec) = len(vec)
                QUALIFY count(DISTINCT len(vec)) OVER (PARTITION BY vec_key) = 1))
    GROUP BY vec_key, pos"""

VECTOR_SUM_LONG_SQL = _POSITION_SUMS.format(table="long_vectors", total_type="BIGINT")


def vector_sum_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the exact element-wise sum of the integer vectors for each key."""
    vectors_df = read_table(spark, data_dir, "long_vectors")
    return write_vector_sums(vectors_df, output or new_scratch_path(spark, "long-sums"))


VECTOR_SUM_DOUBLE_SQL = _POSITION_SUMS.format(
    table="double_vectors", total_type="DOUBLE"
)


def vector_sum_double(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the element-wise sum of the floating-point vectors for each key."""
    vectors_df = read_table(spark, data_dir, "double_vectors")
    return write_vector_sums(
        vectors_df, output or new_scratch_path(spark, "double-sums")
    )


STORED_MOMENT_TOTALS_SQL = f"""
    SELECT (generate_subscripts(totals, 1) - 1)::INT AS pos,
           unnest(totals)::DECIMAL(29, 0) AS total
    FROM (SELECT [sum(doc_count), sum(total_count), sum(sum_squares)] AS totals
          FROM {sql.USABLE_RECORDS} HAVING count(*) > 0)"""


def stored_moment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the count vectors of all valid records into control totals that a merge must preserve."""
    records = screen_summary(read_table(spark, data_dir, "stats_records")).accepted
    # Cast to decimal: the grand total can overflow 64 bits even if no per-word total does.
    counts = records.select(array(*map(wide, MOMENT_COLUMNS)).alias("vec"))
    total = vectors.sum_all_vectors(counts).accepted
    return total.select(posexplode("vec").alias("pos", "total"))


WRITE_VECTORS_TEXT_SQL = r"""
    SELECT concat(vec_key, chr(9), array_to_string(vec, ',')) AS line
    FROM long_vectors
    WHERE list_count(vec) = len(vec) AND NOT regexp_matches(vec_key, '[\t\r\n]')"""


def write_vectors_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both vector tables as text files, and read back the ``long_vectors`` lines."""
    output = output or new_scratch_path(spark, "vector-exports")
    export_dirs = {
        name: export_vectors(read_table(spark, data_dir, name), f"{output}/{name}")
        for name in ("long_vectors", "double_vectors")
    }
    return read_lines(spark, [escape_glob(export_dirs["long_vectors"])]).select("line")


COMPARE_VECTOR_TABLES_SQL = """
    SELECT vec_key, count(*) FILTER (taken = 'before') AS before_rows,
           count(*) FILTER (taken = 'after') AS after_rows,
           before_rows = 1 AND after_rows = 1 AND count(DISTINCT (longs, doubles)) = 1
               AND bool_and(comparable) AS is_equal
    FROM (SELECT *, (longs IS NULL) <> (doubles IS NULL) AND coalesce(
                        list_count(longs) = len(longs),
                        len([x FOR x IN doubles IF NOT isnan(x)]) = len(doubles)) AS comparable
          FROM vector_snapshots WHERE taken IN ('before', 'after'))
    GROUP BY vec_key"""


def compare_vector_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ``before`` and ``after`` snapshots of a vector table by key."""
    snapshots = read_table(spark, data_dir, "vector_snapshots")
    before, after = (
        snapshots.filter(col("taken") == side) for side in ("before", "after")
    )
    return vectors.compare_vector_tables(before, after, columns=["longs", "doubles"])


VECTOR_POSITION_STATS_SQL = """
    SELECT label, pos, count(*) AS value_count, avg(element) AS mean, var_pop(element) AS variance
    FROM (SELECT label, (generate_subscripts(embedding, 1) - 1)::INT AS pos,
                 unnest(embedding)::DOUBLE AS element
          FROM embeddings)
    WHERE isfinite(element) GROUP BY label, pos"""


def vector_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population variance of each embedding dimension per label."""
    return vectors.position_stats(
        read_table(spark, data_dir, "embeddings"), "label", "embedding"
    )
