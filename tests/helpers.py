"""Shared test helpers and a pure-Python reference implementation of the word statistics."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame in row order. Coalescing forces evaluation in tasks, not the optimizer."""
    return spark.createDataFrame(make_arrow_table(rows, ddl)).coalesce(3)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one paragraph per text and a zero-based ``para_id``."""
    return make_df(spark, enumerate(texts), "para_id BIGINT, text STRING")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def collect_by_key(df: DataFrame) -> dict[object, tuple]:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    rows_by_key = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a Parquet input table without Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def plain_words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words, replacing delimiters in one left-to-right pass."""
    normalized = re.sub(
        r'[.,"_;:?]|--|(\[)', lambda match: f" {match[1] or ''}", text or ""
    )
    return re.findall(r"[^ \t\n\r\f]+", normalized.lower())


def reference_word_stats(texts: Iterable[str | None]) -> dict[str, tuple]:
    """Compute the count, sum, sum of squares, mean and variance of each word's term frequencies.

    Each text is treated as one paragraph.
    """
    term_freqs = defaultdict(list)
    for text in texts:
        for word, count in Counter(plain_words(text)).items():
            term_freqs[word].append(count)
    stats = {}
    for word, tfs in term_freqs.items():
        n = len(tfs)
        total = sum(tfs)
        sum_sq = sum(tf * tf for tf in tfs)
        stats[word] = (
            n,
            total,
            sum_sq,
            total / n,
            sum_sq / n - (total / n) * (total / n),
        )
    return stats


def write_files(directory: Path, contents: dict[str, str | bytes]) -> str:
    """Write files at the given paths relative to ``directory`` and return the directory."""
    for relative_path, content in contents.items():
        path = directory / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


def read_part_files(directory: str | Path) -> list[list[str]]:
    """Read the lines of each text part file in a Spark output directory."""
    parts = sorted(Path(directory).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def snapshot_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every path under a directory, recursively."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
