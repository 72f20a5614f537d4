"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row others copy_no doc_order text_hash digest kept content start spans hash slot shards label "
    "score matches mentions row_no node group signature tokens scan host path rule levels a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that every operator must tolerate."""
    return with_clashing_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add all ``CLASHING_COLUMNS`` and a map column, which Spark cannot hash or sort."""
    extra_cols = (lit(name).alias(name) for name in CLASHING_COLUMNS)
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(random_words(rng, count, alphabet))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort expected rows in the same order as ``helpers.collect_sorted_rows``."""
    return sorted(rows, key=repr)
