"""Spherical k-means on books. Centroids span the whole vocabulary, so they stay in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
    zip_with,
)

from corpus_stats.models.book_space import BookSpace
from corpus_stats.models.kmeans import Clustering
from corpus_stats.plans.lineage import materialize, materialize_with_metrics
from corpus_stats.plans.ordering import with_running_totals

# Clustering has converged when few books have a significantly closer centroid. Just after the
# round-robin initialization all centroids are similar and no gain is significant, so the fraction
# of books that would be reassigned at all must also be small.
SIGNIFICANT_GAIN = 0.001
MAX_MISASSIGNED_FRACTION = 0.01
MAX_REASSIGNED_FRACTION = 0.05

_EPSILON = 1e-9


def _one_hot_assignments(books: DataFrame, clusters: int) -> DataFrame:
    indicators = ", ".join(f"double(cluster_no = {n})" for n in range(clusters))
    return books.selectExpr("book_id", f"array({indicators}) AS vec")


def _with_centroid_similarity(
    space: BookSpace, books: DataFrame, clusters: int
) -> DataFrame:
    """Add each book's ``similarity`` to its centroid, its ``closest`` centroid and the ``gain``."""
    cluster_no = col("cluster_no")
    dot_products = col("vec")
    products_df = space.to_words_and_back(
        _one_hot_assignments(books, clusters), clusters
    )
    # A centroid's squared norm is the sum of its members' dot products with it.
    norm_exprs = (
        expr(f"sqrt(sum(if(cluster_no = {n}, vec[{n}], 0)))") for n in range(clusters)
    )
    joined, metrics = materialize_with_metrics(
        books.select("book_id", cluster_no).join(products_df, "book_id"),
        lengths=array(*norm_exprs),
    )
    norms = lit(metrics["lengths"])
    cosines = col("cosines")
    return joined.withColumn(
        "cosines", zip_with(dot_products, norms, lambda x, y: x / y)
    ).select(
        "book_id",
        cluster_no,
        cosines[cluster_no].alias("similarity"),
        (array_position(cosines, array_max(cosines)) - 1).cast("int").alias("closest"),
        (array_max(cosines) - cosines[cluster_no]).alias("gain"),
    )


def _reassign_until_converged(
    space: BookSpace, books: DataFrame, clusters: int
) -> DataFrame:
    """Reassign books to the nearest centroid until convergence. Each move raises total similarity."""
    has_gain = col("gain") > _EPSILON
    while True:
        books = _with_centroid_similarity(space, books, clusters)
        cluster_stats = (
            books.groupBy("cluster_no")
            .agg(
                count("*").alias("members"),
                count_if(has_gain).alias("moving"),
                count_if(col("gain") > SIGNIFICANT_GAIN - _EPSILON).alias("misplaced"),
                F.min("book_id").alias("first_book"),
            )
            .collect()
        )
        total, reassigned, misassigned = (
            sum(row[name] for row in cluster_stats)
            for name in ("members", "moving", "misplaced")
        )
        if (
            misassigned <= MAX_MISASSIGNED_FRACTION * total
            and reassigned <= MAX_REASSIGNED_FRACTION * total
        ):
            return books
        # Pin one book in any cluster that would lose all its members, to avoid empty clusters.
        pinned_ids = [
            row.first_book for row in cluster_stats if row.moving == row.members
        ]
        should_reassign = has_gain & ~col("book_id").isin(pinned_ids)
        new_cluster = when(should_reassign, col("closest")).otherwise(col("cluster_no"))
        books = books.withColumn("cluster_no", new_cluster)


def cluster_books(paragraphs: DataFrame, clusters: int = 8) -> Clustering:
    """Cluster books by the cosine similarity of their word weights, skipping books with no words.

    Initial assignments are round-robin, so the result is reproducible. ``assignments`` has
    ``cluster_no`` and ``similarity``; ``centres`` has a ``weight`` per ``cluster_no`` and ``word``.
    """
    with BookSpace(paragraphs) as space:
        book_ids = space.books.select("book_id")
        clusters = max(1, min(clusters, book_ids.count()))
        numbered = with_running_totals(book_ids, ["book_id"], {"turn": lit(1)})
        initial_df = numbered.withColumn(
            "cluster_no", ((col("turn") - 1) % clusters).cast("int")
        )
        books = _reassign_until_converged(space, initial_df, clusters)
        centroids = materialize(
            space.to_words(_one_hot_assignments(books, clusters), clusters)
        )
    weights = centroids.select("word", posexplode("vec").alias("cluster_no", "weight"))
    return Clustering(
        assignments=books.select("book_id", "cluster_no", "similarity"),
        centres=weights.filter(col("weight") > 0).select(
            "cluster_no", "word", "weight"
        ),
    )
