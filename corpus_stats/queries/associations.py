"""Word association queries. Each input row is one paragraph unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.operators import associations, graph, word_sets
from corpus_stats.operators.paragraphs import deduplicate_paragraphs
from corpus_stats.queries import sql
from corpus_stats.sources.tables import read_table, read_text_table

_NEARBY_PAIRS = """(
    SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b,
           count(*) AS pair_count
    FROM (SELECT row_no, word, pos + unnest(generate_series(1, {reach})) AS pos FROM tokens) a
    JOIN tokens b USING (row_no, pos)
    WHERE a.word <> b.word GROUP BY ALL)"""

_WITH_TOKENS = f"WITH RECURSIVE tokens AS MATERIALIZED {sql.tokens('paragraphs')}"

BIGRAM_STATS_SQL = sql.mean_and_variance_sql(f"""(
    SELECT first_word, second_word, count(*) AS doc_count, sum(tf)::BIGINT AS total_count,
           sum(tf * tf)::BIGINT AS sum_squares
    FROM (SELECT *, count(*) AS tf
          FROM (SELECT row_no, word AS first_word,
                       lead(word) OVER (PARTITION BY row_no ORDER BY pos) AS second_word
                FROM {sql.tokens("paragraphs")})
          WHERE second_word IS NOT NULL GROUP BY ALL)
    GROUP BY first_word, second_word)""")


def bigram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five statistics for each bigram."""
    return associations.consecutive_pair_stats(
        read_text_table(spark, data_dir, "paragraphs")
    )


WORD_COOCCURRENCE_SQL = f"""
    {_WITH_TOKENS}, pairs AS {_NEARBY_PAIRS.format(reach=5)},
    meetings AS (
        SELECT word, sum(pair_count)::DOUBLE AS n
        FROM (SELECT unnest([word_a, word_b]) AS word, pair_count FROM pairs) GROUP BY word
    )
    SELECT pairs.*, 2 * (SELECT sum(pair_count) FROM pairs) * pair_count / (a.n * b.n) AS lift
    FROM pairs JOIN meetings a ON a.word = word_a JOIN meetings b ON b.word = word_b
    WHERE pair_count >= 5"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of word pairs that co-occur within five words at least five times."""
    return associations.cooccurrence_lift(
        read_text_table(spark, data_dir, "paragraphs")
    )


WORD_COUNT_CORRELATION_SQL = f"""
    WITH counts AS MATERIALIZED {sql.term_counts("paragraphs")},
    widespread AS (
        SELECT word, (SELECT count(*) FROM paragraphs) AS n, sum(tf) AS total,
               sum(tf * tf) AS squares
        FROM counts GROUP BY word ORDER BY count(*) DESC, word LIMIT 200
    ), cells AS (SELECT * FROM counts SEMI JOIN widespread USING (word)),
    together AS (
        SELECT a.word AS first, b.word AS second, count(*) AS shared, sum(a.tf * b.tf) AS product
        FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
    )
    SELECT a.word AS word_a, b.word AS word_b, coalesce(shared, 0) AS shared_paragraphs,
           (a.n * coalesce(product, 0) - a.total * b.total) / (a.n * a.n) AS covariance,
           covariance * a.n * a.n / nullif(sqrt(a.n * a.squares - a.total * a.total)
               * sqrt(b.n * b.squares - b.total * b.total), 0) AS correlation
    FROM widespread a JOIN widespread b ON a.word < b.word
    LEFT JOIN together ON first = a.word AND second = b.word"""


def word_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count covariance and correlation for the top 200 words by document frequency."""
    return associations.word_count_correlations(
        read_text_table(spark, data_dir, "paragraphs")
    )


WORD_GRAPH_RANK_SQL = f"""
    {_WITH_TOKENS}, links AS {_NEARBY_PAIRS.format(reach=1)},
    arcs AS MATERIALIZED (
        SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS neighbour, pair_count
        FROM links
    ), nodes AS MATERIALIZED (
        SELECT word, sum(pair_count)::BIGINT AS strength, count(*) OVER () AS words
        FROM arcs GROUP BY word
    ), scores AS (
        SELECT 0 AS step, word, 1 / words AS score FROM nodes
        UNION ALL
        SELECT step + 1, neighbour, 0.15 / words + 0.85 * sum(score * pair_count / strength)
        FROM scores JOIN nodes USING (word) JOIN arcs USING (word)
        WHERE step < 20 GROUP BY step, neighbour, words
    )
    SELECT word, strength, score FROM scores JOIN nodes USING (word) WHERE step = 20"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's weighted PageRank in the word adjacency graph."""
    return graph.weighted_pagerank(read_text_table(spark, data_dir, "paragraphs"))


WORD_ASSOCIATION_GROUPS_SQL = f"""
    {_WITH_TOKENS}, totals AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
    arcs AS MATERIALIZED (
        SELECT unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS neighbour
        FROM {_NEARBY_PAIRS.format(reach=1)}
        JOIN totals a ON a.word = word_a JOIN totals b ON b.word = word_b
        WHERE pair_count >= 3 AND 10 * pair_count >= a.n + b.n
    ), reachable AS (
        SELECT word, word AS member FROM arcs
        UNION
        SELECT neighbour, member FROM reachable JOIN arcs USING (word)
    )
    SELECT word, min(member) AS group_word, count(*) AS group_size FROM reachable GROUP BY word"""


def word_association_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations as connected components of strongly associated adjacent words."""
    return graph.phrase_groups(read_text_table(spark, data_dir, "paragraphs"))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed word sets that occur in at least 10, and at least 0.5%, of distinct paragraphs."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return word_sets.mine_closed_word_sets(paragraphs)
