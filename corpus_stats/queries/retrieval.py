"""Information retrieval queries: term weighting, segmentation, indexing and search."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.operators import index, retrieval, sections, weights
from corpus_stats.operators.paragraphs import deduplicate_paragraphs
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.queries import sql
from corpus_stats.sources.tables import read_table, read_text_table, save_table

TF_IDF_WEIGHTS_SQL = f"""
    SELECT para_id, word, tf, doc_count,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY para_id)) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS doc_count,
                 tf * (1 + ln((SELECT count(DISTINCT para_id) FROM paragraphs) / doc_count)) AS raw
          FROM {sql.term_counts(sql.DISTINCT_PARAGRAPHS)})"""


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each paragraph."""
    return weights.tf_idf(
        deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    )


BOOK_KEYWORDS_SQL = f"""
    SELECT book_id, word,
           row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, word)::INT
               AS word_rank,
           total_count, book_count, score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS book_count,
                 total_count * ln(count(DISTINCT book_id) OVER () / book_count) AS score
          FROM {sql.moments_sql("paragraphs", "book_id")})
    QUALIFY word_rank <= 10"""


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords for each book, ranked by TF-IDF."""
    return weights.extract_keywords(read_text_table(spark, data_dir, "paragraphs"))


BOOK_SECTIONS_SQL = f"""
    WITH counts AS MATERIALIZED {sql.term_counts(sql.DISTINCT_PARAGRAPHS)},
    placed AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY line_no, para_id) AS place,
               count(*) OVER (PARTITION BY book_id) AS places
        FROM (SELECT DISTINCT para_id, book_id, line_no FROM counts)
    ), cells AS (
        SELECT placed.book_id, place, places, word, tf * (1 + ln(
                   (SELECT count(*) FROM placed) / count(*) OVER (PARTITION BY word))) AS weight
        FROM counts JOIN placed USING (para_id)
    ), blocks AS (
        SELECT book_id, gap, sum(if(place < gap, weight, 0)) AS a,
               sum(if(place < gap, 0, weight)) AS b
        FROM (SELECT *, place + unnest(generate_series(-4, 5)) AS gap FROM cells)
        WHERE gap BETWEEN 6 AND places - 4 GROUP BY book_id, gap, word
    ), gaps AS (
        SELECT book_id, gap AS place, sum(a * b) / sqrt(sum(a * a) * sum(b * b)) AS cohesion,
               round(cohesion, 9) AS level
        FROM blocks GROUP BY book_id, gap
    ), cuts AS (
        SELECT book_id, place, cohesion FROM gaps
        WINDOW book AS (PARTITION BY book_id ORDER BY place)
        QUALIFY level < round(avg(cohesion) OVER (PARTITION BY book_id), 9)
            AND level < coalesce(min(level) OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 2)
            AND level = min(level) OVER (book ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    )
    SELECT book_id, section_no, min(line_no) AS first_line, max(line_no) AS last_line,
           count(*) AS paragraph_count, max(cohesion) AS cohesion
    FROM (SELECT *, 1 + count(cohesion) OVER (PARTITION BY book_id ORDER BY place) AS section_no
          FROM placed LEFT JOIN cuts USING (book_id, place))
    GROUP BY book_id, section_no"""


def book_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each book into sections at local minima of lexical cohesion."""
    raw_df = read_table(spark, data_dir, "paragraphs")
    labelled_df = sections.label_sections(
        deduplicate_paragraphs(raw_df, "book_id", "line_no")
    )
    return sections.summarize_sections(labelled_df)


INVERTED_INDEX_SQL = f"""
    SELECT word, block_no, list(para_id ORDER BY para_id) AS para_ids,
           list(tf ORDER BY para_id) AS tfs
    FROM (SELECT *, (row_number() OVER (PARTITION BY word ORDER BY para_id) - 1) // 1000 AS block_no
          FROM {sql.term_counts(sql.DISTINCT_PARAGRAPHS)})
    GROUP BY word, block_no"""


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index with posting lists split into blocks of 1,000 paragraphs.

    Each file is sorted by word so that lookups can skip pages using Parquet min/max statistics.
    """
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    blocks = index.build_posting_blocks(paragraphs).sortWithinPartitions(
        "word", "block_no"
    )
    return save_table(blocks, output or new_scratch_path(spark, "index"))


SEARCH_PARAGRAPHS_SQL = f"""
    WITH counts AS (
        SELECT para_id, word, tf, count(*) OVER (PARTITION BY word) AS d,
               sum(tf) OVER (PARTITION BY para_id) AS length, sum(tf) OVER () AS tokens,
               (SELECT count(DISTINCT para_id) FROM paragraphs) AS n
        FROM {sql.term_counts(sql.DISTINCT_PARAGRAPHS)}
    ), sought AS (
        SELECT DISTINCT search_id, word
        FROM {sql.tokens("(SELECT search_id, phrase AS text FROM searches)")}
    ), scores AS (
        SELECT search_id, para_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5))
                   * 2.2 * tf / (tf + 0.3 + 0.9 * (length / (tokens / n)))) AS score
        FROM counts JOIN sought USING (word) GROUP BY ALL
    )
    SELECT search_id, para_id,
           row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, para_id)::INT
               AS hit_rank,
           score
    FROM scores QUALIFY hit_rank <= 10"""


def search_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 paragraphs for each saved search, ranked by BM25."""
    paragraphs = deduplicate_paragraphs(read_table(spark, data_dir, "paragraphs"))
    return retrieval.search(paragraphs, read_table(spark, data_dir, "searches"))


PHRASE_CONCORDANCE_SQL = f"""
    WITH sought AS (
        SELECT search_id, word, pos AS place, count(*) OVER (PARTITION BY search_id) AS length
        FROM {sql.tokens("(SELECT search_id, phrase AS text FROM searches)")}
    ), places AS (
        SELECT *,
               string_agg(word, ' ') OVER (own ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS behind,
               string_agg(word, ' ') OVER (own ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS ahead
        FROM {sql.tokens(sql.DISTINCT_PARAGRAPHS)} WINDOW own AS (PARTITION BY para_id ORDER BY pos)
    )
    SELECT search_id, para_id, min(pos) AS pos, book_id, line_no,
           arg_min(coalesce(behind, ''), place) AS left_context,
           arg_max(coalesce(ahead, ''), place) AS right_context
    FROM places JOIN sought USING (word)
    GROUP BY search_id, para_id, book_id, line_no, length, pos - place HAVING count(*) = length"""


def phrase_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each saved phrase, with five words of context on either side."""
    raw_df = read_table(spark, data_dir, "paragraphs")
    paragraphs = deduplicate_paragraphs(raw_df, "book_id", "line_no")
    hits = retrieval.concordance(paragraphs, read_table(spark, data_dir, "searches"))
    return hits.select(
        "search_id",
        "para_id",
        "pos",
        "book_id",
        "line_no",
        "left_context",
        "right_context",
    )
