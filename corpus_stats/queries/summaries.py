"""Store, update, validate and merge statistics."""

from pyspark.sql import DataFrame, SparkSession

from corpus_stats.functions.moments import STATISTIC_COLUMNS
from corpus_stats.jobs import merge
from corpus_stats.jobs.edits import EditableStatsTable
from corpus_stats.jobs.shard_summaries import SourceSummaries
from corpus_stats.jobs.weekly_loads import WeeklyStatsTable
from corpus_stats.operators.counting import document_word_stats, word_stats
from corpus_stats.operators.paragraphs import split_keys, split_lines
from corpus_stats.operators.runs import diff_latest_runs
from corpus_stats.operators.summaries import (
    audit_records,
    flatten_records,
    split_valid_stats_lines,
)
from corpus_stats.plans.lineage import new_scratch_path
from corpus_stats.queries import sql
from corpus_stats.sources import text_output
from corpus_stats.sources.tables import (
    load_stats_table,
    read_table,
    read_text_table,
    save_stats_table,
    save_table,
)

WRITE_STATS_TEXT_SQL = sql.stats_sql(sql.DOCUMENT_LINES)


def write_stats_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents' statistics as sorted text files, and read them back."""
    output = output or new_scratch_path(spark, "stats-text")
    stats = document_word_stats(read_text_table(spark, data_dir, "documents"))
    text_output.write_stats_text(stats, output)
    return text_output.read_stats_text(spark, output)


STATS_TABLE_ROUNDTRIP_SQL = sql.stats_sql("paragraphs")


def stats_table_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the statistics of all paragraph rows as a typed table, and read it back."""
    output = output or new_scratch_path(spark, "stats-table")
    save_stats_table(word_stats(read_text_table(spark, data_dir, "paragraphs")), output)
    return load_stats_table(spark, output)


PARTIAL_WORD_STATS_SQL = (
    f"SELECT * FROM {sql.moments_sql(sql.DOCUMENT_LINES, 'source')}"
)


def partial_word_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable partial aggregates for each document source."""
    summaries = SourceSummaries(
        spark, output or new_scratch_path(spark, "source-summaries")
    )
    summaries.add(
        split_lines(read_text_table(spark, data_dir, "documents")), load=data_dir
    )
    return summaries.read()


_WEEKLY_PARAGRAPHS = f"""(
    SELECT text, date_trunc('week', {sql.utc_date_sql("received_at")})::DATE AS week
    FROM {sql.DISTINCT_PARAGRAPHS})"""

STATS_TABLE_UPSERT_SQL = f"""
    SELECT * FROM ({sql.stats_sql(sql.DISTINCT_PARAGRAPHS)})
    JOIN (SELECT word, min(week) AS first_load, max(week) AS last_load
          FROM {sql.tokens(_WEEKLY_PARAGRAPHS)} GROUP BY word) USING (word)"""


def stats_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each weekly batch of paragraphs into a statistics table exactly once."""
    table = WeeklyStatsTable(spark, output or new_scratch_path(spark, "weekly-stats"))
    table.load(read_table(spark, data_dir, "paragraphs"))
    return table.read()


APPLY_PARAGRAPH_EDITS_SQL = sql.stats_sql(f"""(
    SELECT text FROM {sql.DISTINCT_PARAGRAPHS} ANTI JOIN paragraph_edits USING (para_id)
    UNION ALL
    SELECT text FROM paragraph_edits
    QUALIFY row_number() OVER (PARTITION BY para_id ORDER BY edited_at DESC, edit_id DESC) = 1
        AND NOT is_delete)""")


def apply_paragraph_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a statistics table from the paragraphs, then apply the change feed of edits."""
    paragraphs = read_table(spark, data_dir, "paragraphs")
    table = EditableStatsTable(spark, output or new_scratch_path(spark, "edited-stats"))
    table.create(paragraphs)
    table.apply_edits(read_table(spark, data_dir, "paragraph_edits"), paragraphs)
    return table.read()


MERGE_WORD_STATS_SQL = sql.mean_and_variance_sql(
    f"(SELECT word, {sql.SUMMED_MOMENTS} FROM {sql.USABLE_RECORDS} GROUP BY word)"
)


def merge_word_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the stored shard records into final statistics, quarantining invalid records."""
    records = read_table(spark, data_dir, "stats_records")
    return merge.merge_summary_tables(
        [records], output or new_scratch_path(spark, "merged-records")
    )


EXTEND_STATS_WITH_NEW_TEXT_SQL = sql.mean_and_variance_sql(f"""(
    SELECT word, if(min(side) = max(side), min(side), 'both') AS origin, {sql.SUMMED_MOMENTS}
    FROM (SELECT *, 'stored' AS side FROM {sql.USABLE_RECORDS}
          UNION ALL SELECT *, 'new' FROM {sql.moments_sql(sql.KEYED_TEXTS)})
    GROUP BY word)""")


def extend_stats_with_new_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the keyed lines' statistics with the stored records, tagging each word's origin."""
    return merge.extend_stored_summary(
        stored=read_table(spark, data_dir, "stats_records"),
        paragraphs=split_keys(read_text_table(spark, data_dir, "keyed_lines")),
        output=output or new_scratch_path(spark, "extended-stats"),
    )


_FINISHED_RUNS = """(
    SELECT run_id, input_id, count(*) OVER (PARTITION BY input_id) AS finished_runs,
           row_number() OVER (PARTITION BY input_id ORDER BY finished_at DESC, run_id DESC) AS age
    FROM stats_runs WHERE finished_at IS NOT NULL)"""

MERGE_LATEST_RUNS_SQL = sql.mean_and_variance_sql(f"""(
    SELECT word, count(DISTINCT run_id) AS run_count, {sql.SUMMED_MOMENTS}
    FROM {sql.VALID_STATS_LINES} JOIN {_FINISHED_RUNS} USING (run_id)
    WHERE age = 1 GROUP BY word)""")


def merge_latest_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the output lines of the latest finished run for each input."""
    return merge.merge_newest_runs(
        runs=read_table(spark, data_dir, "stats_runs"),
        lines=read_text_table(spark, data_dir, "stats_lines"),
        output=output or new_scratch_path(spark, "merged-runs"),
    )


DIFF_STATS_RUNS_SQL = f"""
    SELECT input_id, word,
           CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END
               AS change,
           sum(if(age = 1, doc_count, -doc_count))::BIGINT AS doc_count_delta,
           sum(if(age = 1, total_count, -total_count))::BIGINT AS total_count_delta,
           sum(if(age = 1, sum_squares, -sum_squares))::BIGINT AS sum_squares_delta
    FROM {sql.VALID_STATS_LINES} JOIN {_FINISHED_RUNS} USING (run_id)
    WHERE finished_runs >= 2 AND age <= 2
    GROUP BY input_id, word
    HAVING doc_count_delta <> 0 OR total_count_delta <> 0 OR sum_squares_delta <> 0"""


def diff_stats_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between the two latest finished runs of each input."""
    lines = read_text_table(spark, data_dir, "stats_lines")
    return diff_latest_runs(lines, read_table(spark, data_dir, "stats_runs"))


VALIDATE_STATS_LINES_SQL = f"SELECT line_id, run_id, reason FROM {sql.PARSED_STATS_LINES} WHERE reason IS NOT NULL"


def validate_stats_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the output lines that a merge would reject, and return their rejection reasons."""
    rejected_df = split_valid_stats_lines(
        read_text_table(spark, data_dir, "stats_lines")
    ).refused
    saved_df = save_table(
        rejected_df, output or new_scratch_path(spark, "refused-lines")
    )
    return saved_df.select("line_id", "run_id", "reason")


AUDIT_STATS_RECORDS_SQL = """
    SELECT record_id, shard, CASE
        WHEN word IS NULL THEN 'no_word'
        WHEN (width = 3 AND n > 0 AND s > 0 AND q > 0) IS NOT TRUE THEN 'bad_counts'
        WHEN NOT (n <= s AND s <= q AND q <= s * s AND s * s <= n * q) THEN 'impossible'
        WHEN coalesce(len(stats), 0) = 0 THEN NULL
        WHEN (len(stats) = 2 AND isfinite(stats[1]) AND isfinite(stats[2])) IS NOT TRUE
            THEN 'bad_stats'
        WHEN greatest(abs(stats[1] - s / n), abs(stats[2] - (q / n - (s / n) * (s / n))))
             > 1e-9 * (q / n) THEN 'stale'
    END AS problem
    FROM (SELECT *, len(rec.counts) AS width, rec.counts[1]::HUGEINT AS n,
                 rec.counts[2]::HUGEINT AS s, rec.counts[3]::HUGEINT AS q, rec.stats AS stats
          FROM stats_records)
    WHERE problem IS NOT NULL"""


def audit_stats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored records that are malformed or have inconsistent counts or stale statistics."""
    invalid_df = audit_records(read_table(spark, data_dir, "stats_records"))
    return invalid_df.select("record_id", "shard", "problem")


RESHAPE_STATS_VECTORS_SQL = """
    SELECT record_id, word, counts[1] AS doc_count, counts[2] AS total_count,
           counts[3] AS sum_squares, stats[1] AS mean, stats[2] AS variance,
           coalesce(list_count(counts) + list_count(stats) = 5, false) AS complete
    FROM (SELECT *, if(len(rec.counts) = 3, rec.counts, NULL) AS counts,
                 if(len(rec.stats) = 2, rec.stats, NULL) AS stats
          FROM stats_records)"""


def reshape_stats_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``counts`` and ``stats`` arrays of each stored record into scalar columns."""
    flattened_df = flatten_records(read_table(spark, data_dir, "stats_records"))
    return flattened_df.select("record_id", "word", *STATISTIC_COLUMNS, "complete")
