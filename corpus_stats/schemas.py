"""DDL schemas for the result tables and the input tables in a data directory."""

MOMENT_FIELDS = "doc_count BIGINT, total_count BIGINT, sum_squares BIGINT"
STATISTIC_FIELDS = f"{MOMENT_FIELDS}, mean DOUBLE, variance DOUBLE"
WORD_MOMENTS = f"word STRING, {MOMENT_FIELDS}"
WORD_STATS = f"word STRING, {STATISTIC_FIELDS}"

PARAGRAPHS = (
    "para_id BIGINT, book_id BIGINT, line_no BIGINT, corpus STRING, text STRING, "
    "written_at TIMESTAMP, received_at TIMESTAMP"
)
STATS_LINES = "line_id BIGINT, run_id BIGINT, file_no INT, line STRING"

INPUT_TABLES = {
    "paragraphs": PARAGRAPHS,
    "paragraph_edits": (
        "edit_id BIGINT, para_id BIGINT, is_delete BOOLEAN, text STRING, "
        "edited_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "books": "book_id BIGINT, title STRING, lang STRING, genre STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "text_files": "file_id BIGINT, folder STRING, file_name STRING, content BINARY",
    "keyed_lines": "line_id BIGINT, file_name STRING, line STRING",
    "searches": "search_id BIGINT, phrase STRING",
    "stats_runs": "run_id BIGINT, input_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP",
    "stats_lines": STATS_LINES,
    "stats_records": (
        "record_id BIGINT, shard STRING, word STRING, "
        "rec STRUCT<counts: ARRAY<BIGINT>, stats: ARRAY<DOUBLE>>"
    ),
    "long_vectors": "vec_key STRING, vec ARRAY<BIGINT>",
    "double_vectors": "vec_key STRING, vec ARRAY<DOUBLE>",
    "vector_snapshots": "vec_key STRING, taken STRING, longs ARRAY<BIGINT>, doubles ARRAY<DOUBLE>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT",
}
