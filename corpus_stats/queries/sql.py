"""Shared SQL fragments for the DuckDB reference queries that define the expected results."""

# DuckDB lowercases per character, so Unicode's two special casing rules are applied explicitly.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’"
_FINAL_SIGMA = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$))"

# Regexes over hex-encoded bytes that match valid UTF-8 and prefixes of multi-byte sequences.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89].)"
_UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_UTF8_CONTINUATION}|F48.)"
_VALID_UTF8 = f"(?:[0-7].|(?:C[2-9A-F]|D.|{_UTF8_3_BYTE_PREFIX}|{_UTF8_4_BYTE_PREFIX}{_UTF8_CONTINUATION}){_UTF8_CONTINUATION})+"
_MALFORMED_UTF8 = (
    f"{_UTF8_3_BYTE_PREFIX}|{_UTF8_4_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|.."
)


def normalize_sql(text: str) -> str:
    """Return a SQL expression that normalises punctuation in ``text``."""
    return f"""replace(regexp_replace({text}, '[.,"_;:?]|--', ' ', 'g'), '[', ' [')"""


def lowercase_sql(text: str) -> str:
    """Return a SQL expression that lowercases ``text`` using full Unicode case mapping."""
    final_sigma_expr = rf"regexp_replace({text}, '{_FINAL_SIGMA}', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma_expr}, 'İ', 'i' || chr(775)))"


def words(text: str) -> str:
    """Return a SQL expression that tokenizes ``text`` into a list of words."""
    return rf"regexp_extract_all(coalesce({lowercase_sql(normalize_sql(text))}, ''), '[^ \t\n\r\f]+')"


def split_lines_sql(documents: str) -> str:
    """Return a subquery with one row per line of ``text``, numbered by ``line_no``."""
    return rf"""(
        SELECT * EXCLUDE (text, parts), generate_subscripts(parts, 1) AS line_no,
               unnest(parts) AS text
        FROM (SELECT *, regexp_split_to_array(
                            regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
              FROM {documents} WHERE text <> ''))"""


def tokens(paragraphs: str) -> str:
    """Return a subquery with one row per ``word`` and ``pos``; ``row_no`` is the paragraph key."""
    return f"""(
        SELECT * EXCLUDE (text, parts), (generate_subscripts(parts, 1) - 1)::INT AS pos,
               unnest(parts) AS word
        FROM (SELECT *, row_number() OVER () AS row_no, {words("text")} AS parts
              FROM {paragraphs}))"""


def term_counts(paragraphs: str) -> str:
    """Return a subquery with the term frequency ``tf`` of each word in each paragraph."""
    return f"(SELECT * EXCLUDE (pos), count(*) AS tf FROM {tokens(paragraphs)} GROUP BY ALL)"


def moments_sql(paragraphs: str, *by: str) -> str:
    """Return a subquery that aggregates the three moments per group and word."""
    return f"""(
        SELECT {", ".join([*by, "word"])}, count(*) AS doc_count, sum(tf)::BIGINT AS total_count,
               sum(tf * tf)::BIGINT AS sum_squares
        FROM {term_counts(paragraphs)} GROUP BY ALL)"""


def mean_and_variance_sql(word_moments: str) -> str:
    """Return a query that adds ``mean`` and ``variance`` columns to ``word_moments``."""
    return f"""
        SELECT *, total_count::DOUBLE / doc_count AS mean,
               sum_squares::DOUBLE / doc_count - mean * mean AS variance
        FROM {word_moments}"""


def stats_sql(paragraphs: str, *by: str) -> str:
    """Return a query that computes the moments, mean and variance per group and word."""
    return mean_and_variance_sql(moments_sql(paragraphs, *by))


def utc_date_sql(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


SUMMED_MOMENTS = """sum(doc_count)::BIGINT AS doc_count, sum(total_count)::BIGINT AS total_count,
    sum(sum_squares)::BIGINT AS sum_squares"""

DISTINCT_PARAGRAPHS = "(SELECT DISTINCT * FROM paragraphs)"

DATED_PARAGRAPHS = f"""(
    SELECT *, {utc_date_sql("written_at")} AS day FROM paragraphs WHERE written_at IS NOT NULL)"""

DOCUMENT_LINES = split_lines_sql("documents")

FILE_TEXTS = f"""(
    SELECT file_id, folder, file_name, array_to_string(list_transform(
               regexp_extract_all(regexp_replace(hex(content), '^EFBBBF', ''),
                                  '{_VALID_UTF8}|{_MALFORMED_UTF8}'),
               lambda piece: decode(unhex(
                   if(regexp_full_match(piece, '{_VALID_UTF8}'), piece, 'EFBFBD')))), '') AS text
    FROM text_files WHERE file_name[1] NOT IN ('_', '.'))"""

FILE_LINES = split_lines_sql(FILE_TEXTS)

KEYED_TEXTS = r"""(
    SELECT line_id, regexp_extract(line, '^[^\t]*') AS line_key,
           regexp_replace(line, '^[^\t]*\t?', '') AS text, contains(line, chr(9)) AS has_separator
    FROM keyed_lines)"""

PARSED_STATS_LINES = r"""(
    WITH split AS (
        SELECT *, split_part(line, chr(9), 1) AS word,
               string_split(regexp_replace(line, '^[^\t]*\t?', ''), ',') AS fields
        FROM stats_lines
    ), numbers AS (
        SELECT *, list_transform(fields[1:3], lambda field: regexp_extract(
                      field, '^(-?[0-9]+)(?:\.([0-9]+))?(?:E([0-9]+))?$',
                      ['whole', 'fraction', 'exponent'])) AS parts
        FROM split
    ), shifted AS (
        SELECT *, list_transform(parts, lambda p: struct_insert(p, places := least(
                      ('0' || p.exponent)::DOUBLE, length(p.fraction) + 20)::INT)) AS moved
        FROM numbers
    ), counted AS (
        SELECT *, list_transform(moved, lambda p: try_cast(
                      p.whole || rpad(p.fraction, p.places, '0') AS BIGINT)) AS counts
        FROM shifted
    )
    SELECT line_id, run_id, word, counts[1] AS doc_count, counts[2] AS total_count,
           counts[3] AS sum_squares,
           CASE WHEN NOT contains(line, chr(9)) THEN 'no_tab'
                WHEN word = '' THEN 'empty_word'
                WHEN len(fields) NOT IN (3, 5) THEN 'field_count'
                WHEN list_bool_or([p.whole = '' FOR p IN moved]) THEN 'not_a_number'
                WHEN list_bool_or([length(rtrim(p.fraction, '0')) > p.places FOR p IN moved])
                    THEN 'not_whole'
                WHEN list_bool_or([coalesce(n, 0) < 1 FOR n IN counts]) THEN 'out_of_range'
           END AS reason
    FROM counted)"""

VALID_STATS_LINES = f"(SELECT * FROM {PARSED_STATS_LINES} WHERE reason IS NULL)"

USABLE_RECORDS = """(
    SELECT word, rec.counts[1] AS doc_count, rec.counts[2] AS total_count,
           rec.counts[3] AS sum_squares
    FROM stats_records
    WHERE word IS NOT NULL AND len(rec.counts) = 3
      AND rec.counts[1] > 0 AND rec.counts[2] > 0 AND rec.counts[3] > 0)"""
