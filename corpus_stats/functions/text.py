"""Text normalization and splitting into lines, blocks, key-value pairs and words."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    collate,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    when,
)

from corpus_stats.functions.columns import ColumnOrName, as_column

# Punctuation rules: separator characters and the double dash are replaced with a space, and a
# footnote bracket starts a new word. All other punctuation remains part of the word.
SEPARATOR_CHARACTERS = '.,"_;:?'
DOUBLE_DASH = "--"
FOOTNOTE_BRACKET = "["

# Whitespace that delimits words. Vertical tab and no-break space are not delimiters.
WORD_DELIMITERS = " \t\n\r\f"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
KEY_SEPARATOR = "\t"

_BLANK_CHARACTERS = " \t"
_BLANK_LINES_PATTERN = f"\n(?:[{_BLANK_CHARACTERS}]*+\n)++"
_WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _replace_separators(text: ColumnOrName, separators: str) -> Column:
    replaced = regexp_replace(text, f"[{separators}]", " ")
    return _replace(
        _replace(replaced, DOUBLE_DASH, " "), FOOTNOTE_BRACKET, f" {FOOTNOTE_BRACKET}"
    )


def normalize_punctuation(text: ColumnOrName) -> Column:
    """Apply the punctuation rules, preserving case and whitespace."""
    return _replace_separators(text, SEPARATOR_CHARACTERS)


def lowercase(text: ColumnOrName) -> Column:
    """Lowercase using full Unicode rules. The root collation avoids depending on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def standardize(text: ColumnOrName) -> Column:
    """Normalize text for counting. Punctuation goes first as it affects final-sigma lowercasing."""
    return lowercase(normalize_punctuation(text))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an ordered array of non-empty words. Null text yields an empty array."""
    # Replacing every delimiter with a space lets the split bypass the regex engine.
    normalized = _replace_separators(
        text, SEPARATOR_CHARACTERS + WORD_DELIMITERS.replace(" ", "")
    )
    return array_remove(split(lowercase(coalesce(normalized, lit(""))), " "), "")


def bare_word(word: ColumnOrName) -> Column:
    """Strip leading and trailing characters that are not Unicode letters, marks or numbers."""
    return regexp_extract(word, _WORD_CORE_PATTERN, 0)


def decode_file(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing malformed input with U+FFFD and stripping a leading BOM."""
    content = as_column(content)
    bom = BYTE_ORDER_MARK.encode()
    has_bom = substring(content, 1, len(bom)) == lit(bom)
    body = when(has_bom, substr(content, lit(len(bom) + 1))).otherwise(content)
    return make_valid_utf8(body.cast("string"))


def is_hidden_file(file_name: ColumnOrName) -> Column:
    """Check whether a file is hidden and excluded from input, such as ``_SUCCESS`` or a checksum."""
    file_name = as_column(file_name)
    return file_name.startswith("_") | file_name.startswith(".")


def _normalize_newlines(text: Column) -> Column:
    return _replace(_replace(text, "\r\n", "\n"), "\r", "\n")


def lines(text: ColumnOrName) -> Column:
    """Split text into lines, returning null for null or empty text.

    CRLF, CR and LF are all line terminators. A trailing terminator does not add an empty line.
    """
    text = as_column(text)
    stripped = (
        when(text.endswith("\r\n"), left(text, length(text) - 2))
        .when(text.endswith("\n") | text.endswith("\r"), left(text, length(text) - 1))
        .when(text != "", text)
    )
    return split(_normalize_newlines(stripped), "\n")


def blocks(text: ColumnOrName) -> Column:
    """Split hard-wrapped text into blocks at blank lines (only spaces and tabs)."""
    return split(_normalize_newlines(as_column(text)), _BLANK_LINES_PATTERN)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line contains only spaces and tabs, making it a block separator."""
    return btrim(line, lit(_BLANK_CHARACTERS)) == ""


def split_key_value(line: ColumnOrName, separator: str = KEY_SEPARATOR) -> Column:
    """Split a line at the first separator into two elements, or one if there is no separator."""
    if not separator:
        raise ValueError("the key separator must not be empty")
    return split(line, re.escape(separator), 2)
