"""Tests for splitting text into words, lines, blocks and keys."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from corpus_stats.functions import text
from corpus_stats.operators.paragraphs import split_keys
from tests.helpers import make_df, plain_words


def evaluate_column_function(spark, function, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_tokenization_follows_punctuation_rules(spark):
    cases = {
        "Hello, World.": ["hello", "world"],
        "a--b a-b a---b a----b": ["a", "b", "a-b", "a", "-b", "a", "b"],
        "note[1] x[2]y [[z": ["note", "[1]", "x", "[2]y", "[", "[z"],
        '_It_ "is"; so: yes?': ["it", "is", "so", "yes"],
        "don't stop! (now)": ["don't", "stop!", "(now)"],
        "3.14 1,000 http://x.org/a_b": [
            "3",
            "14",
            "1",
            "000",
            "http",
            "//x",
            "org/a",
            "b",
        ],
        "a\tb\fc\rd\ne": ["a", "b", "c", "d", "e"],
        "a\x0bb c\xa0d": ["a\x0bb", "c\xa0d"],
        "ÉCOLE Straße “Q” a—b": ["école", "straße", "“q”", "a—b"],
        "-.-": ["-", "-"],
        "": [],
        ".,;": [],
        None: [],
    }
    assert_cases(spark, text.words, cases)


def test_lowercasing_is_full_unicode_and_locale_independent(spark):
    cases = {"İ I ΟΔΟΣ": "i\N{COMBINING DOT ABOVE} i οδος", "ΟΔΟΣ.Α": "οδος α"}
    assert_cases(spark, text.standardize, cases)


def test_standardize_preserves_whitespace_and_nulls(spark):
    assert_cases(
        spark, text.standardize, {" A---b\t[C]. ": " a -b\t [c]  ", "": "", None: None}
    )


def test_trailing_line_terminator_adds_no_extra_line(spark):
    cases = {
        "a\r\nb\rc\n\nd": ["a", "b", "c", "", "d"],
        "a\r\n": ["a"],
        "a\n\r": ["a", ""],
        "\n": [""],
        "a\x85b\fc\N{LINE SEPARATOR}": ["a\x85b\fc\N{LINE SEPARATOR}"],
        "": None,
        None: None,
    }
    assert_cases(spark, text.lines, cases)


def test_only_spaces_and_tabs_make_a_line_blank(spark):
    cases = {"a\r\nb\r\n \t\r\n\r\nc": ["a\nb", "c"], "a\n\f\nb": ["a\n\f\nb"]}
    assert_cases(spark, text.blocks, cases)


def test_bare_word_preserves_inner_punctuation(spark):
    assert_cases(
        spark, text.bare_word, {"(don't)!": "don't", "“é”": "é", "[1]": "1", "!!": ""}
    )


@pytest.mark.parametrize("separator", ["\t", "|", " :: "])
def test_split_keys_splits_on_first_separator(spark, separator):
    lines = [
        line.replace("\t", separator)
        for line in ("k\tred\tgreen", "all key", "\tblue", "")
    ]
    df = make_df(spark, [(line,) for line in lines], "line STRING")
    assert [
        tuple(row[1:]) for row in split_keys(df, separator=separator).collect()
    ] == [
        ("k", f"red{separator}green", True),
        ("all key", "", False),
        ("", "blue", True),
        ("", "", False),
    ]


def test_empty_separator_is_rejected(spark):
    with pytest.raises(ValueError):
        text.split_key_value("line", "")


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.text("aIİΣΟ語😀-.[]_'\"?:! \t\n\r\f\x0b\xa0"), min_size=50, max_size=50)
)
def test_tokenization_matches_python_reference(spark, texts):
    assert evaluate_column_function(spark, text.words, texts) == [
        plain_words(value) for value in texts
    ]


# Synthetic byte strings covering UTF-8 boundary cases, most of them deliberately malformed.
_UTF8_BOUNDARY_BYTES = st.lists(
    st.sampled_from(b"a\x80\x9f\xa0\xbb\xbf\xc3\xe0\xed\xef\xf0\xf4\xff")
)


@settings(max_examples=10, deadline=None)
@given(st.lists(_UTF8_BOUNDARY_BYTES.map(bytes), min_size=50, max_size=50))
def test_utf8_decoding_matches_python(spark, contents):
    expected = [content.decode("utf-8-sig", "replace") for content in contents]
    assert (
        evaluate_column_function(spark, text.decode_file, contents, "BINARY")
        == expected
    )
