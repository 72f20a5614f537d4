"""Test that the validation fast path never accepts an invalid statistics line."""

from itertools import product

from corpus_stats.operators.summaries import parse_stats_lines, split_valid_stats_lines
from tests.helpers import make_df, collect_sorted_rows


def test_fast_path_validation_rejects_same_lines_as_full_parse(spark):
    # The malformed lines are synthetic test data.
    prefixes = ["w\t", "\t", "w", "a,b\t", "w\tx\t"]
    counts = ["1", "0", "01", "2.0", "1.5", "9" * 18, "9" * 19, "", "١"]
    suffixes = ["", ",", ",,", ",,,", ",1.0,0.0", ",x\t,y", "\n", "\u2028", " "]
    texts = [
        f"{prefix}{a},7,{b}{suffix}"
        for prefix, a, b, suffix in product(prefixes, counts, counts, suffixes)
    ]
    lines_df = make_df(spark, [(text,) for text in [*texts, None]], "line STRING")
    valid_df, invalid_df = split_valid_stats_lines(lines_df)
    expected = collect_sorted_rows(
        parse_stats_lines(lines_df).select("line", "reason").dropna(subset="reason")
    )
    assert collect_sorted_rows(invalid_df) == expected
    assert 0 < valid_df.count() == len(texts) + 1 - len(expected)
