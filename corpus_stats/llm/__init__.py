"""Corpus preparation for language-model training: filtering, deduplication, tokenization, sharding.

Operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of their names.
Unless documented otherwise, an operator returns one row per input row, treats null text as empty,
never truncates long texts and returns an empty result for empty input.
"""
