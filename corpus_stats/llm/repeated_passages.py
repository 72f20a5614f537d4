"""Exact substring deduplication: remove long strings that occur earlier in the corpus.

A single suffix array over a large corpus does not fit in memory, so the corpus is partitioned into
buckets such that equal strings share a bucket. Each bucket is streamed through run-length indexes
of its earlier text, and the matching statistics identify the duplicates. Hashes are used only for
partitioning and never decide a match. A bucket that is too large for one task is repartitioned more
finely, so no occurrence is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)

from corpus_stats.llm.buckets import DEFERRED, REPEATED, match_buckets
from corpus_stats.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    build_key_filter,
    materialize_parquet,
    sanitized_text,
    join_texts,
)
from corpus_stats.llm.segments import (
    CHUNK_BYTES,
    POSITION_COLUMNS,
    AnchorConfig,
    find_candidate_windows,
)
from corpus_stats.plans.lookup import LookupTable

MIN_REPEAT_BYTES = 100
MAX_CANDIDATES = 16

_ANCHOR_LENGTH_RATIOS = (0.32, 0.72)


def _anchor_configs(min_bytes: int) -> Iterator[AnchorConfig]:
    """Yield increasing anchor lengths up to the full window, where buckets hold only duplicates."""
    for ratio in chain(_ANCHOR_LENGTH_RATIOS, repeat(1)):
        yield AnchorConfig(min_bytes, max(1, round(ratio * min_bytes)))


def _split_into_chunks(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Split each ``content`` into overlapping chunks so that every window is in exactly one."""
    offsets = expr(f"explode(sequence(0L, octet_length(content), {CHUNK_BYTES}))")
    content = (
        f"substring(content, offset + 1, {CHUNK_BYTES + min_bytes - 1}) AS content"
    )
    with_offsets = spans.withColumn("offset", offsets)
    return with_offsets.selectExpr(*DOCUMENT_KEY, "start + offset AS start", content)


def _merged(runs: DataFrame, end_padding: int) -> DataFrame:
    """Extend runs by ``end_padding`` and merge them into ``starts`` and ``ends`` per document."""
    starts = col("all_starts")
    ends = col("all_ends")
    span = struct("start", (col("start") + col("windows") + end_padding).alias("end"))

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

    bounds = runs.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set(span)["start"]).alias("all_starts"),
        sort_array(collect_set(span)["end"]).alias("all_ends"),
    )
    return bounds.select(
        *DOCUMENT_KEY,
        F.filter(starts, lambda _, i: has_gap_before(i)).alias("starts"),
        F.filter(ends, lambda _, i: has_gap_before(i + 1)).alias("ends"),
    )


def _find_candidate_spans(docs: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return ``POSITION_COLUMNS`` and ``content`` for text that shares a bucket with other text."""

    @arrow_udf("array<binary>")
    def extract_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def slice_content(
            content: bytes, starts: list[int], ends: list[int]
        ) -> list[bytes]:
            return [
                content[a : b + config.window_bytes - 1] for a, b in zip(starts, ends)
            ]

        texts = (content.as_py() for content in contents)
        list_type = pa.list_(pa.binary())
        return pa.array(
            map(slice_content, texts, starts.to_pylist(), ends.to_pylist()), list_type
        )

    content = sanitized_text().cast("binary").alias("content")
    texts = docs.select(*document_key(), lit(0).alias("start"), content)
    candidates = _merged(
        find_candidate_windows(_split_into_chunks(texts, config.window_bytes), config),
        0,
    )
    span_contents = extract_spans(col("text").cast("binary"), "starts", "ends").alias(
        "content"
    )
    joined = join_texts(materialize_parquet(candidates, "shared-windows"), docs).select(
        "*", span_contents
    )
    spans = joined.select(*DOCUMENT_KEY, inline(arrays_zip("starts", "content")))
    # Materialize here because a task with two Python operators would hold two Python workers.
    return materialize_parquet(spans.toDF(*POSITION_COLUMNS, "content"), "shared-text")


def _find_repeated_windows(
    docs: DataFrame, min_bytes: int, max_candidates: int
) -> DataFrame:
    chunks = _split_into_chunks(
        _find_candidate_spans(docs, next(_anchor_configs(min_bytes))), min_bytes
    )
    repeats = []
    for config in _anchor_configs(min_bytes):
        matched = materialize_parquet(
            match_buckets(chunks, config, max_candidates).drop("anchor"),
            "matched-segments",
        )
        repeats.append(
            matched.filter(col("state") == REPEATED).select(
                *POSITION_COLUMNS, "windows"
            )
        )
        chunks = matched.filter(col("state") == DEFERRED).select(
            *POSITION_COLUMNS, "content"
        )
        if chunks.isEmpty():
            return reduce(DataFrame.union, repeats)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document and a smaller offset. The two occurrences may
    overlap, and substrings never cross documents. Returns ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` as UTF-8 byte offsets and the ``kept`` bytes, which are binary because a span
    boundary may fall inside a multi-byte character.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text count as one document, and each of them gets that document's result.
    ``max_candidates`` affects only the execution plan, not the result.
    """
    if min_bytes < 2 or max_candidates < 1:
        raise ValueError("min_bytes must be at least 2 and max_rivals at least 1")

    @arrow_udf("binary")
    def remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def concat_remaining(
            content: bytes, starts: list[int], ends: list[int]
        ) -> bytes:
            return b"".join(content[a:b] for a, b in zip([0, *ends], [*starts, None]))

        texts = (content.as_py() for content in contents)
        return pa.array(
            map(concat_remaining, texts, starts.to_pylist(), ends.to_pylist()),
            pa.binary(),
        )

    repeats = _find_repeated_windows(docs, min_bytes, max_candidates)
    spans = LookupTable(_merged(repeats, min_bytes - 1), *DOCUMENT_KEY)
    texts = docs.select(
        "doc_id", *document_key(), sanitized_text().cast("binary").alias("content")
    )
    candidates, unchanged = build_key_filter(spans.table).split(texts)
    empty_array = array().cast("array<bigint>")
    starts = coalesce("starts", empty_array)
    ends = coalesce("ends", empty_array)
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    deduplicated = spans.join(candidates, "left").select(
        "doc_id",
        n_bytes,
        arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        remove_spans("content", starts, ends).alias("kept"),
    )
    return deduplicated.union(unchanged.select("doc_id", n_bytes, array(), "content"))
