"""Token alignment between two tokenizers, A and B, over the same texts.

Cross-tokenizer distillation needs this mapping. The two token sequences of a text are merged by
byte offset, and each merge step is vectorized across all texts in a batch.
Texts are never shuffled; only counts per id pair and sums per document are.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from corpus_stats.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    apply_arrow_udf,
    lengths_to_offsets,
    concat_ranges,
)
from corpus_stats.llm.corpus import materialize_parquet, sanitized_text
from corpus_stats.llm.vocabularies import CachingEncoder, TokenBatch, Vocabulary
from corpus_stats.session import default_settings

# Longer documents are split across several vector lanes so they do not become merge stragglers.
TOKENS_PER_LANE = 512

# An alignment is ten times the size of its text, so use smaller read and write buffers.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
_CHUNK_BYTES = 768 << 10
_ID_BITS = 32
# Separator after a serialized id: within a side, after side A, after side B, and at the end.
_SEPARATORS = (",", "|", ";", "")
_AFTER_A, _AFTER_B, _AT_END = 1, 2, 3
_ALIGNMENT_TYPE = pa.struct(
    {
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "groups": pa.string(),
        "cuts": pa.list_(pa.int32()),
        "links": pa.list_(pa.int64()),
    }
)


class SharedBoundaries(NamedTuple):
    """The byte offsets at which both tokenizers end a token, and the indices of those tokens."""

    cuts: np.ndarray
    a_tokens: np.ndarray
    b_tokens: np.ndarray


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, lane_starts: np.ndarray
) -> SharedBoundaries:
    """Find the token end offsets shared by two sorted arrays with a vectorized two-pointer merge.

    Both arrays cover the same bytes, and A's tokens are split into lanes. The state has one column
    per lane: its two pointers and its stop index. Each step advances the side whose token ends
    first. On a tie, both advance and the step emits a link and a cut.
    """
    start_offsets = np.append(0, a_ends)[lane_starts]
    stops = np.append(lane_starts, len(a_ends))[1:]
    state = np.stack(
        [lane_starts, np.searchsorted(b_ends, start_offsets, "right"), stops]
    )
    b_matches = np.full(len(a_ends), -1)
    while state.size:
        a, b, stops = state
        end_diff = a_ends[a] - b_ends[b]
        b_matches[a] = np.where(end_diff == 0, b, -1)
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < stops).all():
            state = state.compress(is_active, axis=1)
    a_indices = np.flatnonzero(b_matches >= 0)
    return SharedBoundaries(a_ends[a_indices], a_indices, b_matches[a_indices])


def _filter_tokens(tokens: TokenBatch, mask: np.ndarray) -> TokenBatch:
    counts = np.diff(tokens.offsets)
    return TokenBatch(
        tokens.ids[np.repeat(mask, counts)], lengths_to_offsets(counts * mask)
    )


class Aligner:
    """Encodes batches of texts with two vocabularies and aligns the tokens."""

    def __init__(
        self, a: Vocabulary, b: Vocabulary, lane_tokens: int = TOKENS_PER_LANE
    ) -> None:
        self._encoders = CachingEncoder(a), CachingEncoder(b)
        self._lengths = byte_lengths(a.tokens), byte_lengths(b.tokens)
        self._lane_tokens = lane_tokens
        self._ids = max(map(len, self._lengths))
        self._numerals = pa.array(
            f"{n}{sep}" for sep in _SEPARATORS for n in range(self._ids)
        )

    def _byte_offsets(self, sides: list[TokenBatch]) -> list[np.ndarray]:
        return [
            lengths_to_offsets(lengths.take(side.ids))
            for side, lengths in zip(sides, self._lengths)
        ]

    def _notation(
        self, a: TokenBatch, b: TokenBatch, shared: SharedBoundaries
    ) -> pa.Array:
        """Serialize each text's groups, using one table lookup per token."""
        a_codes, b_codes = a.ids.copy(), b.ids.copy()
        a_codes[shared.a_tokens] += _AFTER_A * self._ids
        b_codes[shared.b_tokens] += _AFTER_B * self._ids
        b_codes[b.offsets[1:][np.diff(b.offsets) > 0] - 1] += (
            _AT_END - _AFTER_B
        ) * self._ids
        sizes = np.diff(
            np.column_stack([shared.a_tokens, shared.b_tokens]), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        codes = np.empty(len(is_a), a.ids.dtype)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        data, offsets = flatten_bytes(self._numerals.take(codes))
        return to_binary_array(data, offsets[a.offsets + b.offsets])

    def align(self, texts: pa.Array) -> pa.Array:
        """Return one alignment struct per text; see ``align_documents`` for the fields."""
        sides, sizes = [
            encoder.encode(texts) for encoder in self._encoders
        ], byte_lengths(texts)
        bounds = self._byte_offsets(sides)
        covers_text = [
            np.diff(ends[side.offsets]) == sizes for side, ends in zip(sides, bounds)
        ]
        if not np.all(covers_text):
            sides = [
                _filter_tokens(side, np.logical_and(*covers_text)) for side in sides
            ]
            bounds = self._byte_offsets(sides)
        (a, b), (a_bounds, b_bounds) = sides, bounds

        lanes = -(-np.diff(a.offsets) // self._lane_tokens)
        lane_starts = (
            np.repeat(a.offsets[:-1], lanes)
            + concat_ranges(0, lanes) * self._lane_tokens
        )
        shared = find_shared_boundaries(a_bounds[1:], b_bounds[1:], lane_starts)

        link_offsets = np.searchsorted(shared.a_tokens, a.offsets)
        cuts = shared.cuts - np.repeat(a_bounds[a.offsets[:-1]], np.diff(link_offsets))
        links = (
            a.ids[shared.a_tokens].astype(np.int64) << _ID_BITS | b.ids[shared.b_tokens]
        )
        columns = [np.diff(a.offsets), np.diff(b.offsets), self._notation(a, b, shared)]
        columns += [
            pa.LargeListArray.from_arrays(link_offsets, values)
            for values in (cuts, links)
        ]
        return pa.StructArray.from_arrays(columns, _ALIGNMENT_TYPE.names)


def align_documents(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return ``doc_id``, token counts ``n_a`` and ``n_b``, ``groups``, ``cuts`` and ``links``.

    The text is prefixed with a space for both tokenizers, as SentencePiece does by default. The
    ``cuts`` are the UTF-8 offsets in that string at which both end a token. They delimit the
    ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``. Two tokens that end at the same offset form a
    link; see ``unpack_link_ids``.

    A text has no tokens if it is null or empty, or if either side's tokens do not reconstruct it,
    which is the case for any text containing U+2581. Rows are aligned independently, so null and
    duplicate ids pass through.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoders' caches.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def align(texts: pa.Array) -> pa.Array:
        if "aligner" not in worker_cache.value:
            worker_cache.value["aligner"] = Aligner(a, b)
        return worker_cache.value["aligner"].align(texts)

    prefixed = when(
        sanitized_text() != "", concat(lit(" "), sanitized_text())
    ).otherwise("")
    alignment = apply_arrow_udf(prefixed, align, _ALIGNMENT_TYPE, _CHUNK_BYTES).alias(
        "alignment"
    )
    return docs.select("doc_id", alignment).select("doc_id", "alignment.*")


def unpack_link_ids(link: Column) -> list[Column]:
    """Unpack a link into ``a_id`` (upper 32 bits) and ``b_id`` (lower 32 bits)."""
    halves = shiftright(link, _ID_BITS), link.bitwiseAND((1 << _ID_BITS) - 1)
    return [
        half.cast("int").alias(name) for half, name in zip(halves, ("a_id", "b_id"))
    ]


def parse_groups(groups: Column) -> Column:
    """Parse a document's ``groups`` into an array of structs with id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (
            split(substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return struct(*(side.alias(name) for side, name in zip(ids, "ab")))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each distinct ``link`` with its ``a_id``, ``b_id``, ``count`` and ``best`` flag.

    A link is best if it has the highest count for its ``b_id``, including ties. One of two linked
    tokens is always a suffix of the other, so the result has at most about one row per byte of the
    two vocabularies, regardless of corpus size.
    """
    counts = aligned.select(explode("links").alias("link")).groupBy("link").count()
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return counts.select("link", *unpack_link_ids(col("link")), "count").withColumn(
        "best", is_best
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with ``n_best`` (number of best links) and their ``count_sum``.

    Both are 0 for a row without links, and duplicate rows are counted separately. The input is
    materialized to avoid encoding any text twice, so select only the columns you need first.
    """
    passthrough = aligned.drop("links", "n_best", "count_sum")
    with_row_ids = aligned.select(
        monotonically_increasing_id().alias("row_no"),
        struct(passthrough["*"]).alias("row"),
        "links",
    )
    with default_settings(aligned.sparkSession, _SMALL_BUFFER_OPTIONS):
        rows = materialize_parquet(with_row_ids, "alignments")
        # Materialize the counts first so that computing them cannot hit the broadcast timeout.
        counts = materialize_parquet(count_links(rows), "link-counts")
        scores = materialize_parquet(
            rows.select("row_no", explode("links").alias("link"))
            .join(broadcast(counts), "link")
            .groupBy("row_no")
            .agg(count_if("best").alias("n_best"), F.sum("count").alias("count_sum")),
            "link-scores",
        )
    score_columns = (
        coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")
    )
    return rows.join(scores.hint("merge"), "row_no", "left").select(
        "row.*", *score_columns
    )
