"""Paragraph topic model: probabilistic latent semantic analysis with a background distribution.

A word is drawn either from the corpus-wide background or from one of its paragraph's topics (Zhai,
Velivelli and Yu, 2004). The background absorbs function words, so no stop list is needed. Counts
are scaled to 1 + ln(count), so that a line repeating one word cannot dominate a topic.

The model is fitted on the full vocabulary. Paragraphs are packed into groups of blocks that are
cached and never reshuffled, and the model is sharded by word. In each iteration, every group runs
the E-step on its paragraphs and sends each shard one packed update: the expected counts per topic
for that shard's words. Each shard sums its updates and responds to every group with the sums for
that group's words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from corpus_stats.functions.text import words
from corpus_stats.plans.lineage import cached, materialize, materialize_with_metrics
from corpus_stats.plans.packing import pack, positions_by_part, union_of, unpack
from corpus_stats.plans.placement import meet, place
from corpus_stats.plans.word_blocks import (
    TOKENS_PER_BLOCK,
    WordBlocks,
    to_single_row_list,
)

BACKGROUND_WEIGHT = 0.5

_MIXTURE_ITERATIONS = 5
_ITERATIONS_PER_CHECKPOINT = 4
_SMOOTHING = 0.01
_BLOCK_SCHEMA = "para_ids ARRAY<BIGINT>, lengths BINARY, slots BINARY, masses BINARY"
# ``vectors`` has one column per word: its scaled count in the corpus, then in each topic.
_SHARD_UPDATE_SCHEMA = "group INT, shard INT, word_nos BINARY, vectors BINARY"
_SHARD_RESPONSE_SCHEMA = f"{_SHARD_UPDATE_SCHEMA}, totals BINARY"


class TopicModel(NamedTuple):
    """Fitted ``weight`` per ``topic_no`` and ``word``, and ``share`` per ``para_id`` and ``topic_no``.

    Each topic's weights sum to 1, as do each paragraph's shares.
    """

    word_weights: DataFrame
    paragraph_mixes: DataFrame


def _encode(rows: pa.RecordBatch, tokens: np.ndarray) -> tuple[dict, np.ndarray]:
    """Encode a block as a sparse matrix of log-scaled counts; also return each word's total."""
    paragraph_idx = pc.list_parent_indices(rows["words"]).to_numpy()
    cell_keys, counts = np.unique(paragraph_idx << 32 | tokens, return_counts=True)
    word_idx = cell_keys.astype(np.int32)
    scaled_counts = (1 + np.log(counts)).astype(np.float32)
    matrix = {
        "lengths": np.bincount(cell_keys >> 32),
        "slots": word_idx,
        "masses": scaled_counts,
    }
    packed = {name: [pack(array)] for name, array in matrix.items()}
    return {"para_ids": to_single_row_list(rows["para_id"]), **packed}, np.bincount(
        word_idx, scaled_counts
    )


def _build_shard_updates(
    blocks: pa.Table, word_nos: np.ndarray, vectors: np.ndarray, num_shards: int
) -> pa.Table:
    """Build a group's update for each shard. Empty ones are sent too, to get that shard's totals."""
    indices_by_shard = positions_by_part(word_nos % num_shards, num_shards)
    return pa.table(
        {
            "group": pa.repeat(blocks["group"][0], num_shards),
            "shard": np.arange(num_shards, dtype=np.int32),
            "word_nos": [pack(word_nos[indices]) for indices in indices_by_shard],
            "vectors": [
                pack(vectors.take(indices, axis=1).astype(np.float32))
                for indices in indices_by_shard
            ],
        }
    )


def _build_shard_responses(
    updates: pa.Table, word_nos: np.ndarray, vectors: np.ndarray, last: bool
) -> pa.Table:
    """Build a shard's response to each group. If ``last``, add a null-group row with the full shard."""
    vectors_f32 = vectors.astype(np.float32)
    groups = updates["group"].to_pylist()
    indices_by_group = (
        np.searchsorted(word_nos, unpack(requested))
        for requested in updates["word_nos"]
    )
    packed_vectors = [
        pack(vectors_f32.take(indices, axis=1)) for indices in indices_by_group
    ]
    packed_word_nos = updates["word_nos"].to_pylist()
    if last:
        groups.append(None)
        packed_word_nos.append(pack(word_nos))
        packed_vectors.append(pack(vectors))
    return pa.table(
        {
            "group": pa.array(groups, pa.int32()),
            "shard": pa.repeat(updates["shard"][0], len(groups)),
            "word_nos": packed_word_nos,
            "vectors": packed_vectors,
            "totals": [pack(vectors.sum(axis=1))] * len(groups),
        }
    )


def _init_random_model(
    blocks: DataFrame, word_blocks: WordBlocks, topics: int, seed: int, last: bool
) -> DataFrame:
    """Initialize topics by randomly perturbing the word counts.

    Common words are perturbed most, so the topics of rare words are driven by their paragraphs.
    """
    num_shards = word_blocks.groups

    def build_requests(group: pa.Table) -> pa.Table:
        word_nos = union_of(map(unpack, group["word_nos"]))
        return _build_shard_updates(
            group, word_nos, np.zeros((0, len(word_nos))), num_shards
        )

    def build_responses(shard_requests: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word_no")
        vectors = pc.list_flatten(rows["vec"]).to_numpy().reshape(len(rows), topics + 1)
        return _build_shard_responses(
            shard_requests, rows["word_no"].to_numpy(), vectors.T.copy(), last
        )

    noise_scale = "amount / (amount + 5) / power(2, 63)"
    topic_exprs = (
        f"amount * (1 + {noise_scale} * xxhash64({seed}, {n}, word))"
        for n in range(topics)
    )
    rows = word_blocks.vocabulary.selectExpr(
        f"int(word_no % {num_shards}) AS shard",
        "word_no",
        f"array(amount, {', '.join(topic_exprs)}) AS vec",
    )
    requests = (
        blocks.select("group", "word_nos")
        .groupBy("group")
        .applyInArrow(build_requests, _SHARD_UPDATE_SCHEMA)
    )
    return meet(
        place(requests, "shard", num_shards),
        rows,
        ["shard"],
        num_shards,
        build_responses,
        _SHARD_RESPONSE_SCHEMA,
    )


def _compute_word_rates(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's sorted word IDs and their rates in the background and in each topic."""
    totals = sum(
        map(unpack, responses.select(["shard", "totals"]).sort_by("shard")["totals"])
    )
    word_nos = union_of(map(unpack, responses["word_nos"]))
    rates = np.empty((len(totals), len(word_nos)), np.float32)
    for shard_word_nos, vectors in zip(responses["word_nos"], responses["vectors"]):
        smoothed_counts = unpack(vectors).reshape(len(totals), -1) + _SMOOTHING
        rates[:, np.searchsorted(word_nos, unpack(shard_word_nos))] = (
            smoothed_counts / (totals[:, None] + _SMOOTHING)
        )
    return word_nos, rates


def _run_e_step(
    group: pa.Table, word_nos: np.ndarray, word_rates: np.ndarray
) -> Iterator[tuple]:
    """Yield each block's topic mixtures, word indices into ``word_nos``, and corpus and topic counts."""
    for block in zip(*group.select(["word_nos", "lengths", "slots", "masses"]).columns):
        block_word_nos, lengths, word_idx, scaled_counts = map(unpack, block)
        indices = np.searchsorted(word_nos, block_word_nos)
        rates = word_rates.take(indices, axis=1).take(word_idx, axis=1)
        background_rates = BACKGROUND_WEIGHT * rates[0]
        topic_rates = (1 - BACKGROUND_WEIGHT) * rates[1:]
        mixtures = np.full(
            (len(topic_rates), len(lengths)), 1 / len(topic_rates), np.float32
        )
        for _ in range(_MIXTURE_ITERATIONS):
            expected_counts = mixtures.repeat(lengths, axis=1)
            expected_counts *= topic_rates
            expected_counts *= scaled_counts / (
                expected_counts.sum(axis=0) + background_rates
            )
            mixtures = (
                np.add.reduceat(expected_counts, lengths.cumsum() - lengths, axis=1)
                + _SMOOTHING
            )
            mixtures /= mixtures.sum(axis=0)
        yield mixtures.T, indices, [
            np.bincount(word_idx, counts)
            for counts in (scaled_counts, *expected_counts)
        ]


def _run_em_iteration(
    blocks: DataFrame, model: DataFrame, num_groups: int, topics: int, last: bool
) -> DataFrame:
    def compute_updates(group: pa.Table, responses: pa.Table) -> pa.Table:
        word_nos, rates = _compute_word_rates(responses)
        vectors = np.zeros(rates.shape)
        for _, indices, block_counts in _run_e_step(group, word_nos, rates):
            for total, counts in zip(vectors, block_counts):
                total[indices] += counts
        return _build_shard_updates(group, word_nos, vectors, num_groups)

    def aggregate_updates(updates: pa.Table) -> pa.Table:
        word_nos = union_of(map(unpack, updates["word_nos"]))
        vectors = np.zeros((topics + 1, len(word_nos)))
        for group_word_nos, counts in zip(updates["word_nos"], updates["vectors"]):
            indices = np.searchsorted(word_nos, unpack(group_word_nos))
            vectors[:, indices] += unpack(counts).reshape(topics + 1, -1)
        return _build_shard_responses(updates, word_nos, vectors, last)

    updates = meet(
        blocks, model, ["group"], num_groups, compute_updates, _SHARD_UPDATE_SCHEMA
    )
    return (
        place(updates, "shard", num_groups)
        .groupBy("shard")
        .applyInArrow(aggregate_updates, _SHARD_RESPONSE_SCHEMA)
    )


def _infer_topic_mixtures(
    blocks: DataFrame, model: DataFrame, num_groups: int
) -> DataFrame:
    def infer_mixtures(group: pa.Table, responses: pa.Table) -> pa.Table:
        tables = []
        for para_ids, (mixtures, _, _) in zip(
            group["para_ids"], _run_e_step(group, *_compute_word_rates(responses))
        ):
            mixtures = mixtures.astype(np.float64)
            offsets = np.arange(len(mixtures) + 1, dtype=np.int32) * mixtures.shape[1]
            shares = pa.ListArray.from_arrays(
                offsets, (mixtures / mixtures.sum(axis=1)[:, None]).ravel()
            )
            tables.append(pa.table({"para_id": para_ids.values, "mix": shares}))
        return pa.concat_tables(tables)

    responses = model.filter("group IS NOT NULL")
    schema = "para_id BIGINT, mix ARRAY<DOUBLE>"
    paragraph_mixtures = materialize(
        meet(blocks, responses, ["group"], num_groups, infer_mixtures, schema)
    )
    return paragraph_mixtures.select(
        "para_id", posexplode("mix").alias("topic_no", "share")
    )


def _topic_word_weights(
    model: DataFrame, word_blocks: WordBlocks, topics: int
) -> DataFrame:
    def decode_shard(shard: pa.Table, vocabulary: pa.Table) -> pa.Table:
        topic_counts = unpack(shard["vectors"][0]).reshape(topics + 1, -1)[1:]
        offsets = np.arange(len(vocabulary) + 1, dtype=np.int32) * topics
        vectors = pa.ListArray.from_arrays(offsets, topic_counts.T.ravel())
        return pa.table({"word": vocabulary.sort_by("word_no")["word"], "vec": vectors})

    shards = place(model.filter("group IS NULL"), "shard", word_blocks.groups)
    vocabulary = word_blocks.vocabulary.selectExpr(
        f"int(word_no % {word_blocks.groups}) AS shard", "word_no", "word"
    )
    word_vectors, metrics = materialize_with_metrics(
        meet(
            shards,
            vocabulary,
            ["shard"],
            word_blocks.groups,
            decode_shard,
            "word STRING, vec ARRAY<DOUBLE>",
        ),
        totals=expr(f"array({', '.join(f'sum(vec[{n}])' for n in range(topics))})"),
    )
    totals = [
        (total or 0.0) + _SMOOTHING * word_blocks.vocabulary_size
        for total in metrics["totals"]
    ]
    exploded_topics = posexplode("vec").alias("topic_no", "mass")
    weight = (col("mass") + _SMOOTHING) / lit(totals)[col("topic_no")]
    return word_vectors.select("word", exploded_topics).select(
        "topic_no", "word", weight.alias("weight")
    )


def fit_topic_model(
    paragraphs: DataFrame,
    topics: int = 12,
    iterations: int = 12,
    seed: int = 0,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> TopicModel:
    """Fit topics to paragraphs with a unique ``para_id``. Paragraphs without words get no mixture."""
    tokenized = paragraphs.select("para_id", words("text").alias("words"))
    word_blocks = WordBlocks(tokenized, _encode, _BLOCK_SCHEMA, tokens_per_block)
    with cached(place(word_blocks.blocks, "group", word_blocks.groups)) as blocks:
        model = materialize(
            _init_random_model(blocks, word_blocks, topics, seed, last=iterations < 1)
        )
        for iteration in range(1, iterations + 1):
            model = _run_em_iteration(
                blocks, model, word_blocks.groups, topics, last=iteration == iterations
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                model = materialize(model)
        return TopicModel(
            _topic_word_weights(model, word_blocks, topics),
            _infer_topic_mixtures(blocks, model, word_blocks.groups),
        )
