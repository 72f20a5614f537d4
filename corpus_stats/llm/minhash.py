"""Shingle sets, MinHash LSH bands, odd sketches, and pairwise similarity within small blocks."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from corpus_stats.llm.batches import (
    to_binary_array,
    flatten_bytes,
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)

# For a pair exactly at the threshold: the maximum probability of sharing no band, and how many
# standard deviations its sketch distance may exceed the expected value.
_BAND_MISS_RATE = 2e-6
_SKETCH_MARGIN = 5

_MULTIPLIERS = (
    mix_hash64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
_SHINGLES_PER_CHUNK = 1024
_ROWS_PER_STEP = 512


def _minhash(shingles: np.ndarray) -> np.ndarray:
    minhashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32) | 1
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        permuted = values[start : start + _SHINGLES_PER_CHUNK, None] * _MULTIPLIERS
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Build odd sketches. Each MinHash value flips one bit, so shared values cancel under XOR."""
    num_rows = len(minhashes)
    bit_indices = (minhashes % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        num_rows
    )[:, None]
    return np.packbits(
        np.bincount(bit_indices.ravel(), minlength=num_rows * SKETCH_BITS) & 1
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if the Jaccard similarity of their word shingle sets is at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 10 to 100 and shingle_words at least 1"
            )

    @property
    def band_rows(self) -> int:
        """Maximum rows per LSH band that keeps the false negative rate within ``_BAND_MISS_RATE``."""
        similarity = self.percent / 100
        return max(
            rows
            for rows in range(1, NUM_PERMUTATIONS + 1)
            if (1 - similarity**rows) ** (NUM_PERMUTATIONS // rows) <= _BAND_MISS_RATE
        )

    @property
    def max_odd_bits(self) -> float:
        """Maximum Hamming distance between sketches of similar sets (Mitzenmacher et al., 2014)."""
        similarity = self.percent / 100
        symmetric_diff = 2 * NUM_PERMUTATIONS * (1 - similarity)
        damping = math.exp(-2 * symmetric_diff / SKETCH_BITS)
        sampling_variance = damping**2 * 2 * symmetric_diff * similarity
        collision_variance = (
            SKETCH_BITS / 4 * (1 - damping**2) - symmetric_diff * damping**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return SKETCH_BITS / 2 * (1 - damping) + _SKETCH_MARGIN * stddev

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = (
            tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that a text shorter than a shingle still produces one shingle.
        word_counts = np.bincount(text_indices, minlength=len(texts))
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes[
            words.indices.to_numpy()
        ]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix_hash64(hashes + padded[shift : shift + len(hashes)])
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + size]) for start, size in zip(offsets, sizes)
        )
        return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SIGNATURE_TYPE`` struct for each text."""
        sets = self.shingle_sets(texts)
        band_rows = self.band_rows
        salts = np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32
        minhashes = mix_hash64(
            np.stack([_minhash(shingles) for shingles in sets]) | salts
        )
        bands = (
            minhashes[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % band_rows]
            .reshape(len(sets), -1, band_rows)
            .sum(axis=2)
        )
        row_offsets = np.arange(len(sets) + 1)
        columns = [
            pa.array([len(shingles) for shingles in sets]),
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            pa.LargeListArray.from_arrays(
                row_offsets * bands.shape[1], bands.ravel().view(np.int64)
            ),
            to_binary_array(_odd_sketches(minhashes), row_offsets * (SKETCH_BITS // 8)),
        ]
        return pa.StructArray.from_arrays(columns, SIGNATURE_TYPE.names)

    def alike_by_sketch(self, sketches: pa.Array) -> np.ndarray:
        """Return a boolean matrix of candidate matches, by Hamming distance between odd sketches."""
        packed_bits = (
            flatten_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
        )
        distances = np.zeros((len(packed_bits), len(packed_bits)), np.uint16)
        for column in packed_bits.T.copy():
            distances += np.bitwise_count(column[:, None] ^ column)
        return distances <= self.max_odd_bits

    def alike_by_text(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean match matrix by exact Jaccard similarity. Each text must contain a word."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        return self._alike(
            sizes,
            set_indices,
            np.concatenate(sets),
            np.ones(len(set_indices), np.float32),
        )

    def alike_by_profile(self, profiles: pa.Array) -> np.ndarray:
        """Return the exact match matrix for profiles of (set size, shared parts, part sizes)."""
        sizes, parts, weights = profiles.flatten()
        set_indices = np.repeat(
            np.arange(len(sizes)), pc.list_value_length(parts).to_numpy()
        )
        weights = weights.flatten().to_numpy().astype(np.float64)
        return self._alike(
            sizes.to_numpy(), set_indices, parts.flatten().to_numpy(), weights
        )

    def _alike(
        self,
        sizes: np.ndarray,
        set_indices: np.ndarray,
        parts: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        order = np.argsort(parts)
        is_run_start = run_start_mask(parts[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        set_indices = set_indices[order[is_shared]]
        weights = weights[order[is_shared]]
        chunk_ids, column = np.divmod(
            np.cumsum(is_run_start[is_shared]) - 1, _SHINGLES_PER_CHUNK
        )
        intersections = np.zeros((len(sizes), len(sizes)), np.int32)
        row_slices = [
            slice(start, start + _ROWS_PER_STEP)
            for start in range(0, len(sizes), _ROWS_PER_STEP)
        ]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(set_indices)]
        ):
            chunk = np.zeros((len(sizes), column[end - 1] + 1), weights.dtype)
            chunk[set_indices[start:end], column[start:end]] = weights[start:end]
            membership = np.sign(chunk).T
            for rows in row_slices:
                intersections[rows] += (chunk[rows] @ membership).astype(np.int32)
        # Rearranged from: 100 * intersection >= percent * (size_a + size_b - intersection)
        scale = np.int64(100 + self.percent)
        scaled_sizes = self.percent * sizes.astype(np.int64)
        return np.vstack(
            [
                scale * intersections[rows] >= scaled_sizes[rows, None] + scaled_sizes
                for rows in row_slices
            ]
        )
