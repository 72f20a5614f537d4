"""Helpers for processing Arrow text batches as flat NumPy arrays, in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20
NUM_CODE_POINTS = 0x110000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20

# The multipliers of the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive span, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few chunks, unless the session sets its own limit.

    Several copies of each batch are held off-heap, and the default batch size is up to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_MAX_BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS, since the Python worker is reused for other tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``chunk_bytes`` in ``column``. A larger row gets its own batch."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(byte_lengths(batch[column]), chunk_bytes)
        )
    release_memory()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine rows into non-empty batches of at least ``min_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all values, and the offsets of the values in it."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the given offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each text newline-terminated, and the text offsets."""
    strings = texts.to_pylist()
    joined = "\n".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in strings]
    )


def all_characters() -> str:
    """Return a string of every Unicode code point in order, for building lookup tables."""
    return (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def apply_arrow_udf(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column, ``chunk_bytes`` at a time."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for rows in slice_by_size(byte_lengths(batch), chunk_bytes):
                yield func(batch[rows]).cast(return_type)
        release_memory()

    return apply(values)
