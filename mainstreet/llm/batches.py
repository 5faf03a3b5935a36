"""Executor-side helpers shared by the operators: size-bounded Arrow batches and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_SIZE = 1 << 20
# 2^64 divided by the golden ratio: the standard constant for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows into chunks of about ``size`` bytes or elements of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes = length_fn(values).to_numpy().astype(np.int64) + 1
        chunk_starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // size)
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length ``columns`` changes, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def compute_offsets(sequences: Sequence) -> np.ndarray:
    """Return each sequence's start offset after concatenation, followed by the total length."""
    return np.append(
        0, np.fromiter(map(len, sequences), np.int64, len(sequences)).cumsum()
    )


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list column with one row per array."""
    values = np.concatenate([np.empty(0, dtype), *arrays])
    return pa.ListArray.from_arrays(
        pa.array(compute_offsets(arrays), pa.int32()), values
    )


def from_list_array(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column, which must not contain nulls, to one NumPy array per row."""
    list_array = column.combine_chunks()
    values = list_array.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_numpy())
    ]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into order-sensitive 64-bit hashes."""
    state = left * _GOLDEN_RATIO_64
    state ^= state >> np.uint64(29)
    state += right
    state *= _GOLDEN_RATIO_64
    return state


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each whitespace-separated word, in order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``size`` consecutive hashes."""
    ngrams = hashes
    for offset in range(1, size):
        ngrams = combine_hashes(ngrams[:-1], hashes[offset:])
    return ngrams
