"""Executor-side helpers for processing Arrow batches as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GATHER_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total length, excluding their first row, is below `limit`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths + 1) // limit, prepend=-1))
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(lengths)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `target_bytes` bytes of `column` each, to bound memory usage."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract byte strings from `data` with the given start offsets and lengths."""
    chunks = [
        data[concat_ranges(starts[x], lengths[x])]
        for x in slices(lengths, _GATHER_BATCH_SIZE)
    ]
    return from_flat_bytes(
        np.concatenate([data[:0], *chunks]), np.append(0, np.cumsum(lengths))
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack vectors into a zero-padded float64 matrix with at least `min_width` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so similar inputs get uncorrelated hashes."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
