"""Vectorized operations on Arrow text batches, using flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Byte lookup table that maps A-Z to a-z.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")


class ByteRanges(NamedTuple):
    """Byte ranges such as words. Text ``i`` contains the ranges ``firsts[i]:firsts[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of ranges in each text."""
        return np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each range."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def contents(self, data: np.ndarray) -> pa.Array:
        """Extract the bytes of each range."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(data))
        return to_binary_array(data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def iter_chunk_slices(texts: pa.Array, n_bytes: int = 2**20) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``n_bytes`` each, to limit memory use."""
    ends = np.cumsum(compute.binary_length(texts).fill_null(0).to_numpy())
    split_points = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array; the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> ByteRanges:
    """Find the maximal runs of bytes where ``mask`` is true, splitting at text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[offsets] = True
    prev_mask = np.append(False, mask)
    next_mask = np.append(mask, False)
    starts = np.flatnonzero(next_mask & (is_boundary | ~prev_mask))
    ends = np.flatnonzero(prev_mask & (is_boundary | ~next_mask))
    return ByteRanges(starts, ends, np.searchsorted(starts, offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row. The first row is always flagged."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def iter_group_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield a (value, slice) pair for each distinct value in a sorted array."""
    starts = np.flatnonzero(changes(values)).tolist()
    return ((int(values[a]), slice(a, b)) for a, b in pairwise([*starts, len(values)]))


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to distribute 64-bit values evenly."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Deterministically hash each 64-bit value to one of ``n_buckets`` buckets."""
    return (mix_hash64(values) >> np.uint64(24)).view(np.int64) % n_buckets
