"""Numpy on the array columns of Arrow batches: one flat array plus the bounds of each row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of long arrays (as uint64) and row bounds: row i is ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), (offsets - offsets[0]).astype(np.int64)


def flat_bytes(column: pa.BinaryArray | pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts without nulls, and row bounds."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def floats(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long float arrays as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pieces(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` values each, one row at least."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words in each row, and their row bounds.

    A row with fewer words, but one at least, has a single shingle of all its words.
    """
    lengths = np.diff(bounds)
    end = np.repeat(bounds[1:], lengths)
    at = np.arange(len(words))
    value = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        value = value * _MULTIPLIER + np.where(at + k < end, padded[k:k + len(words)] | np.uint64(1), np.uint64(0))
    keep = (at + size <= end) | ((at == np.repeat(bounds[:-1], lengths)))
    counts = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    return mix(value[keep]), np.concatenate([[0], np.cumsum(counts)])
