"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

# The odd 64-bit multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIER_1
    values = (values ^ values >> 27) * _MIX_MULTIPLIER_2
    return values ^ values >> 31


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def read_uint64_at(
    data: bytes, starts: np.ndarray, num_bytes: np.ndarray | int
) -> np.ndarray:
    """Read ``num_bytes`` bytes (at most eight) at each start offset as a little-endian integer.

    ``data`` must end with eight bytes of padding.
    """
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[num_bytes]
    )
