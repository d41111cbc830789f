"""NumPy idioms for ragged data and hashes, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive stretches, its stretch and its position within it."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def sliding_uint64_view(data: bytes, order: str = "<") -> np.ndarray:
    """A view whose element ``i`` is the number that the bytes ``i`` to ``i + 7`` form."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=(1,))


def to_list_array(bounds: np.ndarray, values: ArrayLike) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
