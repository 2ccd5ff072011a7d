"""Helpers for ragged arrays, stored as flat values plus row offsets."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets (prefix sums starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size. Each can exceed ``limit`` by at most its last row."""
    offsets = lengths_to_offsets(sizes)
    targets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)[1:-1]
    boundaries = sorted({0, *np.searchsorted(offsets, targets).tolist(), len(sizes)})
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array, which must not contain nulls."""
    return np.asarray(pc.list_flatten(list_array)), lengths_to_offsets(
        np.asarray(pc.list_value_length(list_array))
    )
