"""Shifted Hilbert orderings of projected vectors (Liao, Lopez and Leutenegger, 2001)."""

from typing import NamedTuple, Self

import numpy as np

NUM_AXES = 12
BITS_PER_AXIS = 5
# Each curve's grid is shifted along every axis by up to this fraction of the data range.
_MAX_SHIFT = 0.25


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates using Skilling's transform (2004)."""
    axes = np.array(coords.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - should_invert)
            axes[0] ^= low_mask * should_invert | swap_bits
            axis ^= swap_bits
    # The interleaved bits are the Gray code of the index. Decode it with a running parity.
    keys, parity = np.zeros(len(coords), np.int64), 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    """Map vectors onto the unit sphere with one extra dimension, reducing inner product search to nearest neighbour search."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


class HilbertCurves(NamedTuple):
    """A set of Hilbert curves, each with a projection onto unit-variance axes and a grid shift."""

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, num_curves: int, seed: int) -> Self:
        """Fit curves with random orthogonal axes, biased toward the sample's directions of highest variance."""
        rng = np.random.default_rng(seed)
        lifted = _lift_to_unit_sphere(sample, radius)
        centred = lifted - lifted.mean(axis=0)
        num_axes = min(NUM_AXES, lifted.shape[1])
        directions = np.linalg.qr(
            centred.T @ rng.normal(size=(num_curves, len(sample), num_axes))
        ).Q
        std_devs = (centred @ directions).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, (num_curves, num_axes))
        return cls(
            radius, lifted.mean(axis=0), directions / np.maximum(std_devs, 1e-3), shifts
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one column of Hilbert keys per curve. Queries are scaled by their own norm, as only their direction matters."""
        radii = np.where(
            is_query, np.hypot.reduce(np.abs(vectors), axis=1), self.radius
        )
        centred = _lift_to_unit_sphere(vectors, radii[:, None]) - self.centre
        columns = []
        for projection, shift in zip(self.projections, self.shifts, strict=True):
            # Approximate the normal CDF so that points are evenly distributed over the grid.
            uniform = (1 + np.tanh(0.85 * centred @ projection)) / 2
            columns.append(
                hilbert_keys(
                    (
                        (uniform + shift) / (1 + _MAX_SHIFT) * (1 << BITS_PER_AXIS)
                    ).astype(np.int64),
                    BITS_PER_AXIS,
                )
            )
        return np.column_stack(columns)
