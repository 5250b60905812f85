"""Order vectors along Hilbert curves using shifted random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES, BITS = 12, 5
_MAX_SHIFT = 0.5


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Where this axis's bit is set, invert the first axis's low bits; otherwise swap the two axes' low bits.
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask

    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = (gray_code << 1) | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


@dataclass(frozen=True)
class HilbertCurves:
    """A set of orderings in which vectors with large inner products tend to be close together.

    An extra coordinate lifts all data points onto a sphere whose radius is the maximum `norm`, and queries
    are scaled onto its equator. This reduces maximum inner product search to nearest neighbour search
    (Bachrach et al., 2014).
    """

    norm: float
    directions: np.ndarray
    centre: np.ndarray
    spread: float
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, norm: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Generate `num_curves` random projections and shifts, and centre their grids on a sample of the points."""
        rng = np.random.default_rng(seed)
        lifted = _lift_to_sphere(sample, norm)
        num_dims = lifted.shape[1]
        projections = [
            np.linalg.qr(rng.normal(size=(max(num_dims, AXES), AXES))).Q[:num_dims]
            for _ in range(num_curves)
        ]
        projected = lifted @ np.hstack(projections)
        mean_std = float(projected.std(axis=0).mean()) or 1.0
        shifts = rng.uniform(0, _MAX_SHIFT, num_curves * AXES)
        return cls(
            norm, np.hstack(projections), np.median(projected, axis=0), mean_std, shifts
        )

    def keys(self, vectors: np.ndarray, is_point: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        radius = np.where(is_point, self.norm, np.linalg.norm(vectors, axis=1))[:, None]
        z_scores = (
            _lift_to_sphere(vectors, radius) @ self.directions - self.centre
        ) / self.spread
        # Approximate the normal CDF so that the values are roughly uniform on [0, 1].
        quantiles = 0.5 + 0.5 * np.tanh(0.8 * np.nan_to_num(z_scores))
        cells = ((quantiles + self.shifts) / (1 + _MAX_SHIFT) * 2**BITS).astype(
            np.int64
        )
        return compute_hilbert_keys(cells.reshape(-1, AXES), BITS).reshape(
            len(vectors), -1
        )


def _lift_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
