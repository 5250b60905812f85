"""Bound inner products using the angles between vectors and reference directions.

Angles obey the triangle inequality. Vectors at angles a and b from one direction have a cosine between
cos(a + b) and cos(a - b), that is, within sin a sin b of cos a cos b. The sines measure the residuals
orthogonal to that direction, and the inequality applies again to these residuals and a second direction
orthogonal to the first. Each additional direction therefore tightens the interval, down to

    sum of (cos a_i cos b_i) ± sin A sin B,

where A and B are the angles to the subspace spanned by the directions. Scaling by both norms bounds the inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from hearthfeed.llm.spans import concat_ranges

EXPLAINED_VARIANCE_RATIO = 0.85

# Cosine intervals are widened by this tolerance once per angle, since angles are stored, converted back and summed
# in float32, and a few more times to cover rounding in the norms and the final sums.
_TOLERANCE = 1e-6
_EXTRA_ROUNDING_STEPS = 8


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack integer vectors as matrix rows, truncated or zero-padded to `width`."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    value_indices = concat_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    matrix[np.arange(width) < lengths[:, None]] = vectors.values.to_numpy()[
        value_indices
    ]
    return matrix


def max_vector_length(vectors: pa.ListArray) -> int:
    return int(vectors.value_lengths().to_numpy().max(initial=1))


def fit_reference_directions(
    sample: np.ndarray, max_directions: int, explained: float = EXPLAINED_VARIANCE_RATIO
) -> np.ndarray:
    """Return the fewest orthonormal principal axes that reach the `explained` variance ratio on the sample.

    Any orthonormal directions give valid bounds. These bound a typical cosine to within 1 - `explained` on either
    side, unless that would require more than `max_directions` axes.
    """
    points = sample[sample.any(axis=1)].astype(np.float64)
    if not len(points):
        return np.eye(1, sample.shape[1])
    _, singular_values, axes = np.linalg.svd(
        points / np.linalg.norm(points, axis=1, keepdims=True), full_matrices=False
    )
    n_components = (
        np.searchsorted(np.cumsum(singular_values**2), explained * len(points)) + 1
    )
    return axes[: min(n_components, max_directions)]


def compute_angles(
    directions: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return one row per vector: its angle to each direction, followed by its angle to the subspace they span.

    The angles of a zero vector are meaningless, but its zero norm cancels them in the bounds.
    """
    cosines = vectors @ directions.T / np.maximum(norms, 1)[:, None]
    cosines = np.column_stack([cosines, np.linalg.norm(cosines, axis=1)])
    return np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def compute_score_bounds(
    query_angles: np.ndarray,
    query_norms: np.ndarray,
    angles: np.ndarray,
    norms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on inner products, with a row per query and a column per candidate.

    Both `query_angles` and the candidates' `angles` have one column per vector.
    """
    query_proj = _compute_projections(query_angles, query_norms)
    candidate_proj = _compute_projections(angles, norms)
    centre = query_proj[:-2].T @ candidate_proj[:-2]
    radius = query_proj[-2:].T @ candidate_proj[-2:]
    return np.floor(centre - radius).astype(np.int64), np.ceil(centre + radius).astype(
        np.int64
    )


def _compute_projections(angles: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return each vector's projection onto each direction, followed by its residual norm and its rounding slack."""
    slack = np.full_like(
        angles[-1:], math.sqrt(_TOLERANCE * (len(angles) + _EXTRA_ROUNDING_STEPS))
    )
    return np.concatenate(
        [np.cos(angles[:-1]), np.sin(angles[-1:]), slack]
    ) * np.float32(norms)
