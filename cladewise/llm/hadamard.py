"""Exact nearest-centroid lookup by progressive search over Walsh-Hadamard coefficients.

The transform uses only addition and subtraction, and scales every squared distance by the number of
dimensions. A partial sum over the coefficients is therefore a lower bound with no rounding error,
and a centroid can be pruned as soon as its partial sum exceeds the full distance to another.
"""

import itertools

import numpy as np

# Coefficients are processed in this many equal-sized blocks.
N_BLOCKS = 8
PAIRS_AT_ONCE = 1 << 15


def transform(vectors: np.ndarray) -> np.ndarray:
    """Return each row's Walsh-Hadamard coefficients in sequency order (by number of sign changes)."""
    n_rows, width = vectors.shape
    coeffs = vectors.reshape(n_rows, width, 1)
    while coeffs.shape[1] > 1:
        left, right = coeffs[:, 0::2], coeffs[:, 1::2]
        # Negate odd-sequency terms so that joining the halves adds no sign change at the boundary.
        signed_right = right * np.where(np.arange(coeffs.shape[2]) % 2, -1, 1)
        butterfly = np.stack([left + signed_right, left - signed_right], axis=-1)
        coeffs = butterfly.reshape(n_rows, coeffs.shape[1] // 2, 2 * coeffs.shape[2])
    return coeffs.reshape(n_rows, width)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each integer vector's nearest centroid index (lowest on ties) and squared distance.

    Inputs are zero-padded to a power-of-two width, which does not affect distances. Falls back to
    arbitrary-precision Python integers if components are large enough to risk 64-bit overflow.
    """
    width = 1 << (centroids.shape[1] - 1).bit_length()
    padding = [(0, 0), (0, width - centroids.shape[1])]
    vectors, centroids = np.pad(vectors, padding), np.pad(centroids, padding)
    max_abs = max(
        max(int(matrix.max()), -int(matrix.min())) for matrix in (vectors, centroids)
    )
    dtype = np.int64 if (2 * max_abs * width) ** 2 < 1 << 62 else object
    targets = transform(centroids.astype(dtype))
    chunk_size = max(PAIRS_AT_ONCE // len(centroids), 1)
    results = [
        _search_nearest(
            transform(vectors[start : start + chunk_size].astype(dtype)), targets
        )
        for start in range(0, len(vectors), chunk_size)
    ]
    nearest, scaled_distances = map(np.concatenate, zip(*results))
    return nearest, scaled_distances // width


def prune_candidate_pairs(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the point index, target index and squared distance of each pair left after pruning.

    Both inputs must already be transformed. A point's upper bound is its full distance to the target
    that is closest on the coarsest block. Only pairs strictly above the bound are pruned, so all
    ties for the nearest target are kept.
    """
    width = points.shape[1]
    boundaries = range(0, width + 1, max(width // N_BLOCKS, 1))
    coarsest_block, *finer_blocks = (
        slice(start, end) for start, end in itertools.pairwise(boundaries)
    )
    distances = _squared_norms(
        points[:, None, coarsest_block] - targets[:, coarsest_block]
    )
    upper_bounds = _squared_norms(points - targets[distances.argmin(axis=1)])
    point_idx, target_idx = np.nonzero(distances <= upper_bounds[:, None])
    distances = distances[point_idx, target_idx]
    for block in finer_blocks:
        distances += _squared_norms(
            points[point_idx, block] - targets[target_idx, block]
        )
        within_bound = distances <= upper_bounds[point_idx]
        point_idx = point_idx[within_bound]
        target_idx = target_idx[within_bound]
        distances = distances[within_bound]
    return point_idx, target_idx, distances


def _search_nearest(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    point_idx, target_idx, distances = prune_candidate_pairs(points, targets)
    offsets = point_idx.searchsorted(np.arange(len(points)))
    min_distances = np.minimum.reduceat(distances, offsets)
    return (
        np.minimum.reduceat(
            np.where(distances == min_distances[point_idx], target_idx, len(targets)),
            offsets,
        ),
        min_distances,
    )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
