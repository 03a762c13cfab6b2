"""Vectorized tricube-weighted quadratic regression that avoids computing a weight for every point-target pair.

The input is an array of weighted points: rows of (x, point count, sum of y), sorted by x. Between a target and either
edge of its window the weight is a polynomial, so a run of points there can be replaced by a few weighted points with
the same moments. Moments are taken about the run's own centre, which avoids catastrophic cancellation however far the
run lies from the others.
"""

import numpy as np
from numpy.polynomial import chebyshev

# A squared tricube weight has degree 18, and is multiplied by powers of x up to the fourth.
DEGREE = 22
MAX_UNCONDENSED = 256
WEIGHTS_PER_BATCH = 2**17


def compress_weighted_points(points: np.ndarray) -> np.ndarray:
    """Reduce the points to a few that preserve the weighted sums of every polynomial up to ``DEGREE``.

    Points on opposite sides of a wide gap are compressed separately.
    """
    x = points[:, 0]
    if len(x) <= MAX_UNCONDENSED:
        return points
    centre = (x[0] + x[-1]) / 2
    radius = (x[-1] - x[0]) / 2
    gaps = np.diff(x)
    if gaps.max() > radius:
        return np.vstack(
            [
                compress_weighted_points(segment)
                for segment in np.split(points, [gaps.argmax() + 1])
            ]
        )
    nodes = centre + radius * chebyshev.chebpts1(DEGREE + 1)
    point_basis, node_basis = (
        chebyshev.chebvander((coords - centre) / radius, DEGREE).T
        for coords in (x, nodes)
    )
    return np.column_stack(
        [nodes, np.linalg.solve(node_basis, point_basis @ points[:, 1:])]
    )


def fit_local_regressions(
    targets: np.ndarray, reach: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return three rows: the fitted value, variance per unit of noise variance, and leverage at each sorted target.

    ``reach`` is each target's bandwidth. Points that lie inside every window and to one side of all targets are
    compressed, and the targets are split in half recursively until their weight matrix fits in one batch.
    """
    x = points[:, 0]
    lows = targets - reach
    highs = targets + reach
    left = (x > lows.max()) & (x < targets[0])
    right = (x > targets[-1]) & (x < highs.min())
    keep_exact = (x > lows.min()) & (x < highs.max()) & ~left & ~right
    points = np.vstack(
        [
            points[keep_exact],
            compress_weighted_points(points[left]),
            compress_weighted_points(points[right]),
        ]
    )
    points = points[np.argsort(points[:, 0])]
    if len(targets) == 1 or len(targets) * len(points) <= WEIGHTS_PER_BATCH:
        return _solve(targets[:, None], reach[:, None], *points.T)
    halves = zip(np.array_split(targets, 2), np.array_split(reach, 2))
    return np.hstack([fit_local_regressions(*half, points) for half in halves])


def _solve(
    targets: np.ndarray,
    reach: np.ndarray,
    places: np.ndarray,
    n: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Solve each target's weighted least squares problem by projecting onto its orthogonal polynomials.

    The target is appended to the x values in ``places`` as a final point with zero weight.
    """
    edge_distance = ((reach - np.abs(places - targets)) / reach).clip(0)
    tricube_weights = (edge_distance * (3 - 3 * edge_distance + edge_distance**2)) ** 3
    weights = np.pad(tricube_weights * n, [(0, 0), (0, 1)])
    origins = places[weights.argmax(axis=1), None]
    offsets = np.hstack([places - origins, targets - origins]) / reach
    basis, polynomial = [], np.ones_like(offsets)
    for _ in range(3):
        for vector in 2 * basis:
            polynomial = polynomial - vector * (weights * polynomial * vector).sum(
                axis=1, keepdims=True
            )
        squared_norms = (weights * polynomial**2).sum(axis=1, keepdims=True)
        basis.append(
            polynomial / np.sqrt(np.where(squared_norms > 0, squared_norms, np.inf))
        )
        polynomial = offsets * basis[-1]
    kernel = sum(vector * vector[:, -1:] for vector in basis)
    smoother_matrix = tricube_weights * kernel[:, :-1]
    return np.stack([smoother_matrix @ sums, smoother_matrix**2 @ n, kernel[:, -1]])
