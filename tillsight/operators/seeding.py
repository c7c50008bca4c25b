"""Initialize k-means centers from a small weighted summary of points. Runs inside Spark tasks."""

import numpy as np

NUM_RESTARTS = 4


def seed_centers(
    points: np.ndarray, weights: np.ndarray, k: int, iterations: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centers from several weighted k-means++ restarts.

    Fewer than ``k`` centers are returned if there are too few distinct points.
    """
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order]
    rng = np.random.default_rng(seed)
    fits = [
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng), iterations
        )
        for _ in range(NUM_RESTARTS)
    ]
    best = min(
        fits,
        key=lambda centers: weights @ _squared_distances(points, centers).min(axis=1),
    )
    return sorted(best.tolist())


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centers).sum(axis=2)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    center_indices, sampling_weights = [], weights
    while len(center_indices) < k and sampling_weights.sum() > 0:
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[center_indices]
        ).min(axis=1)
    return points[center_indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, iterations: int
) -> np.ndarray:
    previous_assignments = None
    for _ in range(iterations):
        assignments = _squared_distances(points, centers).argmin(axis=1)
        if np.array_equal(assignments, previous_assignments):
            break
        for cluster in np.unique(assignments):
            is_member = assignments == cluster
            centers[cluster] = np.average(
                points[is_member], axis=0, weights=weights[is_member]
            )
        previous_assignments = assignments
    return centers
