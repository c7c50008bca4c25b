"""Compute vectorized silhouette scores from cluster statistics. Runs inside Spark tasks."""

from collections.abc import Sequence

import numpy as np


def point_scores(
    features: Sequence[np.ndarray],
    divisors: Sequence[float],
    centers: Sequence[Sequence[float]],
    stats: Sequence[tuple],
) -> np.ndarray:
    """Return each point's silhouette score, or 0 for missing features and singleton clusters.

    ``features`` holds one array per feature; ``stats`` holds (size, cost, mean, spread) per center.
    """
    num_points = len(features[0])
    scaled = [
        values / divisor if divisor > 0 else np.zeros(num_points)
        for values, divisor in zip(features, divisors)
    ]

    def squared_distances(point: Sequence[float]) -> np.ndarray:
        return sum(
            np.square(values - coordinate) for values, coordinate in zip(scaled, point)
        )

    assignments = np.zeros(num_points, int)
    min_distances = np.full(num_points, np.inf)
    for cluster, distances in enumerate(map(squared_distances, centers)):
        assignments[distances < min_distances] = cluster
        min_distances = np.fmin(min_distances, distances)

    intra_dist = np.zeros(num_points)
    inter_dist = np.full(num_points, np.inf)
    non_singleton = np.zeros(num_points, bool)
    for cluster, (size, _, mean, spread) in enumerate(stats):
        if size == 0:
            continue
        is_member = assignments == cluster
        distances = squared_distances(mean) + spread
        inter_dist = np.where(is_member, inter_dist, np.fmin(inter_dist, distances))
        if size > 1:
            intra_dist = np.where(is_member, distances * size / (size - 1), intra_dist)
            non_singleton |= is_member

    denominator = np.maximum(intra_dist, inter_dist)
    has_score = non_singleton & (denominator != 0) & ~np.isnan(features).any(axis=0)
    return np.divide(
        inter_dist - intra_dist, denominator, out=np.zeros(num_points), where=has_score
    )
