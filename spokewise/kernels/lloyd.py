"""K-means (Lloyd's algorithm) for one tile of distinct, weighted 2D points."""

import numpy as np

# Minimum distance reduction needed to reassign a point, so rounding noise cannot cause endless oscillation.
MIN_GAIN = 1e-11


def cluster_tile(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and centroids of ``k`` non-empty clusters, with each point assigned to its nearest centroid."""
    labels = _squared_distances(
        points, _init_centroids(points, weights, k, seed)
    ).argmin(axis=1)
    rows = np.arange(len(points))
    while True:
        cluster_weights = np.bincount(labels, weights, k)
        centroids = np.column_stack(
            [
                np.bincount(labels, weights * coords, k) / cluster_weights
                for coords in points.T
            ]
        )
        sq_dists = _squared_distances(points, centroids)
        nearest_labels = sq_dists.argmin(axis=1)
        gain = np.sqrt(sq_dists[rows, labels]) - np.sqrt(sq_dists[rows, nearest_labels])
        # Never reassign a cluster's lowest-gain member, so that no cluster becomes empty.
        order = np.lexsort((gain, labels))
        gain[order[np.searchsorted(labels[order], np.arange(k))]] = 0
        if not (gain > MIN_GAIN).any():
            return labels, centroids
        labels = np.where(gain > MIN_GAIN, nearest_labels, labels)


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), picking the best of a few weighted samples per step."""
    rng = np.random.default_rng(seed)
    centroid_idx = [rng.choice(len(points), p=weights / weights.sum())]
    cost = _squared_distances(points[centroid_idx], points)[0]
    while len(centroid_idx) < k:
        cumulative_cost = np.cumsum(cost * weights)
        candidates = np.searchsorted(
            cumulative_cost,
            rng.random(2 + int(np.log(k))) * cumulative_cost[-1],
            side="right",
        )
        candidate_costs = np.minimum(
            cost, _squared_distances(points[candidates], points)
        )
        best = (candidate_costs * weights).sum(axis=1).argmin()
        centroid_idx.append(candidates[best])
        cost = candidate_costs[best]
    return points[centroid_idx]


def _squared_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    return (points_a[:, 0, None] - points_b[:, 0]) ** 2 + (
        points_a[:, 1, None] - points_b[:, 1]
    ) ** 2


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid; ties go to the lowest index."""
    batches = np.array_split(points, 1 + len(points) * len(centroids) // 65_536)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )
