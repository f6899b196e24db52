"""Brute-force reference geometry implementations, and edge-case point sets to stress the production code."""

import math
import random

import numpy as np


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (a, b)
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * 6370
        * math.asin(
            min(
                1,
                math.sqrt(
                    sin_half_dlat**2
                    + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
                ),
            )
        )
    )


def is_within_radius(
    a: tuple[float, float], b: tuple[float, float], radius_km: float = 0.3
) -> bool:
    return round(great_circle_km(a, b), 2) <= radius_km


def make_edge_case_positions(
    seed: int, per_place: int = 30
) -> list[tuple[float, float]]:
    """Generate points covering an urban area, a dense cluster, duplicates, the antimeridian, a pole and sparse areas."""
    rng = random.Random(seed)
    samplers = [
        lambda: (19.4 + rng.uniform(0, 0.012), -99.1 + rng.uniform(0, 0.012)),
        lambda: (19.4 + rng.uniform(0, 0.012), -99.1 + rng.uniform(0, 0.012)),
        lambda: (19.405 + rng.uniform(0, 0.0002), -99.095 + rng.uniform(0, 0.0002)),
        lambda: (19.406, -99.094),
        lambda: (
            -17 + rng.uniform(0, 0.01),
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.004)),
        ),
        lambda: (90 - rng.uniform(0, 0.008), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-80, 80), rng.uniform(-180, 180)),
    ]
    positions = [sampler() for sampler in samplers for _ in range(per_place)]
    rng.shuffle(positions)
    return positions


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_is_kmeans(rows: list, k: int) -> None:
    """Assert that there are ``k`` clusters, centroids equal cluster means, and each row has its nearest centroid."""
    points = np.array([(row.lat, row.lon) for row in rows])
    assigned_centroids = np.array(
        [(row.centroid_lat, row.centroid_lon) for row in rows]
    )
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(k))
    means = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    np.testing.assert_allclose(assigned_centroids, means[labels], rtol=0, atol=1e-9)
    min_distances = np.linalg.norm(points[:, None] - means, axis=2).min(axis=1)
    assert (
        np.linalg.norm(points - assigned_centroids, axis=1) <= min_distances + 1e-9
    ).all()
