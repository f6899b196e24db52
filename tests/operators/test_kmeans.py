"""Tests for k-means invariants, with a single tile and with multiple tiles."""

import numpy as np
import pytest

from spokewise.operators import kmeans
from tests.brute_force import assert_is_kmeans
from tests.tables import assert_same_rows, create_df

RNG = np.random.default_rng(0)
GROUPS = {
    "town": [
        *map(tuple, (RNG.random((240, 2)) / 50 + (19.4, -99.1)).tolist()),
        *[(19.41, -99.09)] * 60,
    ],
    "same place": list(
        map(tuple, (RNG.random((104, 2)) / 50 + (19.4, -99.1)).tolist())
    ),
    "three spots": [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)] * 20,
    "few": [(5.0, 5.0), (5.0, 6.0)],
}
CLUSTER_COUNTS = {"town": 60, "same place": 20, "three spots": 3, "few": 1}


@pytest.fixture
def points(spark):
    return create_df(
        spark,
        "g string, lat double, lon double",
        [(g, *point) for g, group in GROUPS.items() for point in group],
    )


def town_inertia(rows: list) -> float:
    return sum(
        (row.lat - row.centroid_lat) ** 2 + (row.lon - row.centroid_lon) ** 2
        for row in rows
        if row.g == "town"
    )


def test_tiled_clustering_is_valid_with_inertia_close_to_untiled(points, monkeypatch):
    untiled = kmeans.cluster_points(points, 5, seed=42, by=["g"]).collect()
    monkeypatch.setattr(kmeans, "SPOTS_PER_TILE", 64)
    tiled = kmeans.cluster_points(points, 5, seed=42, by=["g"]).collect()
    for rows in (untiled, tiled):
        for group, k in CLUSTER_COUNTS.items():
            assert_is_kmeans([row for row in rows if row.g == group], k)
    assert town_inertia(tiled) < 1.25 * town_inertia(untiled)

    single_group_df = points.filter("g = 'same place'").orderBy("lon").repartition(3)
    expected = [row for row in tiled if row.g == "same place"]
    assert_same_rows(
        kmeans.cluster_points(single_group_df, 5, seed=42, by=["g"]), expected
    )


def test_rejects_clusters_larger_than_a_tile(points):
    with pytest.raises(ValueError, match="MLlib"):
        kmeans.cluster_points(points, 5_000, seed=42)


def test_refine_centroids_breaks_ties_by_lowest_centroid_id(spark):
    collinear_df = create_df(
        spark,
        "id int, lat double, lon double",
        [(1, 0.0, 4.0), (2, 0.0, 4.0), (3, 0.0, 0.0), (4, 0.0, 2.0)],
    )
    assert_same_rows(
        kmeans.refine_centroids(collinear_df, "id", k=2, passes=1),
        [(0, 0.0, 10 / 3, 3), (1, 0.0, 0.0, 1)],
    )
