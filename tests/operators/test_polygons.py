"""Tests for centroids and point-in-polygon lookups on geometries with known results."""

import json
import math

import pytest

from spokewise.operators import joins
from spokewise.operators.polygons import with_containing_area, with_centroid
from tests.tables import assert_same_rows, create_df


def square(west: float, south: float, side: float) -> list[list[float]]:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


@pytest.fixture
def areas(spark):
    geometries = {
        "ell": ("Polygon", [[[0, 0], [2, 0], [2, 1], [1, 1], [1, 2], [0, 2], [0, 0]]]),
        "holed": ("Polygon", [square(10, 0, 4)[::-1], square(10.5, 0.5, 1)[::-1]]),
        "islands": ("MultiPolygon", [[square(20, 0, 1)], [square(10.5, 0.5, 1)]]),
        "diamond": ("Polygon", [[[14, 2], [15, 3], [14, 4], [13, 3], [14, 2]]]),
        "flat": ("Polygon", [[[30, 0], [31, 1], [30, 0]]]),
        "short vertex": ("Polygon", [[[40, 0], [41], [41, 1], [40, 0]]]),
        "no rings": ("Polygon", []),
        "line": ("LineString", [[50, 0], [51, 1]]),
    }
    rows = [
        (name, json.dumps({"type": geom_type, "coordinates": coords}))
        for name, (geom_type, coords) in geometries.items()
    ]
    return create_df(
        spark, "name string, geometry_json string", [*rows, ("no json", "{")]
    )


def test_centroids(areas):
    centroids = {
        "ell": (5 / 6, 5 / 6),
        "holed": (181 / 15, 31 / 15),
        "islands": (15.75, 0.75),
        "diamond": (14.0, 3.0),
    }
    expected = [
        (row.name, *centroids.get(row.name, (None, None))) for row in areas.collect()
    ]
    assert_same_rows(
        with_centroid(areas, "name").select("name", "anchor_lon", "anchor_lat"),
        expected,
    )


def test_areas_are_in_square_kilometres(areas):
    spherical_area_km2 = (
        6370**2
        * math.radians(1)
        * (math.sin(math.radians(1)) + math.sin(math.radians(2)))
    )
    assert with_centroid(areas, "name").filter(
        "name = 'ell'"
    ).first().area_km2 == pytest.approx(spherical_area_km2, rel=1e-4)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_point_in_polygon_handles_holes_overlaps_and_vertex_aligned_points(
    spark, areas, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (0.5, 1.0, "ell"),
        (0.5, 1.0, "ell"),
        (1.5, 1.5, None),
        (-1.0, 1.0, None),
        (10.2, 1.0, "holed"),
        (11.0, 1.0, "islands"),
        (20.5, 0.5, "islands"),
        (13.5, 3.0, "diamond"),
        (12.5, 3.0, "holed"),
        (14.9, 3.9, None),
        (0.5, -80.0, None),
        (None, None, None),
    ]
    points_df = create_df(
        spark, "lon double, lat double", [point[:2] for point in expected]
    )
    assert_same_rows(with_containing_area(points_df, areas, "name"), expected)
