"""Tests for bikeway coverage and nearest-line search, against hand-computed values and densely sampled points."""

import json
import math
import random

import numpy as np
import pytest

from spokewise.operators import nearest
from spokewise.plans import bikeways
from spokewise.sources.workspace import Workspace
from tests.tables import write_tables

DEGREES_PER_KM = math.degrees(1 / 6370)
LONGITUDE_SCALE = math.cos(math.radians(60))


def position(east_km: float, north_km: float) -> list[float]:
    """Convert km offsets to [lon, lat] near 60° north, where degrees of longitude are half as long."""
    return [
        -10 + east_km * DEGREES_PER_KM / LONGITUDE_SCALE,
        60 + north_km * DEGREES_PER_KM,
    ]


def rectangle_ring(west: float, south: float, east: float, north: float) -> list:
    return [
        position(*corner)
        for corner in (
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        )
    ]


def shape(geometry_type: str, coordinates: list) -> str:
    return json.dumps({"type": geometry_type, "coordinates": coordinates})


def write_network(
    folder, lines: list[str | None], statuses: list[str], **tables
) -> str:
    segments = [
        {"id_tramo": n, "estado": status, "tipo_ic": f"kind {n}"}
        for n, status in enumerate(statuses)
    ]
    geometries = [
        {"id_tramo": n, "geometry_json": line} for n, line in enumerate(lines)
    ]
    return write_tables(folder, bikeways=segments, bikeway_lines=geometries, **tables)


def distances_km(points: np.ndarray, polyline: list) -> np.ndarray:
    """Approximate the haversine distance from each [lon, lat] to the polyline, using 1,000 samples per edge."""
    samples = np.radians(
        np.concatenate(
            [np.linspace(a, b, 1000) for a, b in zip(polyline, polyline[1:])]
        )
    )
    lon, lat = np.radians(points).T[:, :, None]
    lon_term = (
        np.cos(lat) * np.cos(samples[:, 1]) * np.sin((lon - samples[:, 0]) / 2) ** 2
    )
    return (
        2
        * 6370
        * np.arcsin(
            np.sqrt((np.sin((lat - samples[:, 1]) / 2) ** 2 + lon_term).min(axis=1))
        )
    )


def test_coverage_matches_hand_computed_areas(spark, tmp_path):
    horizontal = [position(-3, 0), position(3, 0)]
    vertical = [position(-2, -2), [*position(-2, 2), 2240.0]]
    lines = [
        shape("LineString", horizontal),
        shape("LineString", horizontal[::-1]),
        shape("MultiLineString", [vertical]),
    ]
    lines += [None, shape("Point", position(4, 4)), shape("LineString", horizontal[:1])]
    lines.append(shape("LineString", [[0, 0], *horizontal]))
    polygons = {
        "West": [rectangle_ring(-5, -5, 0, 5)],
        "East": [rectangle_ring(0, -5, 5, 5), rectangle_ring(1, -1, 2, 1)],
        "Far": [rectangle_ring(20, 0, 21, 1)],
    }
    boroughs = [
        {"nomgeo": name, "geometry_json": shape("Polygon", rings)}
        for name, rings in polygons.items()
    ]
    boroughs.append({"nomgeo": "Torn", "geometry_json": "{"})
    data_dir = write_network(
        tmp_path,
        [*lines, lines[0]],
        ["En servicio"] + ["Cerrado"] * 6,
        boroughs=boroughs,
    )

    # Each buffer is 1 km wide with half-disc end caps. The buffers overlap by 1 km², and the polygon hole removes another 1 km².
    half_disc = math.pi / 8
    expected = {
        "West": (50, 6 + 3 * half_disc, 3 + half_disc),
        "East": (48, 2 + half_disc, 2 + half_disc),
    }
    expected |= {
        "Far": (1, 0, 0),
        "Torn": (0, 0, 0),
        "TOTAL": (99, 8 + 4 * half_disc, 5 + 2 * half_disc),
    }
    actual = {
        row.borough: row
        for row in bikeways.bikeways_coverage_load(
            spark, data_dir, tmp_path / "out"
        ).collect()
    }
    assert actual.keys() == expected.keys()
    assert [actual[name][2:5] for name in expected] == [
        pytest.approx(km2, rel=0.01) for km2 in expected.values()
    ]
    assert (
        actual["TOTAL"].scope,
        actual["Far"].covered_pct,
        actual["Torn"].covered_pct,
    ) == ("city", 0, None)

    workspace = Workspace(spark, tmp_path / "out")
    reasons = {
        3: "not_a_line",
        4: "not_a_line",
        5: "too_few_positions",
        6: "bad_position",
        7: "unknown_segment",
    }
    assert dict(workspace.read("quarantine/bikeway_lines").collect()) == reasons
    assert {
        row.id_tramo for row in workspace.read("reports/undrawn_bikeways").collect()
    } == {3, 4, 5, 6}
    coverage_rows = workspace.read("processed/bikeway_coverage").collect()
    side_lengths = [
        np.ptp(box, axis=0)
        for row in coverage_rows
        for (box,) in json.loads(row.geometry_json)["coordinates"]
    ]
    assert np.prod(
        side_lengths, axis=1
    ).sum() * LONGITUDE_SCALE / DEGREES_PER_KM**2 == pytest.approx(
        9 + 4 * half_disc, rel=0.01
    )


@pytest.mark.parametrize("degrees", [3, 45, 100, 200])
def test_buffer_area_is_independent_of_line_orientation(spark, tmp_path, degrees):
    end = position(
        4 * math.cos(math.radians(degrees)), 4 * math.sin(math.radians(degrees))
    )
    borough = {
        "nomgeo": "All",
        "geometry_json": shape("Polygon", [rectangle_ring(-5, -5, 5, 5)]),
    }
    data_dir = write_network(
        tmp_path,
        [shape("LineString", [position(0, 0), end, end])],
        [None],
        boroughs=[borough],
    )
    actual = bikeways.bikeways_coverage_load(spark, data_dir).first()
    assert (actual.covered_km2, actual.in_service_km2) == (
        pytest.approx(4 + math.pi / 4, rel=0.002),
        0,
    )


@pytest.mark.parametrize("broadcast_boxes", [1 << 18, 32], ids=["whole", "split"])
def test_matches_each_accident_to_nearest_line(
    spark, tmp_path, monkeypatch, broadcast_boxes
):
    monkeypatch.setattr(nearest, "BROADCAST_BOXES", broadcast_boxes)
    monkeypatch.setattr(nearest, "TARGETS_PER_TILE", 9)
    rng = random.Random(0)
    polylines = [
        [position(rng.uniform(0, 2), rng.uniform(0, 2)) for _ in range(3)]
        for _ in range(8)
    ]
    polylines.append([position(3, 3)] * 2)
    points = np.array(
        [
            *(position(rng.uniform(-1, 4), rng.uniform(-1, 4)) for _ in range(150)),
            [100.0, -40.0],
        ]
    )
    accidents = [
        {"id": n, "coordenada": lon, "coordena_1": lat}
        for n, (lon, lat) in enumerate([*points, (0.0, 60.0)])
    ]
    lines = [shape("LineString", polyline) for polyline in polylines]
    data_dir = write_network(
        tmp_path, lines, [None] * len(lines), cyclist_accidents=accidents
    )

    distances_m = 1000 * np.array(
        [distances_km(points, polyline) for polyline in polylines]
    )
    actual = sorted(bikeways.accidents_bikeway_proximity(spark, data_dir).collect())
    assert [row.distance_m for row in actual] == pytest.approx(
        distances_m.min(axis=0), abs=1
    )
    assert [distances_m[row.id_tramo, row.id] for row in actual] == pytest.approx(
        distances_m.min(axis=0), abs=1
    )
    assert all(
        (row.tipo_ic, row.covered) == (f"kind {row.id_tramo}", row.distance_m <= 500)
        for row in actual
    )


def test_empty_network_gives_null_proximity_and_zero_coverage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, cyclist_accidents=[{"id": 1, "coordenada": -99.0, "coordena_1": 19.0}]
    )
    assert bikeways.accidents_bikeway_proximity(spark, data_dir).collect() == [
        (1, None, None, None, None)
    ]
    assert bikeways.bikeways_coverage_load(spark, data_dir).collect() == [
        ("city", "TOTAL", 0, 0, 0, None)
    ]
