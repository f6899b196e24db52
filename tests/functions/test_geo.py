"""Tests for distance, projection and grid cell expressions."""

from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array

from spokewise.functions import geo
from tests.brute_force import great_circle_km, make_edge_case_positions
from tests.tables import evaluate_expression

POSITION_SCHEMA = "lat double, lon double"


def test_distance_km_matches_brute_force(spark):
    pairs = [
        *pairwise(make_edge_case_positions(1)),
        ((19.4, -99.1), (19.4, -99.1)),
        ((10.0, 20.0), (-10.0, -160.0)),
    ]
    distance = geo.distance_km("a", "b", "c", "d")
    actual = evaluate_expression(
        spark,
        distance,
        "a double, b double, c double, d double",
        [a + b for a, b in pairs],
    )
    assert actual == [round(great_circle_km(a, b), 2) for a, b in pairs]


def test_has_valid_coordinates(spark):
    invalid_coords = [
        (None, 1.0),
        (1.0, None),
        (float("nan"), 1.0),
        (1.0, 0.0),
        (1.0, -0.0),
        (90.1, 1.0),
        (1.0, -180.1),
    ]
    actual = evaluate_expression(
        spark,
        geo.has_valid_coordinates(),
        POSITION_SCHEMA,
        [(0.0, 180.0), (-90.0, 1.0), *invalid_coords],
    )
    assert actual == [True, True] + [False] * len(invalid_coords)


def test_web_mercator_handles_max_extent_and_invalid_latitudes(spark):
    positions = [(85.0511287798066, 180.0), (90.0, 1.0), (float("nan"), 1.0)]
    corner, *invalid = evaluate_expression(
        spark, array(*geo.web_mercator("lat", "lon")), POSITION_SCHEMA, positions
    )
    assert corner == pytest.approx([20037508.3428] * 2, abs=1e-3)
    assert invalid == [[None, None]] * 2


def test_grid_cell_floors_negative_coordinates(spark):
    assert evaluate_expression(
        spark, array(*geo.grid_cell(256)), POSITION_SCHEMA, [(0.001, -0.001)]
    ) == [[-1, 0]]


def test_points_in_same_z_cell_are_within_cell_width(spark):
    positions = make_edge_case_positions(2, per_place=100)
    cells = defaultdict(list)
    for cell, position in zip(
        evaluate_expression(spark, geo.z_cell(0.25), POSITION_SCHEMA, positions),
        positions,
    ):
        cells[cell].append(position)
    max_distance_km = max(
        great_circle_km(a, b)
        for points in cells.values()
        for a, b in combinations(points, 2)
    )
    assert 0.1 < max_distance_km <= 0.25
