"""Tests for radius joins, nearest neighbours and connected components against brute force, with and without sharding."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from spokewise.kernels import box_tree
from spokewise.operators import components, joins, nearest, radius
from spokewise.operators.neighbours import count_neighbours, with_connected_component
from tests import brute_force
from tests.brute_force import (
    great_circle_km,
    make_edge_case_positions,
    is_within_radius,
)
from tests.tables import assert_same_rows, create_df

POSITIONS = make_edge_case_positions(seed=1)
NAMES = [
    ["shared", "shared", None, f"own {site_id}", "mixed"][site_id % 5]
    for site_id in range(len(POSITIONS))
]
PAIRS = [
    (a, b, round(great_circle_km(pos_a, pos_b), 2))
    for a, pos_a in enumerate(POSITIONS)
    for b, pos_b in enumerate(POSITIONS)
    if a != b
    and (NAMES[a] is None or NAMES[a] != NAMES[b])
    and is_within_radius(pos_a, pos_b)
]


@pytest.fixture
def sites(spark):
    rows = [
        (site_id, name, *position)
        for site_id, (name, position) in enumerate(zip(NAMES, POSITIONS))
    ]
    return create_df(spark, "id long, name string, lat double, lon double", rows)


@pytest.fixture(params=["whole", "split"])
def limits(request, monkeypatch):
    """Use the default limits, or lower them so this small dataset exercises the large-input code paths."""
    if request.param == "split":
        monkeypatch.setattr(radius, "SITES_PER_SHARD", 6)
        monkeypatch.setattr(radius, "TESTS_PER_CELL", 1_500)
        monkeypatch.setattr(nearest, "BROADCAST_BOXES", 32)
        monkeypatch.setattr(nearest, "TARGETS_PER_TILE", 9)
        monkeypatch.setattr(nearest, "PROBES_PER_TASK", 25)


def test_pairs_within_radius_match_brute_force(sites, limits):
    assert_same_rows(radius.find_pairs_within_radius(sites, 0.3), PAIRS)


def test_neighbour_counts_match_brute_force(sites, limits):
    expected = [
        (site_id, name, sum(a == site_id for a, _, _ in PAIRS))
        for site_id, name in enumerate(NAMES)
    ]
    assert_same_rows(count_neighbours(sites, 0.3), expected)


def test_counts_targets_from_separate_table_within_custom_radius(spark, sites, limits):
    events = make_edge_case_positions(seed=2)
    targets_df = create_df(spark, "lat double, lon double", events).withColumn(
        "n", lit(1)
    )
    result_df = (
        radius.partial_aggregate_within_radius(sites, targets_df, 0.57, {"n": F.sum})
        .groupBy("id")
        .sum("n")
    )
    counts = [
        sum(is_within_radius(site, event, 0.57) for event in events)
        for site in POSITIONS
    ]
    assert_same_rows(
        result_df, [(site_id, count) for site_id, count in enumerate(counts) if count]
    )


def test_dense_cluster_is_counted_without_enumerating_pairs(spark):
    cluster_df = spark.range(3_000).withColumns(
        {"lat": 19.4 + col("id") * 1e-8, "lon": lit(-99.1), "n": lit(1)}
    )
    partial_counts_df = radius.partial_aggregate_within_radius(
        cluster_df.drop("n"), cluster_df, 0.3, {"n": F.sum}
    )
    assert partial_counts_df.agg(F.count("*"), F.sum("n")).first() == (3_000, 3_000**2)


def test_connected_components_match_brute_force(sites, limits):
    edges = [
        (a, b)
        for a, pos_a in enumerate(POSITIONS)
        for b, pos_b in enumerate(POSITIONS)
        if is_within_radius(pos_a, pos_b)
    ]
    groups = (
        with_connected_component(sites, 0.3)
        .groupBy("component")
        .agg(collect_list("id"))
        .collect()
    )
    assert {
        member: min(members) for _, members in groups for member in members
    } == brute_force.reference_components(edges)


def test_nearest_matches_at_any_distance_and_breaks_ties_by_lowest_id(
    spark, sites, limits
):
    probes = make_edge_case_positions(seed=3)
    matches = [
        min(
            (great_circle_km(probe, site), site_id)
            for site_id, site in enumerate(POSITIONS)
        )
        for probe in probes
    ]
    result_df = nearest.with_nearest_great_circle(
        create_df(spark, "lat double, lon double", probes), sites, "id"
    )
    assert_same_rows(
        result_df,
        [
            (*probe, site_id, round(km, 2))
            for probe, (km, site_id) in zip(probes, matches)
        ],
    )


def test_nearest_without_targets_is_null(sites):
    result_df = nearest.with_nearest_great_circle(sites, sites.limit(0), "id")
    assert result_df.select("nearest_id", "distance_km").distinct().collect() == [
        (None, None)
    ]


def test_connected_components_merge_across_blocks(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(components, "EDGES_PER_BLOCK", 200)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    rng = random.Random(0)
    shuffled_chain = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((1_000, leaf) for leaf in range(500, 900)),
        (-1, -1),
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    result_df = components.connected_components(
        create_df(spark, "a long, b long", edges)
    )
    assert dict(result_df.collect()) == brute_force.reference_components(edges)


def test_nearest_search_is_exact_for_nearly_equidistant_targets(monkeypatch):
    monkeypatch.setattr(box_tree, "MAX_OPEN_NODES", 64)
    rng = np.random.default_rng(0)
    sphere_points = rng.normal(size=(700, 3))
    sphere_points /= np.linalg.norm(sphere_points, axis=1, keepdims=True)
    probes = rng.normal(scale=1e-3, size=(50, 3))
    tree = box_tree.build_tree(
        np.arange(700), sphere_points, sphere_points, sphere_points
    )
    ids, _ = box_tree.nearest(tree, probes, nearest.TIE_TOLERANCE)
    assert (
        ids.tolist()
        == np.linalg.norm(probes[:, None] - sphere_points, axis=2)
        .argmin(axis=1)
        .tolist()
    )
    assert len(box_tree.nearest(tree, probes[:0], nearest.TIE_TOLERANCE)[0]) == 0


def test_nearest_segment_is_exact_with_bounded_memory_for_crossing_segments():
    rng = np.random.default_rng(0)
    (starts, ends), probes = rng.random((2, 500, 3)), rng.random((6_000, 3))
    tree = box_tree.build_segment_tree(
        np.arange(1_000), np.vstack([starts, ends]), np.vstack([ends, starts])
    )
    tracemalloc.start()
    ids, distances = box_tree.nearest_segment(tree, probes, nearest.TIE_TOLERANCE)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    def compute_segment_distances(
        start: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        projection = ((probes - start) @ direction / (direction @ direction)).clip(0, 1)
        return np.linalg.norm(probes - start - np.outer(projection, direction), axis=1)

    expected = np.array(list(map(compute_segment_distances, starts, ends - starts)))
    assert ids.tolist() == expected.argmin(axis=0).tolist()
    np.testing.assert_allclose(distances, expected.min(axis=0))
    assert peak_bytes < 20 << 20
