"""Tests for station clustering invariants."""

from collections import defaultdict

import numpy as np
import pytest

from spokewise.kernels.f_distribution import f_upper_tail
from spokewise.plans import stations
from spokewise.sources.workspace import Workspace
from tests import awkward
from tests.brute_force import assert_is_kmeans, great_circle_km
from tests.tables import assert_same_rows, fetch_sql_rows, write_tables

GEOLOCATED_STATIONS_SQL = "SELECT station_id FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_one_cluster_per_five_stations(spark, data_dir, tmp_path):
    rows = stations.station_clusters(spark, data_dir, tmp_path).collect()
    workspace = Workspace(spark, tmp_path)
    assert_same_rows(
        [(row.station_id,) for row in rows],
        fetch_sql_rows(data_dir, GEOLOCATED_STATIONS_SQL),
    )
    assert_is_kmeans(rows, len(rows) // 5)
    distances = [
        round(
            great_circle_km((row.lat, row.lon), (row.centroid_lat, row.centroid_lon)), 2
        )
        for row in rows
    ]
    assert [row.centroid_km for row in rows] == distances
    assert len({(row.cluster, row.colour) for row in rows}) == len(rows) // 5
    assert workspace.read("processed/cluster_centroids").count() == len(rows) // 5
    assert workspace.read("reports/centroid_distance").first()[
        "median"
    ] == pytest.approx(np.median(distances))
    assert_same_rows(stations.station_clusters(spark, data_dir), rows)


def test_kmeans_converges_in_each_region(spark, data_dir):
    positions_df = spark.read.parquet(f"{data_dir}/stations.parquet").select(
        "station_id", "lat", "lon"
    )
    rows = (
        stations.station_clusters_by_region(spark, data_dir)
        .join(positions_df, "station_id")
        .collect()
    )
    assert_same_rows(
        [(row.station_id,) for row in rows],
        fetch_sql_rows(
            data_dir, f"{GEOLOCATED_STATIONS_SQL} AND region_id IS NOT NULL"
        ),
    )
    for region in {row.region_id for row in rows}:
        region_rows = [row for row in rows if row.region_id == region]
        assert {row.k for row in region_rows} == {max(len(region_rows) // 5, 1)}
        assert_is_kmeans(region_rows, region_rows[0].k)


def test_near_stations_counts_other_names_in_lowest_numbered_cluster(
    spark, data_dir, tmp_path
):
    rows = stations.station_cluster_neighbours(spark, data_dir, tmp_path).collect()
    names_by_cluster = defaultdict(set)
    for row in rows:
        names_by_cluster[row.cluster] |= {row.short_name} - {None}
    for row in rows:
        min_cluster = min(
            (
                cluster
                for cluster in names_by_cluster
                if row.short_name in names_by_cluster[cluster]
            ),
            default=None,
        )
        assert row.near_stations == (
            None if min_cluster is None else len(names_by_cluster[min_cluster]) - 1
        )
    assert Workspace(spark, tmp_path).read(
        "reports/cluster_neighbours"
    ).first().n == len(set().union(*names_by_cluster.values()))


def test_systems_comparison_is_consistent_with_stored_distances(
    spark, data_dir, tmp_path
):
    summary_df = stations.station_systems_comparison(spark, data_dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    stored_rows = workspace.read("processed/system_clusters").collect()
    km_by_system = {
        name: np.array(
            [row.centroid_km for row in stored_rows if row.system_name == name]
        )
        for name in ("old", "new")
    }
    ss_within = sum(
        distances.var() * len(distances) for distances in km_by_system.values()
    )
    f_value = (
        np.concatenate([*km_by_system.values()]).var() * len(stored_rows) - ss_within
    ) / (ss_within / (len(stored_rows) - 2))
    expected = []
    for name, distances in km_by_system.items():
        k = max(len(distances) // 5, 1)
        quartiles = np.quantile(distances, [0.25, 0.5, 0.75])
        assert_is_kmeans([row for row in stored_rows if row.system_name == name], k)
        anova_result = f_value, f_upper_tail(f_value, 1, len(stored_rows) - 2)
        expected.append(
            (
                name,
                len(distances),
                k,
                distances.mean(),
                distances.std(ddof=1),
                *quartiles,
                *anova_result,
            )
        )
    assert_same_rows(summary_df, expected)
    assert workspace.read("processed/system_distance_box").count() == 2


def test_empty_system_is_reported_with_null_anova_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, stations=awkward.stations()[:1])
    expected = [
        ("old", 0, 1, *[None] * 7),
        ("new", 1, 1, 0.0, None, 0.0, 0.0, 0.0, None, None),
    ]
    assert_same_rows(stations.station_systems_comparison(spark, data_dir), expected)


@pytest.mark.parametrize("n_stations", [2_048, 2_049, 10_000])
def test_kmeans_converges_across_network_sizes(spark, tmp_path, n_stations):
    positions = np.random.default_rng(0).random((n_stations, 2)) + (19, -99)
    station_rows = [
        {"station_id": n, "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(positions)
    ]
    rows = stations.station_clusters(
        spark, write_tables(tmp_path, stations=station_rows)
    ).collect()
    assert_is_kmeans(rows, n_stations // 5)


def test_cluster_use_counts_departures_arrivals_and_internal_trips_per_system(
    spark, tmp_path
):
    station_rows = [
        {"station_id": n, "lat": 19.0 + n // 5 + n / 1000, "lon": -99.0}
        for n in range(10)
    ]
    routes = [(0, 1), (0, 7), (7, None), (99, 7), (3, 3)]
    trips = [
        {"trip_id": n, "origin_id": origin, "dest_id": dest}
        for n, (origin, dest) in enumerate(routes)
    ]
    old_station_rows = [
        {"old_id": 7, "latitud": 1.0, "longitud": 2.0},
        {"old_id": 0, "latitud": 1.0, "longitud": 0.0},
    ]
    write_tables(tmp_path, stations_old=old_station_rows, bike_trips_old=trips)
    data_dir = write_tables(tmp_path, stations=station_rows, bike_trips=trips * 2)
    actual_df = stations.station_cluster_use(spark, data_dir).drop("cluster", "colour")
    expected_new = [
        ("new", [0, 1, 2, 3, 4], 19.002, -99.0, 3, 2, 2),
        ("new", [5, 6, 7, 8, 9], 20.007, -99.0, 1, 2, 0),
    ]
    assert_same_rows(actual_df, [*expected_new, ("old", [7], 1.0, 2.0, 1, 2, 0)])
