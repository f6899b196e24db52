"""Bike-share station jobs: registry, usage, clustering and proximity."""

from spokewise.plans.stations.clusters import (
    station_cluster_neighbours,
    station_cluster_use,
    station_clusters,
    station_clusters_by_region,
    station_systems_comparison,
)
from spokewise.plans.stations.feed import (
    station_feed_load,
    station_feed_longitude_check,
    station_register_upsert,
)
from spokewise.plans.stations.flows import (
    station_daily_imbalance,
    station_flows,
    station_flows_monthly_merge,
    station_yearly_flows,
)
from spokewise.plans.stations.maps import (
    station_demand_heat_map,
    station_marker_grid,
    station_systems_use_map,
)
from spokewise.plans.stations.proximity import (
    station_accident_exposure,
    station_neighbour_histogram,
    station_network_change,
    station_radius_neighbours,
    station_radius_pairs,
    station_walk_groups,
)

__all__ = [
    "station_accident_exposure",
    "station_cluster_neighbours",
    "station_cluster_use",
    "station_clusters",
    "station_clusters_by_region",
    "station_daily_imbalance",
    "station_demand_heat_map",
    "station_feed_load",
    "station_feed_longitude_check",
    "station_flows",
    "station_flows_monthly_merge",
    "station_marker_grid",
    "station_neighbour_histogram",
    "station_network_change",
    "station_radius_neighbours",
    "station_radius_pairs",
    "station_register_upsert",
    "station_systems_comparison",
    "station_systems_use_map",
    "station_walk_groups",
    "station_yearly_flows",
]
