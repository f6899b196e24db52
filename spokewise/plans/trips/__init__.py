"""Bike-share trip jobs."""

from spokewise.plans.trips.durations import (
    approx_trip_duration_box,
    trips_duration_anova,
)
from spokewise.plans.trips.history import trips_station_history
from spokewise.plans.trips.load import trips_load
from spokewise.plans.trips.relocations import trips_bike_relocations
from spokewise.plans.trips.routes import (
    approx_station_distinct_bikes,
    approx_top_routes,
    trips_borough_flows,
    trips_distance_describe,
    trips_station_sankey,
)

__all__ = [
    "approx_station_distinct_bikes",
    "approx_top_routes",
    "approx_trip_duration_box",
    "trips_bike_relocations",
    "trips_borough_flows",
    "trips_distance_describe",
    "trips_duration_anova",
    "trips_load",
    "trips_station_history",
    "trips_station_sankey",
]
