"""Structured Streaming jobs.

Each job class continuously ingests files from a landing directory. Each function backfills one job
from a raw table and returns the persisted result.
"""

from spokewise.streaming.accidents import (
    stream_accident_borough_counts,
    stream_accident_hot_cells,
)
from spokewise.streaming.stations import stream_station_changes
from spokewise.streaming.trips import (
    stream_hourly_demand,
    stream_missing_monitor,
    stream_station_flows,
)

__all__ = [
    "stream_accident_borough_counts",
    "stream_accident_hot_cells",
    "stream_hourly_demand",
    "stream_missing_monitor",
    "stream_station_changes",
    "stream_station_flows",
]
