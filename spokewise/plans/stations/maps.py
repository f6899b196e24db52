"""Station map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from spokewise.functions.geo import has_valid_coordinates
from spokewise.functions.values import null_to_zero, percent, rate
from spokewise.operators.grid import HEAT_CELLS_PER_DEGREE, build_grid_layer
from spokewise.plans.inputs import (
    FLOW_COLUMNS,
    count_events_per_station,
    load_geolocated_stations,
    load_station_events,
    load_stations_by_system,
)
from spokewise.runtime import run_in_parallel, materialize
from spokewise.sources.imports import read_csv_columns
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

MARKER_ZOOM_LEVELS = [16, 64, 256, 1024]

# Per system: trips table, stations table, and the station id, latitude and longitude columns.
SYSTEM_SOURCES = {
    "old": ("bike_trips_old", "stations_old", "old_id", "latitud", "longitud"),
    "new": ("bike_trips", "stations", "station_id", "lat", "lon"),
}
FLOW_FILE_COLUMNS = dict.fromkeys(FLOW_COLUMNS, "bigint") | {
    "lat": "double",
    "lon": "double",
}


def station_demand_heat_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum departures and arrivals per grid cell of about 400 m; ``intensity`` is 1 in the busiest cell.

    Writes ``processed/demand_heat_map``, and the mean station coordinates to ``reports/map_centre``.
    """
    stations = load_geolocated_stations(spark, data_dir)
    station_events = stations.join(
        load_station_events(spark, data_dir), "station_id", "left"
    )
    total_events = null_to_zero(F.sum("global_events")).alias("global_events")
    cells = materialize(
        build_grid_layer(
            station_events, [HEAT_CELLS_PER_DEGREE], measures=[total_events]
        )
    )
    layer = cells.withColumn(
        "busiest", cells.agg(F.max("global_events")).scalar()
    ).select(
        "cell_x",
        "cell_y",
        col("markers").alias("n_stations"),
        "global_events",
        "mean_lat",
        "mean_lon",
        rate("global_events", "busiest").alias("intensity"),
    )
    centre = stations.agg(avg("lat").alias("lat"), avg("lon").alias("lon"))
    written, _ = Workspace(spark, out_dir).write_all(
        {"processed/demand_heat_map": layer, "reports/map_centre": centre}
    )
    return written


def station_marker_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and count the station markers of the old and new systems at four zoom levels."""
    return build_grid_layer(
        load_stations_by_system(spark, data_dir), MARKER_ZOOM_LEVELS, by=["system_name"]
    )


def station_systems_use_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_flows: str = "",
    new_flows: str = "",
) -> DataFrame:
    """Compare the heat maps of the old and new systems: stations, events and share of events per cell.

    Each map is built solely from a station flows CSV file. Unless ``old_flows`` or ``new_flows`` supplies that file,
    trips are aggregated into ``processed/<system>_station_flows_csv``, and event counts for unknown stations go to
    ``reports/<system>_unlisted_stations``. Also writes ``processed/<system>_heat_map``,
    ``reports/<system>_map_centre`` and ``processed/systems_use_map``.
    """
    workspace = Workspace(spark, out_dir)

    def build_heat_map(system: str, flow_file: str) -> DataFrame:
        flows = read_csv_columns(
            spark,
            flow_file or _write_flows(workspace, data_dir, system),
            FLOW_FILE_COLUMNS,
        )
        return _write_heat_map(workspace, flows.filter(has_valid_coordinates()), system)

    old_layer, new_layer = run_in_parallel(
        spark,
        lambda: build_heat_map("old", old_flows),
        lambda: build_heat_map("new", new_flows),
    )
    cells = old_layer.join(new_layer, ["cell_x", "cell_y"], "full").fillna(0)
    pct_columns = [
        percent(
            f"{system}_events", layer.agg(F.sum(f"{system}_events")).scalar()
        ).alias(f"{system}_pct")
        for system, layer in (("old", old_layer), ("new", new_layer))
    ]
    comparison = cells.select(
        "cell_x",
        "cell_y",
        "old_stations",
        "new_stations",
        "old_events",
        "new_events",
        *pct_columns,
    )
    return workspace.write(comparison, "processed/systems_use_map")


def _write_flows(workspace: Workspace, data_dir: str, system: str) -> str:
    """Aggregate one system's trips into a flows CSV with one row per station, and return its directory."""
    trips_table, stations_table, *columns = SYSTEM_SOURCES[system]
    stations = (
        read_table(workspace.spark, data_dir, stations_table)
        .select(*columns)
        .toDF("station_id", "lat", "lon")
    )
    trips = (
        read_table(workspace.spark, data_dir, trips_table)
        .select("trip_id", "origin_id", "dest_id")
        .distinct()
    )
    events = materialize(count_events_per_station(trips))
    workspace.write(
        events.join(stations, "station_id", "left_anti"),
        f"reports/{system}_unlisted_stations",
    )
    flows = (
        stations.join(events, "station_id", "left")
        .fillna(0, FLOW_COLUMNS)
        .select("station_id", *FLOW_FILE_COLUMNS)
    )
    output_table = f"processed/{system}_station_flows_csv"
    workspace.write(flows, output_table, file_format="csv")
    return workspace.require(output_table).path


def _write_heat_map(workspace: Workspace, flows: DataFrame, system: str) -> DataFrame:
    total_events = null_to_zero(F.sum("global_events")).alias(f"{system}_events")
    cells = build_grid_layer(
        flows, [HEAT_CELLS_PER_DEGREE], measures=[total_events]
    ).drop("cells_per_degree")
    centre = flows.agg(avg("lat").alias("lat"), avg("lon").alias("lon"))
    layer, _ = workspace.write_all(
        {f"processed/{system}_heat_map": cells, f"reports/{system}_map_centre": centre}
    )
    return layer.select(
        "cell_x",
        "cell_y",
        col("markers").alias(f"{system}_stations"),
        f"{system}_events",
    )
