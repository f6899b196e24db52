"""Origin-destination analysis of trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substring_index

from spokewise.functions.geo import distance_km
from spokewise.functions.values import percent
from spokewise.operators.distribution import describe
from spokewise.operators.flows import build_flow_nodes, with_node_ids
from spokewise.operators.frequency import count_distinct_ids
from spokewise.operators.joins import lookup_roles
from spokewise.operators.polygons import with_containing_area
from spokewise.operators.sketches import estimate_distinct_count, frequent_items
from spokewise.plans.inputs import load_geolocated_stations
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


def trips_station_sankey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count trips per origin-destination station pair, with node ids for a Sankey diagram.

    Writes ``processed/station_routes`` and ``processed/station_flow_nodes``.
    """
    workspace = Workspace(spark, out_dir)
    links = workspace.write(
        _load_route_counts(spark, data_dir), "processed/station_routes"
    )
    nodes = workspace.write(
        build_flow_nodes(links, "origin_id", "dest_id"), "processed/station_flow_nodes"
    )
    return with_node_ids(links, nodes, "origin_id", "dest_id")


def trips_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between boroughs, assigning stations to boroughs with a point-in-polygon lookup."""
    boroughs = read_table(spark, data_dir, "boroughs")
    stations = load_geolocated_stations(spark, data_dir)
    station_boroughs = materialize(
        with_containing_area(stations, boroughs, "nomgeo").select("station_id", "area")
    ).dropna()
    origins = station_boroughs.toDF("origin_id", "origin_borough")
    destinations = station_boroughs.toDF("dest_id", "dest_borough")
    routes = _load_routes_between(spark, data_dir, origins, destinations)
    flows = routes.groupBy("origin_borough", "dest_borough").agg(
        F.sum("trips").alias("trips")
    )
    origin_total = F.sum("trips").over(Window.partitionBy("origin_borough"))
    return flows.withColumn("pct_of_origin", percent("trips", origin_total))


def trips_distance_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of straight-line trip distance by origin service region."""
    stations = load_geolocated_stations(spark, data_dir)
    origins = stations.select(
        col("station_id").alias("origin_id"), "lat", "lon", "region_id"
    ).dropna()
    destinations = stations.select("station_id", "lat", "lon").toDF(
        "dest_id", "dest_lat", "dest_lon"
    )
    routes = _load_routes_between(spark, data_dir, origins, destinations)
    distances = routes.withColumn(
        "km", distance_km("lat", "lon", "dest_lat", "dest_lon")
    )
    return describe(
        distances, "km", ["region_id"], weight="trips", suffix="_km"
    ).withColumnRenamed("n", "trips")


def approx_top_routes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find routes with at least 0.1% of raw trip rows, using a one-pass sketch instead of counting every route."""
    route_key = concat(
        col("origin_id").cast("string"), lit(">"), col("dest_id").cast("string")
    )
    return frequent_items(
        read_table(spark, data_dir, "bike_trips"), route_key, share
    ).select(
        substring_index("item", ">", 1).cast("long").alias("origin_id"),
        substring_index("item", ">", -1).cast("long").alias("dest_id"),
        col("estimate").alias("estimated_rows"),
        col("total").alias("total_rows"),
    )


def approx_station_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bikes and destinations per origin station."""
    departures = read_table(spark, data_dir, "bike_trips").filter(
        col("origin_id").isNotNull()
    )
    return departures.groupBy("origin_id").agg(
        count("*").alias("n_rows"),
        estimate_distinct_count("bike_id").alias("bikes"),
        estimate_distinct_count("dest_id").alias("destinations"),
    )


def _load_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_distinct_ids(
        read_table(spark, data_dir, "bike_trips"),
        "trip_id",
        ["origin_id", "dest_id"],
        "trips",
    )


def _load_routes_between(
    spark: SparkSession, data_dir: str, origins: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Inner-join route trip counts to ``origins`` on ``origin_id`` and to ``destinations`` on ``dest_id``."""
    lookups = [(origins, ["origin_id"]), (destinations, ["dest_id"])]
    return lookup_roles(
        materialize(_load_route_counts(spark, data_dir)), lookups, "inner"
    )
