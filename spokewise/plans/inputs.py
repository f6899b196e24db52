"""Loaders and transformations of the raw tables, shared across plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from spokewise.functions.geo import has_valid_coordinates
from spokewise.operators.codebook import CodeBook, label
from spokewise.sources.tables import read_table

# Maximum distance a rider will walk to a station.
WALKING_RADIUS_KM = 0.3

TRIP_ENDPOINT_COLUMNS = ["origin_id", "dest_id", "started_at", "ended_at"]
FLOW_COLUMNS = ["origin", "destination", "global_events"]


def load_code_book(spark: SparkSession, data_dir: str, *fields: str) -> CodeBook:
    """Load the study's code-to-label mappings for the given columns."""
    return CodeBook(read_table(spark, data_dir, "code_labels"), fields)


def load_geolocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current stations that have valid coordinates."""
    return read_table(spark, data_dir, "stations").filter(has_valid_coordinates())


def load_stations_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both systems' geolocated stations as ``system_name`` (old or new), ``site_id``, ``lat`` and ``lon``."""
    old = read_table(spark, data_dir, "stations_old").select(
        lit("old"), "old_id", "latitud", "longitud"
    )
    new = read_table(spark, data_dir, "stations").select(
        lit("new"), "station_id", "lat", "lon"
    )
    return (
        old.union(new)
        .toDF("system_name", "site_id", "lat", "lon")
        .filter(has_valid_coordinates())
    )


def load_route_counts_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct ``trips`` per ``system_name``, ``origin_id`` and ``dest_id``, including null station ids."""
    old, new = (
        read_table(spark, data_dir, table).select(
            lit(system).alias("system_name"), "trip_id", "origin_id", "dest_id"
        )
        for system, table in (("old", "bike_trips_old"), ("new", "bike_trips"))
    )
    return (
        old.union(new)
        .groupBy("system_name", "origin_id", "dest_id")
        .agg(count_distinct("trip_id").alias("trips"))
    )


def filter_geolocated_accidents(accidents: DataFrame) -> DataFrame:
    """Rename the coordinate columns to ``lat`` and ``lon`` and keep accidents with valid coordinates."""
    return accidents.withColumnsRenamed(
        {"coordena_1": "lat", "coordenada": "lon"}
    ).filter(has_valid_coordinates())


def load_accidents_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accidents with the canonical ``borough`` name, null if the reported one is not in the code book."""
    accidents = read_table(spark, data_dir, "cyclist_accidents")
    return (
        load_code_book(spark, data_dir, "alcaldia")
        .with_labels(accidents)
        .withColumn("borough", label("alcaldia"))
    )


def load_deduplicated_trips(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``trip_id`` and the given columns, deduplicated to one row per trip.

    Rows that share a ``trip_id`` are exact duplicates, so only the selected columns need to be shuffled.
    Partial aggregation drops duplicates within each partition before the shuffle.
    """
    return (
        read_table(spark, data_dir, "bike_trips").select("trip_id", *columns).distinct()
    )


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode trips into departure and arrival rows: ``station_id``, ``is_departure`` and, if timestamped, ``at``."""

    def endpoint_value(departure_col: str, arrival_col: str) -> Column:
        return when(col("is_departure"), col(departure_col)).otherwise(col(arrival_col))

    exploded = trips.withColumn("is_departure", explode(lit([True, False])))
    time_cols = (
        [endpoint_value("started_at", "ended_at").alias("at")]
        if "started_at" in trips.columns
        else []
    )
    endpoints = exploded.select(
        endpoint_value("origin_id", "dest_id").alias("station_id"),
        "is_departure",
        *time_cols
    )
    return endpoints.filter(col("station_id").isNotNull())


def flow_aggregates() -> list[Column]:
    """Return aggregates over trip endpoints: departures (``origin``), arrivals (``destination``) and their sum."""
    return [
        count_if("is_departure").alias("origin"),
        count_if(~col("is_departure")).alias("destination"),
        count("*").alias("global_events"),
    ]


def count_events_per_station(trips: DataFrame) -> DataFrame:
    """Compute :func:`flow_aggregates` for every station id in ``trips``, which must already be deduplicated."""
    return (
        explode_trip_endpoints(trips.select("origin_id", "dest_id"))
        .groupBy("station_id")
        .agg(*flow_aggregates())
    )


def load_station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw trip table and apply :func:`count_events_per_station`."""
    return count_events_per_station(
        load_deduplicated_trips(spark, data_dir, "origin_id", "dest_id")
    )
