"""Trips enriched with point-in-time station attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from spokewise.functions.calendar import seconds_between, timestamp_ntz_literal
from spokewise.functions.text import parse_digits
from spokewise.operators.as_of import join_as_of
from spokewise.plans.inputs import TRIP_ENDPOINT_COLUMNS, load_deduplicated_trips
from spokewise.runtime import materialize, partition_count_for
from spokewise.sources.station_feed import flatten_feed, filter_valid_entries
from spokewise.sources.tables import read_table

STATION_ATTRIBUTES = ["fetch_id", "lat", "lon", "capacity"]
ENDPOINT_TIME_COLUMNS = {"origin": "started_at", "dest": "ended_at"}


def trips_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time coordinates and capacity of each trip's origin and destination stations.

    Each endpoint is as-of joined to the latest station feed entry at or before its timestamp, interpreted as UTC.
    Endpoints that predate a station's first entry fall back to the ``stations`` table, with a null ``fetch_id``.
    """
    endpoint_rows = inline(array(*map(_trip_endpoint, ENDPOINT_TIME_COLUMNS)))
    endpoints = load_deduplicated_trips(spark, data_dir, *TRIP_ENDPOINT_COLUMNS).select(
        "trip_id", endpoint_rows
    )
    n_endpoints = (
        len(ENDPOINT_TIME_COLUMNS) * read_table(spark, data_dir, "bike_trips").count()
    )
    enriched = join_as_of(
        endpoints,
        _load_station_versions(spark, data_dir),
        "station_id",
        "last_updated",
        n_endpoints,
    )
    by_trip = enriched.repartition(
        partition_count_for(spark, n_endpoints), "trip_id"
    ).groupBy("trip_id")
    return by_trip.agg(
        *(
            F.max(when(col("side") == side, col("version")[name])).alias(
                f"{side}_{name}"
            )
            for side in ENDPOINT_TIME_COLUMNS
            for name in STATION_ATTRIBUTES
        )
    )


def _trip_endpoint(side: str) -> Column:
    epoch_seconds = seconds_between(
        timestamp_ntz_literal("1970-01-01"), ENDPOINT_TIME_COLUMNS[side]
    )
    return struct(
        lit(side).alias("side"),
        col(f"{side}_id").alias("station_id"),
        epoch_seconds.alias("last_updated"),
    )


def _load_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station's valid feed entries, plus its ``stations`` row as a baseline version that predates them."""
    entries = filter_valid_entries(
        flatten_feed(read_table(spark, data_dir, "station_feed"))
    ).select(
        parse_digits("station_id").alias("station_id"),
        "last_updated",
        "fetch_id",
        "entry_no",
        "lat",
        "lon",
        "capacity",
    )
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "lat", "lon", "capacity"
    )
    baseline = stations.withColumn("last_updated", lit(float("-inf")))
    return materialize(entries).unionByName(baseline, allowMissingColumns=True)
