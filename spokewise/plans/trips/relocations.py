"""Detect bikes relocated between stations from one trip to the next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lag, struct

from spokewise.operators.frequency import find_hot_keys
from spokewise.operators.joins import lookup
from spokewise.operators.ordering import with_running_max
from spokewise.plans.inputs import explode_trip_endpoints, load_deduplicated_trips
from spokewise.sources.tables import read_table

# No real bike exceeds this trip count, but a placeholder id can, creating a hot key too large for one task.
MAX_BIKE_TRIPS = 100_000


def detect_relocations(trips: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return ``bike_id``, ``origin_id`` and ``dest_id`` for each relocation between a bike's consecutive trips.

    ``trips`` must be deduplicated. Relocations with a null endpoint are excluded. Bike ids in ``hot_keys``
    are processed in chunks to mitigate skew.
    """
    leg = struct("started_at", "trip_id", "dest_id").alias("leg")
    legs = trips.dropna(subset=["bike_id", "started_at"]).select(
        "bike_id", "origin_id", leg
    )
    bike_window = Window.partitionBy("bike_id").orderBy("leg")
    lagged = lookup(legs, hot_keys, ["bike_id"], "left_anti").withColumn(
        "leg_before", lag("leg").over(bike_window)
    )
    if not hot_keys.isEmpty():
        # The leg struct's leading fields are its sort key, so the max over preceding rows is equivalent to lag.
        hot_key_legs = lookup(legs, hot_keys, ["bike_id"], "left_semi")
        lagged = lagged.unionByName(
            with_running_max(hot_key_legs, "leg", ["leg"], by=["bike_id"])
        )

    prev_dest = col("leg_before.dest_id")
    current_origin = col("origin_id")
    return lagged.filter(prev_dest != current_origin).select(
        "bike_id", prev_dest.alias("origin_id"), current_origin.alias("dest_id")
    )


def trips_bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound and inbound bike relocations per station id.

    Relocations reflect the operator's rebalancing, which departures and arrivals alone do not show.
    """
    trips = load_deduplicated_trips(
        spark, data_dir, "bike_id", "origin_id", "dest_id", "started_at"
    )
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, "bike_trips"), "bike_id", MAX_BIKE_TRIPS
    )
    endpoints = explode_trip_endpoints(detect_relocations(trips, hot_keys))
    return endpoints.groupBy("station_id").agg(
        count_if("is_departure").alias("taken_away"),
        count_if(~col("is_departure")).alias("brought_in"),
    )
