"""Proximity analysis within walking distance of each station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, row_number, when

from spokewise.functions.values import null_to_zero, percent, rate
from spokewise.operators.distribution import count_histogram
from spokewise.operators.joins import lookup
from spokewise.operators.nearest import with_nearest_great_circle
from spokewise.operators.neighbours import count_neighbours, with_connected_component
from spokewise.operators.radius import (
    partial_aggregate_within_radius,
    find_pairs_within_radius,
)
from spokewise.plans.inputs import (
    WALKING_RADIUS_KM,
    filter_geolocated_accidents,
    load_geolocated_stations,
    load_station_events,
    load_stations_by_system,
)
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


def station_radius_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_km: float = WALKING_RADIUS_KM,
) -> DataFrame:
    """Count the other stations within 300 m of each station, and add the overall mean count.

    Writes ``processed/station_neighbours`` and ``processed/station_neighbour_histogram``.
    """
    workspace = Workspace(spark, out_dir)
    counts = count_neighbours(_load_sites(spark, data_dir), radius_km)
    counts = counts.withColumnsRenamed({"id": "station_id", "name": "short_name"})
    written = workspace.write(counts, "processed/station_neighbours")
    workspace.write(
        _density_histogram(written), "processed/station_neighbour_histogram"
    )
    return written.withColumn(
        "mean_neighbours", written.agg(avg("neighbours")).scalar()
    )


def station_neighbour_histogram(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_RADIUS_KM
) -> DataFrame:
    """Build a histogram of stations by number of neighbours within 300 m."""
    return _density_histogram(count_neighbours(_load_sites(spark, data_dir), radius_km))


def station_radius_pairs(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_RADIUS_KM
) -> DataFrame:
    """List each station's neighbours within 300 m with their distances, ranked nearest first."""
    pairs = find_pairs_within_radius(
        _load_sites(spark, data_dir), radius_km
    ).withColumnRenamed("id", "station_id")
    distance_window = Window.partitionBy("station_id").orderBy(
        "distance_km", "neighbour_id"
    )
    return pairs.withColumn("rank_no", row_number().over(distance_window).cast("long"))


def station_walk_groups(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_RADIUS_KM
) -> DataFrame:
    """Find connected components of stations linked within 300 m; an isolated station is its own group."""
    stations = load_geolocated_stations(spark, data_dir).select(
        "station_id", "capacity", "lat", "lon"
    )
    members = with_connected_component(stations, radius_km)
    group_stats = members.groupBy("component").agg(
        F.min("station_id").alias("group_id"),
        count("*").alias("group_size"),
        null_to_zero(F.sum("capacity")).alias("group_capacity"),
    )
    enriched = lookup(members, materialize(group_stats), ["component"])
    return enriched.select("station_id", "group_id", "group_size", "group_capacity")


def station_accident_exposure(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_RADIUS_KM
) -> DataFrame:
    """Count the accidents within 300 m of each station and compute the rate per 1,000 station events."""
    stations = load_geolocated_stations(spark, data_dir).select(
        "station_id", "lat", "lon"
    )
    accidents = filter_geolocated_accidents(
        read_table(spark, data_dir, "cyclist_accidents")
    ).select(
        "lat",
        "lon",
        lit(1).alias("accidents"),
        (col("total_occi") > 0).cast("int").alias("fatal_accidents"),
    )
    measures = {"accidents": F.sum, "fatal_accidents": F.sum}
    partial_counts = partial_aggregate_within_radius(
        stations, accidents, radius_km, measures
    )
    exposure = (
        stations.select("station_id")
        .join(
            partial_counts.groupBy("station_id").agg(
                *(F.sum(m).alias(m) for m in measures)
            ),
            "station_id",
            "left",
        )
        .join(
            load_station_events(spark, data_dir).select("station_id", "global_events"),
            "station_id",
            "left",
        )
        .fillna(0)
    )
    return exposure.withColumn(
        "accidents_per_1000_events", rate("accidents", "global_events", per=1000)
    )


def station_network_change(
    spark: SparkSession, data_dir: str, radius_km: float = WALKING_RADIUS_KM
) -> DataFrame:
    """Match each station to its nearest neighbour in the other system and classify it as kept, lost or added."""
    stations = load_stations_by_system(spark, data_dir)

    def classify_stations(system: str, unmatched_status: str) -> DataFrame:
        in_system = col("system_name") == system
        nearest = with_nearest_great_circle(
            stations.filter(in_system), stations.filter(~in_system), "site_id"
        )
        status = when(col("distance_km") <= radius_km, "kept").otherwise(
            unmatched_status
        )
        return nearest.select(
            "system_name",
            "site_id",
            "nearest_id",
            "distance_km",
            status.alias("status"),
        )

    return classify_stations("old", "lost").union(classify_stations("new", "added"))


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = load_geolocated_stations(spark, data_dir).select(
        "station_id", "short_name", "lat", "lon"
    )
    return stations.withColumnsRenamed({"station_id": "id", "short_name": "name"})


def _density_histogram(counts: DataFrame) -> DataFrame:
    return count_histogram(counts, "neighbours").select(
        "neighbours", col("n").alias("n_stations"), percent("n", "n_total").alias("pct")
    )
