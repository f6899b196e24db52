"""K-means clustering of stations by location, with one cluster per five stations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    when,
)

from spokewise.functions.geo import distance_km
from spokewise.functions.recode import choice_at_index
from spokewise.functions.values import null_to_zero
from spokewise.operators.anova import one_way_anova
from spokewise.operators.distribution import box_stats, describe
from spokewise.operators.frequency import stack
from spokewise.operators.joins import lookup, lookup_roles
from spokewise.operators.kmeans import cluster_count, cluster_points
from spokewise.plans.inputs import (
    load_geolocated_stations,
    load_stations_by_system,
    load_route_counts_by_system,
)
from spokewise.runtime import select_constants, run_in_parallel, materialize
from spokewise.sources.workspace import Workspace

STATIONS_PER_CLUSTER = 5
SEED = 42

# CSS marker colours, assigned to clusters round-robin.
CLUSTER_COLOURS = "red blue green orange purple teal brown magenta olive navy gold crimson gray lime cyan".split()

CENTROID_COLUMNS = ["centroid_lat", "centroid_lon"]


def station_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the stations, assign cluster colours and compute each station's distance to its centroid.

    Writes ``processed/station_clusters``, ``processed/cluster_centroids`` and a summary of the
    distances to ``reports/centroid_distance``.
    """
    workspace = Workspace(spark, out_dir)
    clustered = _cluster_stations(load_geolocated_stations(spark, data_dir)).select(
        "station_id",
        "lat",
        "lon",
        "cluster",
        *CENTROID_COLUMNS,
        "centroid_km",
        _cluster_colour(),
    )
    stored = workspace.write(clustered, "processed/station_clusters")
    centroids = stored.groupBy("cluster", *CENTROID_COLUMNS, "colour").agg(
        count("*").alias("stations")
    )
    workspace.write_all(
        {
            "processed/cluster_centroids": centroids,
            "reports/centroid_distance": describe(stored, "centroid_km"),
        }
    )
    return stored


def station_clusters_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each service region independently, iterating until the assignments converge."""
    stations = load_geolocated_stations(spark, data_dir).filter(
        col("region_id").isNotNull()
    )
    return _cluster_stations(stations, by=["region_id"]).select(
        "station_id",
        "region_id",
        col("k").cast("int"),
        col("cluster").cast("int"),
        *CENTROID_COLUMNS,
        "centroid_km",
    )


def station_cluster_neighbours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the other distinct station names in each station's cluster.

    A name that appears in several clusters is assigned to the lowest cluster id. Writes a summary of the
    counts over distinct names to ``reports/cluster_neighbours``.
    """
    stations = _cluster_stations(load_geolocated_stations(spark, data_dir)).select(
        "station_id", "short_name", "cluster"
    )
    names = stations.select("cluster", "short_name").dropna().distinct()
    neighbour_counts = materialize(
        names.groupBy("cluster").agg((count("*") - 1).alias("near_stations"))
    )
    name_clusters = names.groupBy("short_name").agg(F.min("cluster").alias("cluster"))
    counts_by_name = materialize(
        lookup(name_clusters, neighbour_counts, ["cluster"]).drop("cluster")
    )
    Workspace(spark, out_dir).write(
        describe(counts_by_name, "near_stations"), "reports/cluster_neighbours"
    )
    return lookup(stations, counts_by_name, ["short_name"]).select(
        *stations.columns, "near_stations"
    )


def station_systems_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare station-to-centroid distances between the old and new systems with a one-way ANOVA.

    Writes ``processed/system_clusters`` and ``processed/system_distance_box``.
    """
    workspace = Workspace(spark, out_dir)
    clustered = _cluster_stations(
        load_stations_by_system(spark, data_dir), by=["system_name"]
    ).drop("k")
    stored = workspace.write(clustered, "processed/system_clusters")
    summary, anova_result, _ = run_in_parallel(
        spark,
        lambda: describe(stored, "centroid_km", ["system_name"]),
        lambda: one_way_anova(stored, "centroid_km", "system_name").first(),
        lambda: workspace.write(
            box_stats(stored, "centroid_km", ["system_name"]),
            "processed/system_distance_box",
        ),
    )
    systems = select_constants(spark, explode(lit(["old", "new"])).alias("system_name"))
    return systems.join(summary, "system_name", "left").select(
        "system_name",
        null_to_zero("n").alias("n_stations"),
        cluster_count(null_to_zero("n"), STATIONS_PER_CLUSTER).alias("k"),
        *(
            col(name).alias(f"{name}_km")
            for name in ("mean", "std", "q1", "median", "q3")
        ),
        *(
            lit(anova_result[name]).cast("double").alias(name)
            for name in ("f_value", "p_value")
        ),
    )


def station_cluster_use(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the old and new systems and count departures, arrivals and internal trips per cluster.

    Writes ``processed/system_cluster_stations`` and ``processed/system_cluster_centroids``, partitioned by system.
    """
    workspace = Workspace(spark, out_dir)
    keys = ["system_name", "cluster"]
    clustered = (
        _cluster_stations(load_stations_by_system(spark, data_dir), by=["system_name"])
        .drop("k")
        .select("*", _cluster_colour())
    )
    sites = workspace.write(
        clustered, "processed/system_cluster_stations", partition_by=["system_name"]
    )
    clusters = sites.groupBy(*keys, *CENTROID_COLUMNS, "colour").agg(
        sort_array(collect_list("site_id")).alias("members")
    )
    clusters = workspace.write(
        clusters, "processed/system_cluster_centroids", partition_by=["system_name"]
    )

    site_clusters = sites.select("system_name", "site_id", "cluster")
    lookups = [
        (
            site_clusters.toDF("system_name", id_col, f"{id_col}_home"),
            ["system_name", id_col],
        )
        for id_col in ("origin_id", "dest_id")
    ]
    routes = lookup_roles(
        materialize(load_route_counts_by_system(spark, data_dir)), lookups
    )
    origin_cluster = col("origin_id_home")
    dest_cluster = col("dest_id_home")
    flows = {
        "origin": origin_cluster,
        "destination": dest_cluster,
        "internal_trips": when(origin_cluster == dest_cluster, origin_cluster),
    }
    by_cluster = routes.select(
        "system_name", "trips", stack(flows, "use", "cluster")
    ).groupBy(*keys)
    totals = by_cluster.agg(
        *(F.sum(when(col("use") == flow, col("trips"))).alias(flow) for flow in flows)
    )
    return clusters.join(totals, keys, "left").select(
        *keys,
        "members",
        *CENTROID_COLUMNS,
        "colour",
        *(null_to_zero(flow).alias(flow) for flow in flows),
    )


def _cluster_colour() -> Column:
    return choice_at_index(
        CLUSTER_COLOURS, col("cluster") % len(CLUSTER_COLOURS)
    ).alias("colour")


def _cluster_stations(stations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    clustered = cluster_points(stations, STATIONS_PER_CLUSTER, SEED, by)
    return clustered.withColumn(
        "centroid_km", distance_km("lat", "lon", *CENTROID_COLUMNS)
    )
