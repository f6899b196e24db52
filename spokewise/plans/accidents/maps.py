"""Map layers and spatial analysis of accidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokewise.functions.geo import has_valid_coordinates, web_mercator
from spokewise.functions.values import round_half_even, rounded_percent
from spokewise.operators.frequency import count_by
from spokewise.operators.kmeans import refine_centroids
from spokewise.operators.nearest import with_nearest_great_circle
from spokewise.operators.polygons import with_containing_area, with_centroid
from spokewise.plans.inputs import (
    load_accidents_with_borough,
    filter_geolocated_accidents,
    load_geolocated_stations,
)
from spokewise.sources.geojson import to_point_features
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


def accidents_borough_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the borough map of accidents: count (null if none), percentage of the total and label anchor.

    Writes ``processed/accidents_borough_map``, which also includes the geometry.
    """
    boroughs = read_table(spark, data_dir, "boroughs").withColumnRenamed(
        "nomgeo", "borough"
    )
    counts = count_by(
        load_accidents_with_borough(spark, data_dir), ["borough"], "accidents"
    )
    matched_total = counts.join(boroughs, "borough").agg(F.sum("accidents")).scalar()
    joined = (
        with_centroid(boroughs, "borough")
        .join(counts, "borough", "left")
        .withColumn("total", matched_total)
    )
    pct = rounded_percent("accidents", "total").alias("pct")
    layer = joined.select(
        "borough", "accidents", pct, "anchor_lon", "anchor_lat", "geometry_json"
    )
    return (
        Workspace(spark, out_dir)
        .write(layer, "processed/accidents_borough_map")
        .drop("geometry_json")
    )


def accidents_web_mercator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project accident locations to Web Mercator, in metres rounded to three decimal places.

    Writes ``processed/accident_points``.
    """
    x, y = web_mercator("coordena_1", "coordenada")
    layer = read_table(spark, data_dir, "cyclist_accidents").select(
        "id", round_half_even(x, 3).alias("x"), round_half_even(y, 3).alias("y")
    )
    return Workspace(spark, out_dir).write(layer, "processed/accident_points")


def accidents_geojson_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export geolocated accidents as a point layer for GIS tools, and return the rows read back from it.

    Writes newline-delimited GeoJSON to ``processed/accident_features``.
    """
    accidents = filter_geolocated_accidents(
        load_accidents_with_borough(spark, data_dir)
    )
    features = to_point_features(
        accidents.select("id", "fecha_even", "borough", "tipo_de_ev", "lat", "lon")
    )
    stored = Workspace(spark, out_dir).write(
        features, "processed/accident_features", file_format="json"
    )
    coordinates = col("geometry.coordinates")
    return stored.select(
        "properties.*", coordinates[1].alias("lat"), coordinates[0].alias("lon")
    )


def accidents_borough_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reported borough against a point-in-polygon lookup of the accident's coordinates."""
    is_geolocated = has_valid_coordinates("coordena_1", "coordenada")
    points = load_accidents_with_borough(spark, data_dir).select(
        "id",
        col("borough").alias("stated_borough"),
        is_geolocated.alias("placed"),
        when(is_geolocated, col("coordena_1")).alias("lat"),
        when(is_geolocated, col("coordenada")).alias("lon"),
    )
    located = with_containing_area(
        points, read_table(spark, data_dir, "boroughs"), "nomgeo"
    )
    match_status = (
        when(~col("placed"), "no_position")
        .when(col("area").isNull(), "outside")
        .when(col("stated_borough").isNull(), "not_stated")
        .when(col("stated_borough") == col("area"), "match")
        .otherwise("mismatch")
    )
    return located.select(
        "id",
        "stated_borough",
        col("area").alias("located_borough"),
        match_status.alias("verdict"),
    )


def accidents_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each geolocated accident, with no distance limit."""
    accidents = filter_geolocated_accidents(
        read_table(spark, data_dir, "cyclist_accidents")
    ).select("id", "lat", "lon")
    matched = with_nearest_great_circle(
        accidents, load_geolocated_stations(spark, data_dir), "station_id"
    )
    return matched.select("id", col("nearest_id").alias("station_id"), "distance_km")


def accidents_hotspot_centres(
    spark: SparkSession, data_dir: str, n_clusters: int = 133, n_iter: int = 10
) -> DataFrame:
    """Find accident hotspots with k-means, initialised from the first reported locations for reproducibility."""
    accidents = filter_geolocated_accidents(
        read_table(spark, data_dir, "cyclist_accidents")
    )
    return refine_centroids(accidents, "id", n_clusters, n_iter).withColumnRenamed(
        "n", "accidents"
    )
