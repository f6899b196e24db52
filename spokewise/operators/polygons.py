"""Planar geometry of GeoJSON areas, computed from a table of their edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    cos,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    posexplode,
    radians,
    sequence,
    signum,
    size,
    struct,
    transform,
    when,
)

from spokewise.functions.geo import KM_PER_DEGREE
from spokewise.operators.joins import lookup
from spokewise.runtime import materialize
from spokewise.sources.geojson import has_valid_vertices, parse_polygons

# In square degrees: about a square centimetre. Smaller areas are rounding error from a degenerate ring.
MIN_AREA = 1e-14

# Number of latitude bands the average edge crosses. Thinner bands mean fewer edges to test per point.
BANDS_PER_EDGE = 4


def extract_polygon_edges(areas: DataFrame, name_col: str) -> DataFrame:
    """Return one row per edge of each valid ``geometry_json``, from (``x1``, ``y1``) to (``x2``, ``y2``).

    ``area`` comes from ``name_col``, ``part`` is the polygon index, and ``ring`` is 0 for the exterior ring
    and positive for holes. ``west`` and ``south`` are the polygon's minimum coordinates.
    """
    geometries = areas.select(
        col(name_col).alias("area"), parse_polygons("geometry_json").alias("polygons")
    )
    parts = geometries.filter(has_valid_vertices("polygons")).select(
        "area", posexplode("polygons").alias("part", "rings")
    )
    vertices = flatten("rings")
    parts = parts.withColumns(
        {
            "west": array_min(transform(vertices, lambda vertex: get(vertex, 0))),
            "south": array_min(transform(vertices, lambda vertex: get(vertex, 1))),
        }
    )
    rings = parts.select(
        "area", "part", "west", "south", posexplode("rings").alias("ring", "start")
    )
    rings = rings.withColumn("end", F.slice("start", 2, size("start")))
    edges = rings.select(
        "area", "part", "ring", "west", "south", inline(arrays_zip("start", "end"))
    )
    endpoints = {
        "x1": get("start", 0),
        "y1": get("start", 1),
        "x2": get("end", 0),
        "y2": get("end", 1),
    }
    return (
        edges.filter(col("end").isNotNull()).withColumns(endpoints).drop("start", "end")
    )


def with_centroid(areas: DataFrame, name_col: str) -> DataFrame:
    """Add the centroid (``anchor_lon``, ``anchor_lat``) and ``area_km2``; null for invalid or degenerate geometry.

    Holes are subtracted and the parts of a MultiPolygon are summed, regardless of winding order.
    """
    # Apply the shoelace formula relative to the polygon's bounding-box corner to keep the products small.
    x1, x2 = (col(x) - col("west") for x in ("x1", "x2"))
    y1, y2 = (col(y) - col("south") for y in ("y1", "y2"))
    triangle_area = (x1 * y2 - x2 * y1) / 2
    rings = (
        extract_polygon_edges(areas, name_col)
        .groupBy("area", "part", "ring")
        .agg(
            F.sum(triangle_area).alias("size"),
            F.sum(triangle_area * ((x1 + x2) / 3 + col("west"))).alias("moment_x"),
            F.sum(triangle_area * ((y1 + y2) / 3 + col("south"))).alias("moment_y"),
        )
    )
    sign = signum("size") * when(col("ring") == 0, 1).otherwise(-1)
    net_area = F.sum(sign * col("size"))
    valid_area = when(net_area > MIN_AREA, net_area)
    centroid_lat = F.sum(sign * col("moment_y")) / valid_area
    centroids = rings.groupBy(col("area").alias(name_col)).agg(
        (F.sum(sign * col("moment_x")) / valid_area).alias("anchor_lon"),
        centroid_lat.alias("anchor_lat"),
        (valid_area * KM_PER_DEGREE**2 * cos(radians(centroid_lat))).alias("area_km2"),
    )
    return areas.join(centroids, name_col, "left")


def with_containing_area(
    points: DataFrame, areas: DataFrame, name_col: str
) -> DataFrame:
    """Add the ``area`` containing each ``lat`` and ``lon``, or null. If several match, use the first by name.

    Uses ray casting: a point is inside a polygon if an eastward ray from it crosses an odd number of edges.
    Each point looks up the edges in its own latitude band, so the points need no grouping.
    """
    edges = materialize(
        extract_polygon_edges(areas, name_col).filter(col("y1") != col("y2"))
    )
    (mean_height,) = edges.agg(avg(F.abs(col("y2") - col("y1")))).first()
    band_height = (mean_height or 1.0) / BANDS_PER_EDGE
    lat = col("lat")
    lon = col("lon")

    def crosses_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[coord] for coord in ("x1", "y1", "x2", "y2"))
        return ((y1 > lat) != (y2 > lat)) & (
            lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)
        )

    def area_if_inside(polygon: Column) -> Column:
        in_bounds = lon.between(polygon["west"], polygon["east"])
        return when(
            in_bounds & (size(F.filter(polygon["edges"], crosses_ray)) % 2 == 1),
            polygon["area"],
        )

    points_with_band = points.withColumn("_band", floor(lat / band_height))
    candidates = lookup(
        points_with_band,
        materialize(_build_latitude_index(edges, band_height)),
        ["_band"],
    )
    return candidates.select(
        *points.columns, array_min(transform("_polygons", area_if_inside)).alias("area")
    )


def _build_latitude_index(edges: DataFrame, band_height: float) -> DataFrame:
    """Return the polygons that intersect each latitude band, with their extent and edges in that band."""
    crossed_bands = sequence(
        floor(col("y1") / band_height), floor(col("y2") / band_height)
    )
    polygons = (
        edges.withColumn("_band", explode(crossed_bands))
        .repartition("_band")
        .groupBy("_band", "area", "part")
        .agg(
            F.min(least("x1", "x2")).alias("west"),
            F.max(greatest("x1", "x2")).alias("east"),
            collect_list(struct("x1", "y1", "x2", "y2")).alias("edges"),
        )
    )
    return polygons.groupBy("_band").agg(
        collect_list(struct("area", "west", "east", "edges")).alias("_polygons")
    )
