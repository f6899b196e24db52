"""Parse GeoJSON polygons and lines into nested arrays, and convert points to GeoJSON features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    flatten,
    forall,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    size,
    struct,
    when,
)

from spokewise.functions.text import valid_json_or_null
from spokewise.functions.values import ColumnOrName, as_column, is_finite

POSITIONS_TYPE = "array<array<double>>"
RINGS_TYPE = f"array<{POSITIONS_TYPE}>"


def read_features(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read GeoJSON files into one row per feature, with the declared properties and ``geometry_json``."""
    schema = f"features array<struct<properties: struct<{properties_schema}>, geometry: string>>"
    features = spark.read.schema(schema).json(
        str(path), multiLine=True, mode="FAILFAST"
    )
    return features.select(inline("features")).select(
        "properties.*", col("geometry").alias("geometry_json")
    )


def to_point_features(points: DataFrame) -> DataFrame:
    """Convert rows with ``lat`` and ``lon`` to Point features that can be written as newline-delimited GeoJSON."""
    properties = [
        as_column(name) for name in points.columns if name not in ("lat", "lon")
    ]
    return points.select(
        lit("Feature").alias("type"),
        struct(
            lit("Point").alias("type"), array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        struct(*properties).alias("properties"),
    )


def parse_polygons(geometry_json: ColumnOrName) -> Column:
    """Parse a Polygon or MultiPolygon into an array of polygons, each an array of rings of [lon, lat]."""
    return _parse_geometry_parts(geometry_json, "Polygon", RINGS_TYPE)


def parse_lines(geometry_json: ColumnOrName) -> Column:
    """Parse a LineString or MultiLineString into an array of lines of [lon, lat]. Anything else yields null."""
    return _parse_geometry_parts(geometry_json, "LineString", POSITIONS_TYPE)


def extract_line_edges(lines: DataFrame) -> DataFrame:
    """Explode ``parts`` (see :func:`parse_lines`) into one row per edge from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    parts = lines.withColumn("start", explode("parts")).withColumn(
        "end", F.slice("start", 2, size("start"))
    )
    other_cols = lines.drop("parts").columns
    edges = parts.select(*other_cols, inline(arrays_zip("start", "end"))).filter(
        col("end").isNotNull()
    )
    endpoints = {
        "x1": get("start", 0),
        "y1": get("start", 1),
        "x2": get("end", 0),
        "y2": get("end", 1),
    }
    return edges.withColumns(endpoints).drop("start", "end")


def has_valid_vertices(polygons: ColumnOrName) -> Column:
    """Return whether every vertex of every ring has two finite coordinates."""
    vertices = flatten(flatten(as_column(polygons)))
    return forall(
        vertices, lambda vertex: is_finite(get(vertex, 0)) & is_finite(get(vertex, 1))
    )


def _parse_geometry_parts(
    geometry_json: ColumnOrName, base_type: str, part_schema: str
) -> Column:
    json_col = as_column(geometry_json)
    actual_type = get_json_object(valid_json_or_null(json_col), "$.type")
    single_part = from_json(json_col, f"coordinates {part_schema}")["coordinates"]
    multi_part = from_json(json_col, f"coordinates array<{part_schema}>")["coordinates"]
    return when(actual_type == base_type, array(single_part)).when(
        actual_type == f"Multi{base_type}", multi_part
    )
