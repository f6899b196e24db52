"""Bikeway network coverage: the area and the accidents within a buffer around the line geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    exists,
    flatten,
    forall,
    get,
    least,
    lit,
    size,
    when,
)

from spokewise.functions.geo import has_valid_coordinates
from spokewise.functions.values import null_to_zero, percent
from spokewise.operators.frequency import stack
from spokewise.operators.joins import lookup
from spokewise.operators.nearest import with_nearest_line
from spokewise.operators.polygons import extract_polygon_edges, with_centroid
from spokewise.operators.raster import (
    WORD_KEY,
    cell_area_km2,
    cell_geometry,
    rasterize_buffers,
    clip_to_areas,
)
from spokewise.plans.inputs import filter_geolocated_accidents
from spokewise.runtime import materialize
from spokewise.sources.geojson import extract_line_edges, parse_lines
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

BUFFER_KM = 0.5
IN_SERVICE = "En servicio"


def bikeways_coverage_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buffer_km: float = BUFFER_KM,
) -> DataFrame:
    """Compute the area within ``buffer_km`` of a bikeway, per borough and citywide. Overlaps are counted once.

    Writes the covered area as GeoJSON geometries to ``processed/bikeway_coverage``, invalid lines with their rejection
    reason to ``quarantine/bikeway_lines``, and segments without a valid line to ``reports/undrawn_bikeways``.
    """
    lines = _load_validated_lines(spark, data_dir)
    valid_lines = lines.filter(col("reason").isNull()).withColumn(
        "in_service", col("estado") == IN_SERVICE
    )
    buffers = rasterize_buffers(
        extract_line_edges(valid_lines), buffer_km, keep=["in_service"]
    )
    in_service_mask = null_to_zero(bit_or(when(col("in_service"), col("bits"))))
    coverage = materialize(
        buffers.groupBy(*WORD_KEY).agg(
            bit_or("bits").alias("covered"), in_service_mask.alias("in_service")
        )
    )

    masks_by_status = {
        True: col("in_service"),
        False: col("covered").bitwiseXOR(col("in_service")),
    }
    masks = coverage.select(
        *WORD_KEY, stack(masks_by_status, "in_service", "bits")
    ).filter("bits != 0")
    layer = masks.select(
        "in_service", cell_geometry(col("bits")).alias("geometry_json")
    )
    unmatched_segments = read_table(spark, data_dir, "bikeways").join(
        valid_lines, "id_tramo", "left_anti"
    )
    Workspace(spark, out_dir).write_all(
        {
            "processed/bikeway_coverage": layer,
            "quarantine/bikeway_lines": lines.select("id_tramo", "reason").dropna(),
            "reports/undrawn_bikeways": unmatched_segments,
        }
    )
    return _append_city_total(
        _borough_coverage(read_table(spark, data_dir, "boroughs"), coverage)
    )


def accidents_bikeway_proximity(
    spark: SparkSession, data_dir: str, buffer_km: float = BUFFER_KM
) -> DataFrame:
    """Find the nearest valid bikeway line to each geolocated accident, and flag whether it is within ``buffer_km``."""
    valid_lines = _load_validated_lines(spark, data_dir).filter(col("reason").isNull())
    accidents = filter_geolocated_accidents(
        read_table(spark, data_dir, "cyclist_accidents")
    ).select("id", "lat", "lon")
    matched = with_nearest_line(
        accidents, extract_line_edges(valid_lines), "id_tramo"
    ).withColumnRenamed("nearest_id", "id_tramo")
    enriched = lookup(
        materialize(matched), valid_lines.select("id_tramo", "tipo_ic"), ["id_tramo"]
    )
    is_covered = col("distance_m") <= 1000 * buffer_km
    return enriched.select(
        "id", "id_tramo", "tipo_ic", "distance_m", is_covered.alias("covered")
    )


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all lines with their parsed ``parts``, segment type and status, and rejection ``reason`` (null if valid)."""
    segments = read_table(spark, data_dir, "bikeways").select(
        "id_tramo", "tipo_ic", "estado"
    )
    parsed = read_table(spark, data_dir, "bikeway_lines").select(
        "id_tramo", parse_lines("geometry_json").alias("parts")
    )
    has_valid_positions = forall(
        flatten("parts"),
        lambda position: has_valid_coordinates(get(position, 1), get(position, 0)),
    )
    reason = (
        when(col("is_listed").isNull(), "unknown_segment")
        .when(col("parts").isNull(), "not_a_line")
        .when(
            (size("parts") == 0)
            | exists("parts", lambda part: null_to_zero(size(part)) < 2),
            "too_few_positions",
        )
        .when(~has_valid_positions, "bad_position")
    )
    joined = parsed.join(
        segments.withColumn("is_listed", lit(True)), "id_tramo", "left"
    )
    return materialize(joined.withColumn("reason", reason).drop("is_listed"))


def _borough_coverage(boroughs: DataFrame, coverage: DataFrame) -> DataFrame:
    mask_cols = ("covered", "in_service")
    by_borough = clip_to_areas(
        coverage, extract_polygon_edges(boroughs, "nomgeo")
    ).groupBy(col("area").alias("nomgeo"))
    sums = by_borough.agg(
        *(
            F.sum(cell_area_km2(col(name).bitwiseAND(col("inside")))).alias(name)
            for name in mask_cols
        )
    )
    # Cap at the borough area: summing whole raster cells can slightly overestimate a fully covered borough.
    area = null_to_zero("area_km2")
    capped_areas = (
        least(null_to_zero(name), area).alias(f"{name}_km2") for name in mask_cols
    )
    joined = with_centroid(boroughs, "nomgeo").join(sums, "nomgeo", "left")
    return materialize(
        joined.select(
            col("nomgeo").alias("borough"), area.alias("area_km2"), *capped_areas
        )
    )


def _append_city_total(boroughs: DataFrame) -> DataFrame:
    city = boroughs.agg(
        lit("city"),
        lit("TOTAL"),
        *(null_to_zero(F.sum(name)) for name in boroughs.columns[1:]),
    )
    combined = boroughs.select(lit("borough").alias("scope"), "*").union(city)
    return combined.withColumn("covered_pct", percent("covered_km2", "area_km2"))
