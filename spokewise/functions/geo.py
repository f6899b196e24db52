"""Geospatial expressions for WGS-84 coordinates in degrees: validation, distance, projection and grid indexing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    log,
    radians,
    shiftright,
    sin,
    sqrt,
    tan,
    when,
)

from spokewise.functions.values import ColumnOrName, as_column, round_half_even

EARTH_RADIUS_KM = 6370.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
WEB_MERCATOR_RADIUS_M = 6378137.0

# Distances are rounded to 10 m, both for reporting and for radius comparisons.
KM_DIGITS = 2

# The Z-order curve quantizes 360 degrees into this many steps along each axis.
Z_ORDER_STEPS = 2**31 - 1


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check that coordinates are non-null and in range. Longitude 0 is rejected as the sentinel for unknown."""
    lat = as_column(lat)
    lon = as_column(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
        & (lon != 0)
    )


def unit_vector(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Convert coordinates to x, y, z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat = radians(as_column(lat))
    lon = radians(as_column(lon))
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def chord_to_km(chord: ColumnOrName) -> Column:
    """Convert the chord length between two unit vectors to a rounded great-circle distance."""
    angle = 2 * asin(when(as_column(chord) > 2, 1.0).otherwise(as_column(chord) / 2))
    return round_half_even(angle * EARTH_RADIUS_KM, KM_DIGITS)


def max_chord_length(radius_km: float) -> float:
    """Return the longest chord whose rounded distance is within the radius; e.g. 304 m is within 0.30 km."""
    steps = math.floor(radius_km * 10**KM_DIGITS + 1e-9) + 0.5
    return 2 * math.sin(min(steps / 10**KM_DIGITS / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the rounded great-circle distance with the haversine formula, so identical points give exactly 0."""
    lat_a, lon_a, lat_b, lon_b = (
        radians(as_column(coord)) for coord in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = sin((lat_b - lat_a) / 2)
    lon_term = sin((lon_b - lon_a) / 2)
    return chord_to_km(
        2 * sqrt(lat_term * lat_term + cos(lat_a) * cos(lat_b) * lon_term * lon_term)
    )


def web_mercator(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column]:
    """Project coordinates to x and y in metres (EPSG:3857); both are null at the poles or for out-of-range input."""
    lat = as_column(lat)
    lon = as_column(lon)
    projectable = (F.abs(lat) < 90) & (F.abs(lon) <= 180)
    x = WEB_MERCATOR_RADIUS_M * radians(lon)
    y = WEB_MERCATOR_RADIUS_M * log(tan(math.pi / 4 + radians(lat) / 2))
    return when(projectable, x), when(projectable, y)


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` of the square grid cell containing a row's ``lat`` and ``lon``."""
    return [
        floor(col("lon") * cells_per_degree).alias("cell_x"),
        floor(col("lat") * cells_per_degree).alias("cell_y"),
    ]


def z_order(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Compute a global Z-order index (Morton code). Sorting by it preserves spatial locality.

    Points with the same index are less than 3 cm apart.
    """

    def spread_bits(degrees: Column) -> Column:
        quantized = floor((degrees + 180) / 360 * Z_ORDER_STEPS)
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits(as_column(lat)) * 2 + spread_bits(as_column(lon))


def z_cell(max_km: float) -> Column:
    """Return the :func:`z_order` prefix of a square cell containing ``lat`` and ``lon``, at most ``max_km`` across."""
    step_diagonal_km = math.sqrt(2) * KM_PER_DEGREE * 360 / Z_ORDER_STEPS
    return shiftright(z_order(), 2 * math.floor(math.log2(max_km / step_diagonal_km)))
