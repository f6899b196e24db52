"""Rasterize areas into cell bitmaps, so that any number of overlapping shapes can be unioned with a bitwise OR.

Each row holds 64 adjacent cells: ``strip`` indexes cells north from the equator, ``word`` indexes groups of 64 east
from Greenwich, and ``bits`` flags the cells whose centre lies in the shape. Overlaps are merged before the shuffle,
so a bitmap's size is bounded by the area it covers. The error along a straight boundary is at most 7 m.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    get,
    getbit,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    zip_with,
)

from spokewise.functions.geo import KM_PER_DEGREE
from spokewise.runtime import repartition_for_compute

CELLS_PER_DEGREE = 8192
WORD_KEY = ["strip", "word"]


def rasterize_buffers(
    edges: DataFrame, radius_km: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the cells within ``radius_km`` of each edge from (``x1``, ``y1``) to (``x2``, ``y2``), not yet unioned."""
    radius_deg = radius_km / KM_PER_DEGREE
    distinct_edges = repartition_for_compute(
        edges.select(*keep, "x1", "y1", "x2", "y2").distinct(), "x1", "y1", "x2", "y2"
    )
    strips = _explode_to_strips(
        distinct_edges,
        least("y1", "y2") - radius_deg,
        greatest("y1", "y2") + radius_deg,
    ).filter(F.abs("lat") < 90)
    dx = col("x2") - col("x1")
    dy = col("y2") - col("y1")
    cos_lat = cos(radians("lat"))

    def get_boundary_lon(direction: int) -> Column:
        # Of the discs centred on the edge, the one extending farthest along a strip meets it on the edge's normal.
        normal_dy = (
            direction
            * radius_deg
            * signum(dy)
            * try_divide(dx * cos_lat, hypot(dx * cos_lat, dy))
        )
        fraction = coalesce(
            try_divide(col("lat") + normal_dy - col("y1"), dy), signum(direction * dx)
        )
        fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
        offset = col("y1") + fraction * dy - col("lat")
        return (
            col("x1")
            + fraction * dx
            + direction
            * sqrt(greatest(radius_deg**2 - offset * offset, lit(0.0)))
            / cos_lat
        )

    spans = strips.select(
        *keep, "strip", *_cell_range(get_boundary_lon(-1), get_boundary_lon(1))
    )
    word_indices = sequence(shiftright("first", 6), shiftright("last", 6))
    return spans.withColumn("word", explode(word_indices)).select(
        *keep, *WORD_KEY, _word_bitmask().alias("bits")
    )


def clip_to_areas(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each row of ``cells`` once per ``area`` it overlaps, with a bitmask of its word's cells ``inside`` it.

    ``edges`` comes from ``extract_polygon_edges``. Each strip is filled using the even-odd rule, so an area needs
    one row per span and its cells are never enumerated.
    """
    strips = _explode_to_strips(edges, least("y1", "y2"), greatest("y1", "y2"))
    x1, y1, x2, y2 = map(col, ("x1", "y1", "x2", "y2"))
    crossings = sort_array(collect_list(x1 + (col("lat") - y1) / (y2 - y1) * (x2 - x1)))
    spans = (
        strips.join(cells.select("strip").distinct(), "strip")
        .groupBy("area", "part", "strip")
        .agg(crossings.alias("crossings"))
        .select("*", posexplode("crossings").alias("place", "west"))
        .filter((col("place") % 2 == 0) & (col("place") + 1 < size("crossings")))
        .select(
            "area",
            "strip",
            *_cell_range(col("west"), get("crossings", col("place") + 1))
        )
    )
    overlaps_span = col("word").between(shiftright("first", 6), shiftright("last", 6))
    overlapping_cells = cells.join(spans, "strip").filter(overlaps_span)
    return overlapping_cells.groupBy("area", *cells.columns).agg(
        bit_or(_word_bitmask()).alias("inside")
    )


def cell_area_km2(bits: Column) -> Column:
    """Return the total area of the cells set in ``bits``."""
    return (
        bit_count(bits)
        * cos(radians(_cell_centre("strip")))
        * (KM_PER_DEGREE / CELLS_PER_DEGREE) ** 2
    )


def cell_geometry(bits: Column) -> Column:
    """Convert the cells set in ``bits`` to a GeoJSON MultiPolygon, with one rectangle per contiguous run."""

    def find_set_bits(mask: Column) -> Column:
        return F.filter(
            sequence(lit(0), lit(63)), lambda position: getbit(mask, position) == 1
        )

    def build_rectangle(first: Column, last: Column) -> Column:
        west, east = (
            (col("word") * 64 + position) / CELLS_PER_DEGREE
            for position in (first, last + 1)
        )
        south, north = ((col("strip") + offset) / CELLS_PER_DEGREE for offset in (0, 1))
        ring = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        return array(array(*(array(*corner) for corner in ring)))

    run_starts, run_ends = (
        find_set_bits(bits.bitwiseAND(bitwise_not(shifted_bits)))
        for shifted_bits in (shiftleft(bits, 1), shiftrightunsigned(bits, 1))
    )
    rectangles = when(bits == -1, array(build_rectangle(lit(0), lit(63)))).otherwise(
        zip_with(run_starts, run_ends, build_rectangle)
    )
    return to_json(
        struct(lit("MultiPolygon").alias("type"), rectangles.alias("coordinates"))
    )


def _explode_to_strips(shapes: DataFrame, south: Column, north: Column) -> DataFrame:
    """Explode each shape into one row per ``strip`` whose centre ``lat`` lies in [``south``, ``north``)."""
    first = _first_cell_from(south)
    last = _first_cell_from(north) - 1
    strips = shapes.withColumn(
        "strip", explode(when(first <= last, sequence(first, last)))
    )
    return strips.withColumn("lat", _cell_centre("strip"))


def _cell_range(west: Column, east: Column) -> list[Column]:
    """Return the ``first`` and ``last`` cell between two longitudes. An empty range has ``last == first - 1``."""
    start = _first_cell_from(greatest(west, lit(-180)))
    stop = _first_cell_from(least(east, lit(180)))
    return [start.alias("first"), (stop - 1).alias("last")]


def _word_bitmask() -> Column:
    """Return a bitmask of the cells from ``first`` to ``last`` that lie in ``word``."""

    def shift_full_mask(shift_func: str, n_bits: Column) -> Column:
        shifted = call_function(
            shift_func, lit(-1).cast("long"), greatest(n_bits, lit(0)).cast("int")
        )
        return when(n_bits < 64, shifted).otherwise(0)

    n_before = col("first") - col("word") * 64
    n_after = col("word") * 64 + 63 - col("last")
    return shift_full_mask("shiftleft", n_before).bitwiseAND(
        shift_full_mask("shiftrightunsigned", n_after)
    )


def _first_cell_from(degrees: Column) -> Column:
    return ceil(degrees * CELLS_PER_DEGREE - 0.5)


def _cell_centre(index_col: str) -> Column:
    return (col(index_col) + 0.5) / CELLS_PER_DEGREE
