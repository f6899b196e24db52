"""Exact nearest-neighbour join to points or to line segments, with no limit on the distance.

Up to ``BROADCAST_BOXES`` distinct targets are broadcast as a search tree, so the probes are not shuffled.
Larger target sets are partitioned into compact tiles, and only the tile bounding boxes are broadcast. Each
probe is then routed to the few tiles that may contain its nearest target, and the closest match is kept.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    asin,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokewise.functions.geo import EARTH_RADIUS_KM, chord_to_km, unit_vector, z_order
from spokewise.functions.values import integer_divide
from spokewise.kernels import box_tree
from spokewise.operators.joins import lookup
from spokewise.operators.ordering import with_rank
from spokewise.runtime import materialize

BROADCAST_BOXES = 1 << 18
TARGETS_PER_TILE = 16_384
PROBES_PER_TASK = 200_000

# Edges are split into segments of at most this many degrees, keeping each chord within a millimetre of its edge.
PIECE_DEGREES = 0.002

# Distances this close (about 10 nm on the globe) differ only by rounding error and count as a tie.
TIE_TOLERANCE = 2e-15

AXES = ["_x", "_y", "_z"]
END_AXES = [f"end{axis}" for axis in AXES]
NEAREST_RESULT_SCHEMA = "nearest_id long, nearest_distance double"


def with_nearest_great_circle(
    probes: DataFrame, targets: DataFrame, target_id_col: str
) -> DataFrame:
    """Add the ``nearest_id`` by great-circle distance and its rounded ``distance_km``."""
    nearest_df = with_nearest(
        probes, targets, target_id_col, unit_vector(), [z_order()]
    )
    return nearest_df.withColumn("distance_km", chord_to_km("nearest_distance")).drop(
        "nearest_distance"
    )


def with_nearest_line(
    probes: DataFrame, edges: DataFrame, line_id_col: str
) -> DataFrame:
    """Add the ``nearest_id`` of a line and the great-circle ``distance_m`` to its nearest point.

    Each edge is linear in longitude and latitude from (``x1``, ``y1``) to (``x2``, ``y2``).
    """
    dx = col("x2") - col("x1")
    dy = col("y2") - col("y1")
    n_segments = greatest(ceil(hypot(dx, dy) / PIECE_DEGREES), lit(1))
    segments = edges.withColumn("piece", explode(sequence(lit(1), n_segments)))
    for prefix, fraction in (
        ("", (col("piece") - 1) / n_segments),
        ("end_", col("piece") / n_segments),
    ):
        endpoint = {
            f"{prefix}lat": col("y1") + fraction * dy,
            f"{prefix}lon": col("x1") + fraction * dx,
        }
        segments = segments.withColumns(endpoint)
    nearest_df = with_nearest(
        probes,
        segments,
        line_id_col,
        unit_vector(),
        [z_order()],
        unit_vector("end_lat", "end_lon"),
    )
    half_chord = when(col("nearest_distance") > 2, 1.0).otherwise(
        col("nearest_distance") / 2
    )
    return nearest_df.withColumn(
        "distance_m", 2000 * EARTH_RADIUS_KM * asin(half_chord)
    ).drop("nearest_distance")


def with_nearest(
    probes: DataFrame,
    targets: DataFrame,
    target_id_col: str,
    point: Sequence[Column],
    locality: Sequence[Column],
    end: Sequence[Column] = (),
) -> DataFrame:
    """Add ``nearest_id`` and the Euclidean ``nearest_distance``; both are null if there are no targets.

    ``point`` gives three finite coordinates for a row of either table, and ``locality`` is a sort order
    that keeps nearby targets together. If ``end`` is given, each target is a short segment from ``point`` to ``end``.
    Ties are broken by the lowest id.
    """
    point_cols = dict(zip(AXES, point))
    coord_cols = point_cols | dict(zip(END_AXES, end))
    grouped_targets = targets.withColumns(coord_cols).groupBy(*coord_cols)
    min_id = F.min(target_id_col).cast("long").alias("_id")
    collected_targets = grouped_targets.agg(min_id).limit(BROADCAST_BOXES + 1).toArrow()
    if collected_targets.num_rows == 0:
        result_df = probes.withColumn(
            "_answer", lit(None).cast(f"struct<{NEAREST_RESULT_SCHEMA}>")
        )
    elif collected_targets.num_rows <= BROADCAST_BOXES:
        result_df = probes.withColumn(
            "_answer", _search_all_targets(probes, collected_targets, point)
        )
    else:
        sort_keys = {f"_order_{i}": F.min(column) for i, column in enumerate(locality)}
        distinct_targets = materialize(
            grouped_targets.agg(
                min_id, *(column.alias(name) for name, column in sort_keys.items())
            )
        )
        probes_with_coords = probes.withColumns(point_cols)
        matches = _search_tiles(
            probes_with_coords.select(*AXES).distinct(),
            _tiles(distinct_targets, list(sort_keys)),
        )
        result_df = lookup(probes_with_coords, materialize(matches), AXES)
    return result_df.select(*probes.columns, "_answer.*")


def _search_all_targets(
    probes: DataFrame, targets: pa.Table, point: Sequence[Column]
) -> Column:
    find_nearest, tree = _build_search_tree(targets)
    broadcast_tree = probes.sparkSession.sparkContext.broadcast(tree)

    @arrow_udf(NEAREST_RESULT_SCHEMA)
    def search(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        result = find_nearest(
            broadcast_tree.value, np.column_stack([x, y, z]), TIE_TOLERANCE
        )
        return pa.StructArray.from_arrays(result, ["nearest_id", "nearest_distance"])

    return search(*point)


def _tiles(targets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split the sorted targets into equal-sized tiles, enlarged if there would be too many to broadcast."""
    tile_size = max(TARGETS_PER_TILE, 1 + targets.count() // BROADCAST_BOXES)
    tile_id = integer_divide(col("rank_no") - 1, tile_size).alias("_tile")
    return materialize(
        with_rank(targets, order_by).select(tile_id, *targets.drop(*order_by).columns)
    )


def _search_tiles(probes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each distinct probe position with its nearest target in ``_answer``."""
    probe_tiles = materialize(
        probes.withColumn("_tile", explode(_candidate_tiles(tiles)))
    )
    # Salt the probes and replicate hot tiles to limit the number of probes per task.
    # Safe to broadcast: there is one row per tile, and at most BROADCAST_BOXES tiles.
    replica_counts = probe_tiles.groupBy("_tile").agg(
        ceil(count("*") / PROBES_PER_TASK).alias("_copies")
    )
    replica_counts = broadcast(materialize(replica_counts))
    probe_salt = pmod(xxhash64(*AXES), "_copies").alias("_copy")
    all_salts = explode(sequence(lit(0), col("_copies") - 1)).alias("_copy")
    salted_probes = probe_tiles.join(replica_counts, "_tile").select(
        "_tile", probe_salt, *AXES
    )
    replicated_tiles = tiles.join(replica_counts, "_tile").select(
        "_tile", all_salts, *tiles.drop("_tile").columns
    )

    def search(probe_table: pa.Table, target_table: pa.Table) -> pa.Table:
        find_nearest, tree = _build_search_tree(target_table)
        ids, distances = find_nearest(tree, _to_point_array(probe_table), TIE_TOLERANCE)
        return pa.table(
            {
                **{axis: probe_table[axis] for axis in AXES},
                "nearest_id": ids,
                "nearest_distance": distances,
            }
        )

    cogrouped = salted_probes.groupBy("_tile", "_copy").cogroup(
        replicated_tiles.groupBy("_tile", "_copy")
    )
    return _select_nearest_candidates(
        cogrouped.applyInArrow(
            search, f"_x double, _y double, _z double, {NEAREST_RESULT_SCHEMA}"
        )
    )


def _select_nearest_candidates(candidates: DataFrame) -> DataFrame:
    """Select the nearest of each probe's per-tile candidates, breaking ties by the lowest id."""
    aggregated = candidates.groupBy(*AXES).agg(
        collect_list(struct("nearest_id", "nearest_distance")).alias("_per_tile"),
        F.min("nearest_distance").alias("_least"),
    )
    ties = F.filter(
        "_per_tile",
        lambda candidate: candidate["nearest_distance"]
        <= col("_least") + TIE_TOLERANCE,
    )
    return aggregated.select(*AXES, array_min(ties).alias("_answer"))


def _candidate_tiles(tiles: DataFrame) -> Column:
    """Return the tiles whose bounding box is no farther from the probe than a known target."""
    end_axes = dict(zip(AXES, END_AXES if END_AXES[0] in tiles.columns else AXES))
    boxes = tiles.groupBy("_tile").agg(
        *(
            F.min(least(axis, end)).alias(f"low{axis}")
            for axis, end in end_axes.items()
        ),
        *(
            F.max(greatest(axis, end)).alias(f"high{axis}")
            for axis, end in end_axes.items()
        ),
        *(min_by(axis, "_id").alias(axis) for axis in AXES),
    )
    boxes = boxes.toArrow()
    box_arrays = (
        _to_point_array(boxes, "low"),
        _to_point_array(boxes, "high"),
        _to_point_array(boxes),
    )
    broadcast_tree = tiles.sparkSession.sparkContext.broadcast(
        box_tree.build_tree(boxes["_tile"].to_numpy(), *box_arrays)
    )

    @arrow_udf("array<long>")
    def route_to_tiles(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        offsets, tile_ids, _ = box_tree.find_candidate_boxes(
            broadcast_tree.value, np.column_stack([x, y, z]), TIE_TOLERANCE
        )
        return pa.ListArray.from_arrays(np.append(offsets, len(tile_ids)), tile_ids)

    return array_distinct(route_to_tiles(*AXES))


def _to_point_array(table: pa.Table, prefix: str = "") -> np.ndarray:
    return np.column_stack([table[prefix + axis].to_numpy() for axis in AXES])


def _build_search_tree(targets: pa.Table) -> tuple[Callable, tuple]:
    """Return the nearest-neighbour search function and its tree for the given points or segments."""
    ids = targets["_id"].to_numpy()
    points = _to_point_array(targets)
    if END_AXES[0] in targets.column_names:
        return box_tree.nearest_segment, box_tree.build_segment_tree(
            ids, points, _to_point_array(targets, "end")
        )
    return box_tree.nearest, box_tree.build_tree(ids, points, points, points)
