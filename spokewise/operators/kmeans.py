"""K-means clustering on ``lat`` and ``lon``, treating degrees as planar coordinates.

MLlib keeps all centroids on one machine and compares every point with each. That is quadratic when the
number of clusters grows with the data, as it does with one cluster per five stations. Instead,
:func:`cluster_points` clusters compact tiles in parallel, then corrects assignments at tile boundaries
with Lloyd iterations across tiles, using the nearest-neighbour join.

Both clustering functions work on *locations*: distinct coordinates, weighted by their point count.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    row_number,
    when,
)

from spokewise.functions.geo import z_order
from spokewise.functions.values import integer_divide
from spokewise.kernels import lloyd
from spokewise.operators.joins import lookup
from spokewise.operators.nearest import with_nearest
from spokewise.operators.ordering import with_rank, with_running_sums
from spokewise.runtime import materialize, repartition_for_compute

logger = logging.getLogger(__name__)

SPOTS_PER_TILE = 2_048

# Offset between groups, in degrees. Exceeds the distance between any two locations.
PLANE_SPACING = 1_000.0

CLUSTER_COLUMNS = ["k", "cluster", "centroid_lat", "centroid_lon"]


def cluster_count(n_points: Column, points_per_cluster: int) -> Column:
    """Return the number of clusters: one per ``points_per_cluster`` points, with a minimum of one."""
    return greatest(integer_divide(n_points, points_per_cluster), lit(1))


def cluster_points(
    points: DataFrame, points_per_cluster: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``k``, a zero-based ``cluster``, ``centroid_lat`` and ``centroid_lon``, fitting one model per ``by`` group.

    ``k`` is :func:`cluster_count`, capped at the group's number of distinct locations. No cluster is
    empty, each centroid is the mean of its members, and every point is assigned to its nearest centroid
    regardless of ``k``. The result is independent of row order and of other groups.
    """
    if points_per_cluster > SPOTS_PER_TILE // 4:
        raise ValueError(
            "clusters this large do not fit into tiles; use MLlib's KMeans for few large clusters"
        )
    locations = points.groupBy(*by, "lat", "lon").agg(count("*").alias("_weight"))
    clustered = materialize(
        _cluster_tiles(_assign_tiles(locations, by, points_per_cluster), by, seed)
    )

    columns = [*by, "lat", "lon", *CLUSTER_COLUMNS]
    assignments = clustered.filter(col("_tiles") == 1).select(*columns)
    multi_tile = clustered.filter(col("_tiles") > 1)
    if not multi_tile.isEmpty():
        assignments = assignments.union(
            _refine_across_tiles(multi_tile, by).select(*columns)
        )
    return lookup(points, assignments, [*by, "lat", "lon"], "inner").select(
        *points.columns, *CLUSTER_COLUMNS
    )


def refine_centroids(
    points: DataFrame, order_by: str, k: int, passes: int
) -> DataFrame:
    """Run a fixed number of deterministic Lloyd iterations for a small, fixed ``k``.

    Centroids are initialized to the first ``k`` distinct locations sorted by ``order_by``. Returns
    ``centre_no``, ``lat``, ``lon`` and the number of points ``n`` assigned in the last iteration.
    Only the ``k`` centroids are collected to the driver.
    """
    locations = points.groupBy("lat", "lon").agg(
        count("*").alias("n"), F.min(order_by).alias("first")
    )
    locations = materialize(locations)
    centroids = np.array(
        locations.orderBy("first").limit(k).select("lat", "lon").collect()
    ).reshape(-1, 2)
    sizes = np.zeros(len(centroids), dtype=np.int64)

    for _ in range(passes if len(centroids) else 0):
        totals = (
            _partial_sums(locations, centroids.copy())
            .groupBy("centre_no")
            .sum("n", "lat", "lon")
            .collect()
        )
        for cluster_id, size, lat_sum, lon_sum in totals:
            sizes[cluster_id] = size
            if size:
                centroids[cluster_id] = lat_sum / size, lon_sum / size

    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    result = pa.table(
        {
            "centre_no": cluster_ids,
            "lat": centroids[:, 0],
            "lon": centroids[:, 1],
            "n": sizes,
        }
    )
    return points.sparkSession.createDataFrame(result)


def _partial_sums(locations: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Compute per-batch point counts and coordinate sums, grouped by nearest centroid."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lat, lon = (column.to_numpy() for column in batch.columns)
            labels = lloyd.nearest_centroid(np.column_stack([lat, lon]), centroids)
            terms = {"n": n, "lat": n * lat, "lon": n * lon}
            sums = {
                name: np.bincount(labels, values, len(centroids))
                for name, values in terms.items()
            }
            yield pa.record_batch({"centre_no": np.arange(len(centroids)), **sums})

    schema = "centre_no long, n double, lat double, lon double"
    return locations.select("n", "lat", "lon").mapInArrow(aggregate_batches, schema)


def _assign_tiles(
    locations: DataFrame, by: Sequence[str], points_per_cluster: int
) -> DataFrame:
    """Index each group's locations in Z-order and split them into ``_tiles`` equal-sized ranges."""
    with_z_order = locations.withColumns({"_spot": lit(1), "_curve": z_order()})
    ordered = with_running_sums(
        with_z_order, ["_spot", "_weight"], ["_curve", "lat", "lon"], by
    )
    n_locations = col("_spot_total")
    n_tiles = ceil(n_locations / SPOTS_PER_TILE)
    return ordered.select(
        *locations.columns,
        col("_spot_before").alias("_place"),
        n_locations.alias("_spots"),
        least(
            cluster_count(col("_weight_total"), points_per_cluster), n_locations
        ).alias("k"),
        n_tiles.alias("_tiles"),
        floor(col("_spot_before") / n_locations * n_tiles).alias("_tile"),
    )


def _cluster_tiles(tiled: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Cluster each tile independently, allocating the group's cluster IDs in proportion to tile size."""

    def fit_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("_place")
        start, n_locations, k = (
            tile[name][0].as_py() for name in ("_place", "_spots", "k")
        )
        first_cluster = start * k // n_locations
        n_clusters = (start + tile.num_rows) * k // n_locations - first_cluster
        coordinates = np.column_stack([tile["lat"], tile["lon"]])
        labels, centroids = lloyd.cluster_tile(
            coordinates, tile["_weight"].to_numpy(), n_clusters, seed
        )
        return (
            tile.append_column("cluster", pa.array(first_cluster + labels))
            .append_column("centroid_lat", pa.array(centroids[labels, 0]))
            .append_column("centroid_lon", pa.array(centroids[labels, 1]))
        )

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in tiled.dtypes)
    schema += ", cluster long, centroid_lat double, centroid_lon double"
    return (
        repartition_for_compute(tiled, *by, "_tile")
        .groupBy(*by, "_tile")
        .applyInArrow(fit_tile, schema)
    )


def _refine_across_tiles(locations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Lloyd iterations across tiles until the assignments converge.

    Each iteration lowers the squared error, so the loop terminates. Only clusters that gain or lose a location are
    recomputed and checked against all centroids. Other locations only need checking against the updated centroids.
    """
    locations = _with_planes(
        locations.select(*by, "lat", "lon", "_weight", *CLUSTER_COLUMNS), by
    )
    scored = materialize(_with_gain(locations, locations))
    while not (to_reassign := scored.filter(_should_reassign())).isEmpty():
        logger.info(
            "some points are nearer to a centroid of another tile; running a further pass"
        )
        cluster_ids = explode(array("cluster", "nearest_id")).alias("cluster")
        affected_clusters = materialize(
            to_reassign.select("_plane", cluster_ids).distinct()
        )
        unchanged = lookup(
            scored, affected_clusters, affected_clusters.columns, "left_anti"
        ).select(*locations.columns)
        updated = _reassign_points(
            lookup(scored, affected_clusters, affected_clusters.columns, "left_semi")
        )
        updated = materialize(updated.select(*locations.columns))
        scored = materialize(
            _with_gain(updated, updated.union(unchanged)).union(
                _with_gain(unchanged, updated)
            )
        )
    return scored.select(*locations.columns)


def _with_planes(locations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each group a unique ``_plane`` index, so a single nearest-neighbour join can handle all groups."""
    if not by:
        return locations.withColumn("_plane", lit(0))
    return lookup(
        locations,
        materialize(with_rank(locations.select(*by).distinct(), by, name="_plane")),
        by,
    )


def _with_gain(locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each location's nearest cluster in ``candidates`` and the distance saved by reassigning it (``_gain``)."""
    centroids = candidates.select(
        "_plane",
        "cluster",
        col("centroid_lat").alias("lat"),
        col("centroid_lon").alias("lon"),
    )
    coordinates = [col("lat"), col("lon"), col("_plane") * PLANE_SPACING]
    matched = with_nearest(
        locations,
        centroids,
        "cluster",
        coordinates,
        locality=[col("_plane"), z_order()],
    )
    current_distance = hypot(
        col("lat") - col("centroid_lat"), col("lon") - col("centroid_lon")
    )
    return matched.withColumn("_gain", current_distance - col("nearest_distance"))


def _reassign_points(scored: DataFrame) -> DataFrame:
    """Run one Lloyd iteration. Each cluster keeps its lowest-gain member so that it cannot become empty."""
    cluster_window = Window.partitionBy("_plane", "cluster")
    can_move = row_number().over(cluster_window.orderBy("_gain", "lat", "lon")) > 1
    should_move = can_move & _should_reassign()
    reassigned = scored.withColumn(
        "cluster", when(should_move, col("nearest_id")).otherwise(col("cluster"))
    )
    return reassigned.withColumns(
        {
            f"centroid_{axis}": _exact_mean(axis, cluster_window)
            for axis in ("lat", "lon")
        }
    )


def _should_reassign() -> Column:
    return col("_gain") > lloyd.MIN_GAIN


def _exact_mean(axis: str, window: WindowSpec) -> Column:
    """Compute a weighted mean, summing as decimals so the result is independent of row order."""
    total = F.sum((col(axis) * col("_weight")).cast("decimal(28,14)")).over(window)
    return total.cast("double") / F.sum("_weight").over(window)
