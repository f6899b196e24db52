"""Neighbours within a radius inside one table of named sites.

Sites have an ``id``, a ``name``, ``lat`` and ``lon``. Sites with the same non-null name are treated
as duplicates and do not count as each other's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    when,
)

from spokewise.functions.geo import EARTH_RADIUS_KM, max_chord_length, z_cell
from spokewise.operators.components import connected_components
from spokewise.operators.frequency import count_by
from spokewise.operators.joins import lookup
from spokewise.operators.radius import partial_aggregate_within_radius
from spokewise.runtime import materialize

ALL_SITES = "all"


def count_neighbours(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return each site's ``id``, ``name`` and number of ``neighbours``, without enumerating pairs.

    A site with a duplicate name is counted in two layers: among all sites and among sites with that
    name. Subtracting the second count excludes the site itself and its duplicates.
    """
    name_counts = count_by(sites, ["name"])
    duplicate_names = name_counts.filter(col("n") > 1).select(
        "name", concat(lit("named "), "name").alias("_namesakes")
    )
    layers = explode(array_compact(array(lit(ALL_SITES), "_namesakes")))
    site_layers = lookup(sites, materialize(duplicate_names), ["name"]).withColumn(
        "_layer", layers
    )

    probes = site_layers.select(
        "id", col("_namesakes").isNull().alias("_unshared"), "_layer", "lat", "lon"
    )
    targets = site_layers.select("_layer", "lat", "lon", lit(1).alias("_sites"))
    partial_counts = partial_aggregate_within_radius(
        probes, targets, radius_km, {"_sites": F.sum}, by=["_layer"]
    )
    signed_count = when(col("_layer") == ALL_SITES, col("_sites")).otherwise(
        -col("_sites")
    )
    counts = partial_counts.groupBy("id").agg(
        (F.sum(signed_count) - F.max("_unshared").cast("int")).alias("neighbours")
    )
    return sites.select("id", "name").join(counts, "id")


def with_connected_component(points: DataFrame, radius_km: float) -> DataFrame:
    """Add the connected ``component`` of each point in the graph that links points within the radius."""
    # All points in a grid cell narrower than the radius are connected, so cells can be the graph's nodes.
    # Numbering the cells in Z-order keeps nearby edges together.
    points_with_node = points.withColumn(
        "node", z_cell(max_chord_length(radius_km) * EARTH_RADIUS_KM)
    )
    locations = materialize(points_with_node.select("node", "lat", "lon").distinct())
    # One edge per target group is enough: every member links to the group's minimum node.
    links = partial_aggregate_within_radius(
        locations,
        locations.withColumnRenamed("node", "other"),
        radius_km,
        {"other": F.min},
    )
    edges = links.select(
        greatest("node", "other").alias("a"), least("node", "other").alias("b")
    ).distinct()
    return lookup(points_with_node, connected_components(edges), ["node"]).drop("node")
