"""Origin-destination tables for flow (Sankey) diagrams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from spokewise.operators.joins import lookup
from spokewise.operators.ordering import with_rank


def build_flow_nodes(
    links: DataFrame, source: str = "source", target: str = "target"
) -> DataFrame:
    """Return a zero-based ``node`` ID, ``name`` and ``side`` for each distinct link endpoint.

    Sources come first, in sorted order. Targets follow in order of first appearance when the links
    are sorted by source and target. A name that appears on both sides gets two nodes.
    """
    endpoints = [
        struct(lit(side).alias("side"), col(column).alias("name"))
        for side, column in (("source", source), ("target", target))
    ]
    nodes = (
        links.select(col(source).alias("_source"), inline(array(*endpoints)))
        .groupBy("side", "name")
        .agg(F.min("_source").alias("first_source"))
    )
    ranked = with_rank(nodes, ["side", "first_source", "name"])
    return ranked.select((col("rank_no") - 1).alias("node"), "name", "side")


def with_node_ids(
    links: DataFrame, nodes: DataFrame, source: str = "source", target: str = "target"
) -> DataFrame:
    """Add ``source_node`` and ``target_node`` IDs. ``links`` must have one row per source-target pair."""
    joined = links
    for side, column in (("source", source), ("target", target)):
        node_ids = (
            nodes.filter(col("side") == side)
            .select("name", "node")
            .toDF(column, f"{side}_node")
        )
        joined = lookup(joined, node_ids, [column], "inner")
    return joined.select(*links.columns, "source_node", "target_node")
