"""Origins, destinations and durations of surveyed rides."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.functions.recode import merge_categories, choice_at_index
from spokewise.operators.distribution import box_stats
from spokewise.operators.flows import build_flow_nodes, with_node_ids
from spokewise.operators.frequency import count_by
from spokewise.plans.inputs import load_code_book
from spokewise.plans.survey.load import (
    RIDE_TIME_COLUMNS,
    UNKNOWN_TIME_CODE,
    load_answers,
)
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

ORIGIN_TYPE = "p1"
DESTINATION_TYPE = "p3"
PURPOSE = "p6"

# Link colours, indexed by source node id (0 to 7).
LINK_COLOURS = ["red", "blue", "orange", "yellow", "green", "cyan", "purple", "pink"]


def survey_purpose_sankey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build Sankey links from destination type to origin type, with node ids and link colours.

    Writes ``processed/purpose_flow_links`` and ``processed/purpose_flow_nodes``.
    """
    links, nodes = _build_sankey_tables(
        spark, data_dir, source=DESTINATION_TYPE, target=ORIGIN_TYPE
    )
    coloured_links = links.withColumn(
        "colour", choice_at_index(LINK_COLOURS, "source_node")
    )
    written, _ = Workspace(spark, out_dir).write_all(
        {
            "processed/purpose_flow_links": coloured_links,
            "processed/purpose_flow_nodes": nodes,
        }
    )
    return written


def survey_borough_sankey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build Sankey links from origin borough to destination borough, with node ids.

    Writes ``processed/borough_flow_links`` and ``processed/borough_flow_nodes``.
    """
    links, nodes = _build_sankey_tables(
        spark, data_dir, source="munori", target="mundes"
    )
    written, _ = Workspace(spark, out_dir).write_all(
        {"processed/borough_flow_links": links, "processed/borough_flow_nodes": nodes}
    )
    return written


def survey_ride_time_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of reported ride time in minutes, by purpose. Unknown times are excluded."""
    hours, minutes = (
        merge_categories(name, [UNKNOWN_TIME_CODE], into=None).cast("long")
        for name in RIDE_TIME_COLUMNS
    )
    rides = read_table(spark, data_dir, "cyclist_survey").select(
        PURPOSE, (hours * 60 + minutes).alias("minutes")
    )
    labelled = (
        load_code_book(spark, data_dir, PURPOSE)
        .decode(rides)
        .withColumnRenamed(PURPOSE, "purpose")
    )
    return box_stats(labelled, "minutes", ["purpose"])


def _build_sankey_tables(
    spark: SparkSession, data_dir: str, source: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Return the Sankey links (with node ids) and nodes for the answers to two questions."""
    rides = load_answers(spark, data_dir, source, target).withColumnsRenamed(
        {source: "source", target: "target"}
    )
    links = materialize(count_by(rides, ["source", "target"], "respondents"))
    nodes = build_flow_nodes(links)
    return with_node_ids(links, nodes), nodes
