"""Ingestion, reconciliation and ranking of the CSV reports of road accidents per borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    try_sum,
    when,
)

from spokewise.functions.values import null_to_zero, percent
from spokewise.operators.ordering import with_rank
from spokewise.runtime import materialize
from spokewise.sources.borough_csv import parse_report_lines
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

LINE_COLUMNS = ["report_id", "line_no", "report_year", "borough", "accidents"]


def borough_reports_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw reports into typed rows, separating grand totals from borough rows.

    Writes ``interim/borough_accidents``, ``interim/borough_totals`` and ``quarantine/borough_report_lines``.
    """
    lines = materialize(
        parse_report_lines(read_table(spark, data_dir, "borough_reports"))
    )
    kind = col("kind")
    boroughs, totals, _ = Workspace(spark, out_dir).write_all(
        {
            "interim/borough_accidents": lines.filter(kind == "borough").select(
                LINE_COLUMNS
            ),
            "interim/borough_totals": lines.filter(kind == "total").select(
                LINE_COLUMNS
            ),
            "quarantine/borough_report_lines": lines.filter(kind == "rejected").select(
                "report_id", "line_no", "line"
            ),
        }
    )
    return boroughs.withColumn("is_total", lit(False)).union(
        totals.withColumn("is_total", lit(True))
    )


def borough_reports_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report's last stated total equals the sum of its borough lines."""
    is_borough = col("kind") == "borough"
    accidents = col("accidents")
    reports = (
        parse_report_lines(read_table(spark, data_dir, "borough_reports"))
        .groupBy("report_id")
        .agg(
            count_if(is_borough).alias("borough_lines"),
            count_if(is_borough & accidents.isNull()).alias("unreadable_lines"),
            try_sum(null_to_zero(when(is_borough, accidents))).alias("borough_sum"),
            max_by(accidents, when(col("kind") == "total", col("line_no"))).alias(
                "stated_total"
            ),
        )
    )
    status = (
        when(col("stated_total").isNull(), "no_total")
        .when(col("unreadable_lines") > 0, "unreadable")
        .when(col("borough_sum") == col("stated_total"), "match")
        .otherwise("mismatch")
    )
    return reports.withColumn("verdict", status)


def borough_reports_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs within each year by their mean accident count over all parseable report lines.

    Total lines are excluded so they are not ranked as the top borough. ``pct`` is the share of the yearly total.
    """
    lines = parse_report_lines(read_table(spark, data_dir, "borough_reports"))
    counts = when(col("kind") == "borough", col("accidents"))
    means = lines.groupBy("report_year", "borough").agg(
        count(counts).alias("lines"), avg(counts).alias("mean")
    )
    ranked = with_rank(
        means.dropna(), [desc("mean"), "borough"], by=["report_year"], totals=["mean"]
    )
    return ranked.select(
        "report_year",
        "borough",
        "lines",
        col("mean").alias("mean_accidents"),
        percent("mean", "mean_total").alias("pct"),
        "rank_no",
    )
