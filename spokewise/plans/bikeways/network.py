"""Bikeway network statistics by borough."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spokewise.functions.values import finite_or_null, is_finite, null_to_zero
from spokewise.operators.crosstab import CrossTabs
from spokewise.operators.frequency import count_by
from spokewise.operators.ordering import with_rank, with_running_sums
from spokewise.operators.polygons import with_centroid
from spokewise.runtime import run_in_parallel
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


def bikeways_borough_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate segments per borough by status and by type, and rank boroughs by their totals.

    Writes the wide tables ``processed/bikeways_by_status`` and ``processed/bikeways_by_kind``, and the
    segment count per type to ``processed/bikeway_kinds``.
    """
    bikeways = read_table(spark, data_dir, "bikeways")
    crosstabs = CrossTabs(
        bikeways, {column: ("alcaldia", column) for column in ("estado", "tipo_ic")}
    )
    workspace = Workspace(spark, out_dir)
    run_in_parallel(
        spark,
        lambda: workspace.write_blocks(
            crosstabs.wide("estado", "borough"), "processed/bikeways_by_status"
        ),
        lambda: workspace.write_blocks(
            crosstabs.wide("tipo_ic", "borough"), "processed/bikeways_by_kind"
        ),
        lambda: workspace.write(
            count_by(bikeways, ["tipo_ic"], "segments"), "processed/bikeway_kinds"
        ),
    )
    return crosstabs.ranked(tab="breakdown", row="borough", value="segments")


def bikeways_length_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum segment lengths in kilometres by borough and bikeway type, for a heat map.

    Writes the wide table ``processed/bikeway_km_matrix``.
    """
    bikeways = read_table(spark, data_dir, "bikeways")
    crosstabs = CrossTabs(
        bikeways, {"km": ("alcaldia", "tipo_ic")}, finite_or_null("long_km")
    )
    Workspace(spark, out_dir).write_blocks(
        crosstabs.wide("km", "borough"), "processed/bikeway_km_matrix"
    )
    return crosstabs.long(row="borough", category="kind", value="total_km").drop("tab")


def bikeways_borough_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the borough map of bikeway segments, with a legend number and a label anchor.

    Writes ``processed/bikeways_borough_map``, which also includes the geometry.
    """
    boroughs = read_table(spark, data_dir, "boroughs").withColumnRenamed(
        "nomgeo", "borough"
    )
    segments = read_table(spark, data_dir, "bikeways").withColumnRenamed(
        "alcaldia", "borough"
    )
    polygons = with_centroid(with_rank(boroughs, ["borough"]), "borough")
    layer = polygons.join(count_by(segments, ["borough"]), "borough", "left").select(
        "borough",
        col("rank_no").cast("int").alias("legend_no"),
        null_to_zero("n").alias("segments"),
        "anchor_lon",
        "anchor_lat",
        "geometry_json",
    )
    return (
        Workspace(spark, out_dir)
        .write(layer, "processed/bikeways_borough_map")
        .drop("geometry_json")
    )


def bikeways_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segments and kilometres opened per borough and year, and the cumulative length at year end."""
    segments = read_table(spark, data_dir, "bikeways").withColumnsRenamed(
        {"alcaldia": "borough", "a_habilita": "year"}
    )
    yearly = (
        segments.dropna(subset=["borough", "year"])
        .groupBy("borough", "year")
        .agg(
            count("*").alias("segments"),
            null_to_zero(F.sum(_valid_length())).alias("opened_km"),
        )
    )
    cumulative = with_running_sums(yearly, ["opened_km"], ["year"], by=["borough"])
    return cumulative.select(
        *yearly.columns,
        (col("opened_km_before") + col("opened_km")).alias("network_km")
    )


def _valid_length() -> Column:
    return when(is_finite("long_km") & (col("long_km") >= 0), col("long_km"))
