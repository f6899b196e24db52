"""Cycling safety metrics per borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokewise.functions.values import finite_or_null, rate
from spokewise.plans.inputs import load_accidents_with_borough
from spokewise.sources.tables import read_table


def borough_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's accident rate per bikeway km and per 100 surveyed rides that start in it.

    The three sources use different borough keys: upper-case text, proper name and code.
    Each source is aggregated before the join.
    """
    accidents = load_accidents_with_borough(spark, data_dir).groupBy("borough")
    bikeways = read_table(spark, data_dir, "bikeways").groupBy(
        col("alcaldia").alias("borough")
    )
    rides = read_table(spark, data_dir, "cyclist_survey").groupBy(
        col("munori").alias("cvegeo")
    )
    accident_totals = accidents.agg(
        count("*").alias("accidents"), F.sum("total_occi").alias("deaths")
    )
    bikeway_totals = bikeways.agg(
        count("*").alias("segments"),
        F.sum(finite_or_null("long_km")).alias("bikeway_km"),
    )
    profile = (
        read_table(spark, data_dir, "boroughs")
        .select(col("nomgeo").alias("borough"), "cvegeo")
        .join(accident_totals, "borough", "left")
        .join(bikeway_totals, "borough", "left")
        .join(rides.agg(count("*").alias("survey_rides")), "cvegeo", "left")
        .drop("cvegeo")
        .fillna(0)
    )
    return profile.withColumns(
        {
            "accidents_per_km": rate("accidents", "bikeway_km"),
            "accidents_per_100_rides": rate("accidents", "survey_rides", per=100),
        }
    )
