"""Trip duration statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, when

from spokewise.functions.calendar import seconds_between
from spokewise.operators.anova import one_way_anova
from spokewise.operators.distribution import approx_box_stats
from spokewise.sources.tables import read_table

MIN_P_VALUE = 1e-12


def trips_duration_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean trip duration differs by recorded rider gender, using one-way ANOVA."""
    trips = _with_duration(read_table(spark, data_dir, "bike_trips")).select(
        "trip_id", "rider_gender", "seconds"
    )
    anova = one_way_anova(
        trips.distinct(), "seconds", "rider_gender"
    ).withColumnRenamed("n", "n_trips")
    return anova.withColumn(
        "p_value", when(col("p_value") < MIN_P_VALUE, 0.0).otherwise(col("p_value"))
    )


def approx_trip_duration_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of trip duration by hour of day, in one pass without deduplicating."""
    raw_trips = _with_duration(read_table(spark, data_dir, "bike_trips")).withColumn(
        "hour", hour("started_at")
    )
    stats = approx_box_stats(raw_trips, "seconds", ["hour"])
    return stats.withColumnsRenamed(
        {name: f"{name}_s" for name in ("min", "q1", "median", "q3", "max")}
    )


def _with_duration(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(col("started_at") <= col("ended_at"))
    return valid_trips.withColumn("seconds", seconds_between("started_at", "ended_at"))
