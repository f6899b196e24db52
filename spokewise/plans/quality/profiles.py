"""Column profiles and summary statistics of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.profile import column_info, describe_table, profile_tables
from spokewise.sources.tables import read_unvalidated_table, read_table

PROFILED_TABLES = [
    "bike_trips",
    "bikeways",
    "cyclist_accidents",
    "cyclist_survey",
    "road_incidents",
    "stations",
    "stations_old",
]
STATISTIC_NAMES = {name: f"{name}_value" for name in ("mean", "std", "min", "max")}


def raw_tables_profile(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None
) -> DataFrame:
    """Profile column types, non-null counts and numeric statistics of each table (default: ``PROFILED_TABLES``)."""
    table_dfs = {
        table: read_unvalidated_table(spark, data_dir, table)
        for table in tables or PROFILED_TABLES
    }
    return profile_tables(table_dfs).withColumnsRenamed(STATISTIC_NAMES)


def accidents_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the accident table, with exact quartiles."""
    return describe_table(
        read_table(spark, data_dir, "cyclist_accidents")
    ).withColumnsRenamed(STATISTIC_NAMES)


def trips_column_info(
    spark: SparkSession, data_dir: str, table: str = "bike_trips"
) -> DataFrame:
    """List the columns of a table (trips by default) with their types, non-null counts and exact distinct counts."""
    return column_info(read_unvalidated_table(spark, data_dir, table))


def accidents_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accident table's columns with their types, non-null counts and exact distinct counts."""
    return column_info(read_table(spark, data_dir, "cyclist_accidents"))
