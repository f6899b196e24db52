"""Distribution statistics for bikeway segment lengths."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators.distribution import box_stats, histogram, find_outliers
from spokewise.operators.frequency import stack
from spokewise.operators.profile import correlation_matrix
from spokewise.sources.tables import read_table


def bikeways_length_histogram(
    spark: SparkSession, data_dir: str, max_km: float = 5.0, bins: int = 30
) -> DataFrame:
    """Compute a histogram of segment lengths with equal-width bins from 0 to ``max_km``."""
    counts = histogram(
        read_table(spark, data_dir, "bikeways"), "long_km", 0, max_km, bins
    )
    return counts.withColumnsRenamed(
        {"bin_from": "km_from", "bin_to": "km_to", "n": "segments"}
    )


def bikeways_length_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of segment lengths, by bikeway type and by borough."""
    groups = stack(["tipo_ic", "alcaldia"], "grouped_by", "group_name")
    lengths = read_table(spark, data_dir, "bikeways").select(groups, "long_km")
    return box_stats(lengths, "long_km", ["grouped_by", "group_name"])


def bikeways_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments whose length is outside the box-plot fences for their bikeway type."""
    segments = read_table(spark, data_dir, "bikeways").select(
        "id_tramo", "tipo_ic", "long_km"
    )
    return find_outliers(segments, "long_km", ["tipo_ic"]).withColumnRenamed(
        "fence", "fence_km"
    )


def bikeways_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the bikeway inventory."""
    return correlation_matrix(read_table(spark, data_dir, "bikeways"))
