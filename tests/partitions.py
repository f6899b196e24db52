"""Test helper for checking how rows are distributed across partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokewise.runtime import materialize


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return (
        materialize(df)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
