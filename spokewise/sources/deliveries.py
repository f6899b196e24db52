"""Split a raw table's history into deliveries (batches) to backfill an incrementally updated table."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spokewise.functions.values import deterministic_uniform
from spokewise.sources.files import FileSystemClient
from spokewise.sources.tables import read_table, table_path

# An interrupted job loses at most one delivery's work, so larger histories are split into more deliveries.
MIN_DELIVERIES = 3
DELIVERY_BYTES = 256 << 30
SAMPLED_ROWS_PER_DELIVERY = 200

# For each table, a non-null column that increases in arrival order.
ARRIVAL_COLUMNS = {
    "bike_trips": "uploaded_at",
    "cyclist_accidents": "id",
    "station_feed": "fetched_at",
}


def delivery_count(history_bytes: int) -> int:
    """Return the number of deliveries for a history of the given size."""
    return max(MIN_DELIVERIES, math.ceil(history_bytes / DELIVERY_BYTES))


def read_with_delivery_number(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a raw table and add ``delivery``, the index of each row's quantile bucket on the arrival column."""
    history, boundaries = _read_with_boundaries(spark, data_dir, table)
    return history.withColumn(
        "delivery", _count_boundaries_below(col(ARRIVAL_COLUMNS[table]), boundaries)
    )


def split_into_deliveries(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, DataFrame]:
    """Return one DataFrame per delivery, keyed by a name that is stable while the raw table is unchanged."""
    history, boundaries = _read_with_boundaries(spark, data_dir, table)
    arrival_col = col(ARRIVAL_COLUMNS[table])
    deliveries = []
    remaining = history
    for boundary in boundaries:
        deliveries.append(remaining.filter(arrival_col <= boundary))
        remaining = history.filter(arrival_col > boundary)
    path = table_path(data_dir, table)
    fingerprint = FileSystemClient(spark, path).fingerprint(path)
    return {
        f"{fingerprint}#{index}": delivery
        for index, delivery in enumerate([*deliveries, remaining])
    }


def _read_with_boundaries(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, list[Column]]:
    history = read_table(spark, data_dir, table)
    arrival_col = ARRIVAL_COLUMNS[table]
    path = table_path(data_dir, table)
    boundaries = _estimate_quantiles(
        history, arrival_col, delivery_count(FileSystemClient(spark, path).size(path))
    )
    return history, [
        lit(str(boundary)).cast(history.schema[arrival_col].dataType)
        for boundary in boundaries
    ]


def _estimate_quantiles(history: DataFrame, arrival_col: str, n_parts: int) -> list:
    """Return distinct boundary values that split the rows into roughly equal parts.

    Rows are sampled by a hash of their id, so a resumed job computes the same boundaries.
    """
    is_sampled = (
        deterministic_uniform(0, history.columns[0]) * history.count()
        < n_parts * SAMPLED_ROWS_PER_DELIVERY
    )
    counts = sorted(history.filter(is_sampled).groupBy(arrival_col).count().collect())
    cum_counts = list(accumulate(count for _, count in counts))
    indices = {
        bisect_left(cum_counts, cum_counts[-1] * part / n_parts)
        for part in range(1, n_parts)
        if counts
    }
    return [counts[index][arrival_col] for index in sorted(indices)]


def _count_boundaries_below(value: Column, boundaries: Sequence[Column]) -> Column:
    """Count the boundaries less than ``value`` by binary search. ``boundaries`` must be in ascending order."""
    if not boundaries:
        return lit(0)
    mid = len(boundaries) // 2
    count_if_above = mid + 1 + _count_boundaries_below(value, boundaries[mid + 1 :])
    return when(value > boundaries[mid], count_if_above).otherwise(
        _count_boundaries_below(value, boundaries[:mid])
    )
