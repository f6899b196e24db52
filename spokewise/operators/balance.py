"""Compute the daily range of a running balance of arrivals and departures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, least, lit, minute

from spokewise.operators.joins import lookup
from spokewise.runtime import partition_count_for

DATE_COLUMN = "event_date"


def compute_daily_swings(
    events: DataFrame, key_col: str, hot_keys: DataFrame, n_events: int | None = None
) -> DataFrame:
    """Return ``departures``, ``arrivals`` and ``swing`` per ``key_col`` and ``event_date``.

    Each event has a timestamp ``at`` and an ``is_departure`` flag. The balance resets to 0 each day, events with the
    same timestamp are applied together, and the swing is the maximum balance minus the minimum.

    ``hot_keys`` lists the keys that may have too many daily events for one task. Their events are pre-aggregated by
    timestamp and then by minute, with a separate balance per minute, leaving at most 1,440 rows per day to sort.

    The partition count is derived from ``n_events``, which may be an estimate. If omitted, the events are counted.
    """
    n_partitions = partition_count_for(
        events.sparkSession, events.count() if n_events is None else n_events
    )
    day_key = [key_col, DATE_COLUMN]
    steps = events.select(
        key_col,
        col("at").cast("date").alias(DATE_COLUMN),
        "at",
        col("is_departure").cast("int").alias("departures"),
        (~col("is_departure")).cast("int").alias("arrivals"),
    )
    if hot_keys.isEmpty():
        daily = _merge_periods(_steps_to_periods(steps), day_key, "at", n_partitions)
    else:
        timestamp_totals = (
            lookup(steps, hot_keys, [key_col], "left_semi")
            .groupBy(*day_key, "at")
            .agg(*_event_totals())
        )
        periods = _steps_to_periods(timestamp_totals).withColumn(
            "minute", hour("at") * 60 + minute("at")
        )
        hot_daily = _merge_periods(
            _merge_periods(periods, [*day_key, "minute"], "at", n_partitions),
            day_key,
            "minute",
            n_partitions,
        )
        daily = hot_daily.union(
            _merge_periods(
                _steps_to_periods(lookup(steps, hot_keys, [key_col], "left_anti")),
                day_key,
                "at",
                n_partitions,
            )
        )
    max_balance = greatest(_net_arrivals() + col("peak"), lit(0))
    min_balance = least(_net_arrivals() + col("trough"), lit(0))
    return daily.select(
        *day_key, "departures", "arrivals", (max_balance - min_balance).alias("swing")
    )


def _steps_to_periods(steps: DataFrame) -> DataFrame:
    """Convert each balance change to a period with a ``peak`` and ``trough`` of zero."""
    return steps.withColumns({"peak": lit(0), "trough": lit(0)})


def _merge_periods(
    periods: DataFrame, by: Sequence[str], order_by: str, n_partitions: int
) -> DataFrame:
    """Merge each group's consecutive periods. ``peak`` and ``trough`` are relative to a period's closing balance."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balances = periods.repartition(n_partitions, *by).withColumn(
        "closing", F.sum(_net_arrivals()).over(running_window)
    )
    return balances.groupBy(*by).agg(
        *_event_totals(),
        (F.max(col("closing") + col("peak")) - F.sum(_net_arrivals())).alias("peak"),
        (F.min(col("closing") + col("trough")) - F.sum(_net_arrivals())).alias(
            "trough"
        ),
    )


def _net_arrivals() -> Column:
    return col("arrivals") - col("departures")


def _event_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("departures", "arrivals")]
