"""Gap-filled hourly time series and forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from spokewise.functions.calendar import to_epoch_hour, from_epoch_hour
from spokewise.functions.values import null_to_zero
from spokewise.operators.frequency import count_distinct_ids
from spokewise.runtime import materialize, repartition_for_compute

TIME_COLUMN = "fecha_hora"
HOURS_PER_TASK = 250_000


class IrregularSeriesError(ValueError):
    """Raised when an hourly series has missing or duplicate hours."""


def hourly_series(
    df: DataFrame, id_col: str, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct ids as ``events`` for every hour (``fecha_hora``) from the earliest to the latest timestamp.

    Every ``by`` group covers the same hours. Series length depends on the time range, not on the row count.
    """
    counts = count_distinct_ids(
        df.withColumn("_hour", to_epoch_hour(time_col)),
        id_col,
        [*by, "_hour"],
        "events",
    )
    return fill_missing_hours(counts, "_hour", by)


def fill_missing_hours(
    counts: DataFrame, hour_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert counts per epoch hour to a gapless series over ``fecha_hora``, filling missing hours with 0."""
    measures = [name for name in counts.columns if name not in (hour_col, *by)]
    counts = materialize(counts.withColumnRenamed(hour_col, "_hour"))
    first, last = counts.agg(
        null_to_zero(F.min("_hour")), coalesce(F.max("_hour"), lit(-1))
    ).first()
    if by:
        series = _fill_hour_range(
            repartition_for_compute(counts, *by), by, measures, first, last
        )
    else:
        hours = counts.sparkSession.range(
            first, last + 1, numPartitions=1 + (last - first + 1) // HOURS_PER_TASK
        )
        series = hours.toDF("_hour").join(counts, "_hour", "left")
    return series.select(
        *by,
        from_epoch_hour("_hour").alias(TIME_COLUMN),
        *(null_to_zero(name).alias(name) for name in measures),
    )


def check_gapless(series: DataFrame) -> None:
    """Raise ``IrregularSeriesError`` unless every hour in the series' range occurs exactly once."""
    hour = to_epoch_hour(TIME_COLUMN)
    n_rows, n_distinct, n_expected = series.agg(
        count("*"), count_distinct(hour), null_to_zero(F.max(hour) - F.min(hour) + 1)
    ).first()
    if not n_rows == n_distinct == n_expected:
        raise IrregularSeriesError(
            f"{n_expected - n_distinct} hours are absent and {n_rows - n_distinct} repeated"
        )


def absolute_error() -> Column:
    """Return the absolute difference between ``events`` and ``prediction``."""
    return F.abs(col("events") - col("prediction"))


def rmse() -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring null predictions."""
    return sqrt(avg(F.pow(absolute_error(), 2)))


def daily_errors(scored: DataFrame) -> DataFrame:
    """Aggregate by ``test_date``: ``n_hours``, total ``events`` and ``predicted``, ``mean_abs_error`` and ``rmse``."""
    return scored.groupBy(col(TIME_COLUMN).cast("date").alias("test_date")).agg(
        count("*").cast("int").alias("n_hours"),
        F.sum("events").alias("events"),
        F.sum("prediction").alias("predicted"),
        avg(absolute_error()).alias("mean_abs_error"),
        rmse().alias("rmse"),
    )


def descending_error_order() -> list[Column]:
    """Return sort keys for descending daily error, rounded to ignore floating-point noise. Ties break by date."""
    return [F.round("mean_abs_error", 10).desc(), col("test_date").asc()]


def _fill_hour_range(
    counts: DataFrame, by: Sequence[str], measures: Sequence[str], first: int, last: int
) -> DataFrame:
    """Explode each observed hour to cover the gap after it, which avoids shuffling the generated rows."""
    window = Window.partitionBy(*by).orderBy("_hour")
    start = when(lag("_hour").over(window).isNull(), first).otherwise(col("_hour"))
    ranges = counts.withColumns(
        {"_from": start, "_to": lead("_hour", default=last + 1).over(window) - 1}
    )
    hours = ranges.withColumn("_each", explode(sequence("_from", "_to")))
    observed_counts = [
        when(col("_each") == col("_hour"), col(name)).alias(name) for name in measures
    ]
    return hours.select(*by, col("_each").alias("_hour"), *observed_counts)
