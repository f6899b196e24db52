"""The hourly demand series: trips started per clock hour."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from spokewise.functions.calendar import calendar_features, in_period, strictly_between
from spokewise.operators.distribution import box_stats, describe
from spokewise.operators.frequency import stack
from spokewise.operators.series import TIME_COLUMN, check_gapless, hourly_series
from spokewise.sources.hourly_counts import IMPORTED_SERIES
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


class TrainTestSplit(NamedTuple):
    """A date-based train/test split. Hours between ``train_end`` and ``test_start`` are in neither set."""

    train_start: str | None
    train_end: str
    test_start: str

    def part(self) -> Column:
        """Return the split label for each hour: ``train``, ``test`` or null."""
        in_training = in_period(TIME_COLUMN, self.train_start, self.train_end)
        return when(in_training, "train").when(
            in_period(TIME_COLUMN, self.test_start), "test"
        )

    def train(self, series: DataFrame) -> DataFrame:
        """Filter the series to the training period."""
        return series.filter(self.part() == "train")

    def test(self, series: DataFrame) -> DataFrame:
        """Filter the series to the test period."""
        return series.filter(self.part() == "test")


JANUARY_SPLIT = TrainTestSplit(None, "2024-01-01", "2024-01-02")
DECEMBER_SPLIT = TrainTestSplit("2023-01-02", "2023-12-01", "2023-12-01")
SAMPLE_WEEK = ("2023-01-01", "2023-01-08")


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``fecha_hora`` and ``events`` for every hour from the earliest trip start to the latest."""
    return hourly_series(
        read_table(spark, data_dir, "bike_trips"), "trip_id", "started_at"
    )


def load_city_demand(workspace: Workspace, data_dir: str, imported: bool) -> DataFrame:
    """Read the hourly series from the workspace if ``imported`` is set, otherwise aggregate it from the trips."""
    if imported:
        return workspace.read(IMPORTED_SERIES).select(TIME_COLUMN, "events")
    return hourly_demand(workspace.spark, data_dir)


def with_calendar_features(series: DataFrame) -> DataFrame:
    """Add the calendar features of each hour."""
    return series.withColumns(calendar_features(TIME_COLUMN))


def demand_hourly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate trips into a gapless hourly series.

    Writes ``processed/hourly_demand_csv``, reads it back and checks for missing or duplicate hours.
    """
    series = hourly_demand(spark, data_dir)
    stored = Workspace(spark, out_dir).write(
        series, "processed/hourly_demand_csv", file_format="csv"
    )
    check_gapless(stored)
    return stored


def demand_calendar_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Build the feature table: calendar features, labels for both train/test splits and a sample-week flag.

    Writes ``processed/demand_features``. If ``imported`` is set, uses the imported series instead of the trips.
    """
    workspace = Workspace(spark, out_dir)
    features = with_calendar_features(
        load_city_demand(workspace, data_dir, imported)
    ).withColumns(
        {
            "first_split": JANUARY_SPLIT.part(),
            "second_split": DECEMBER_SPLIT.part(),
            "in_sample_week": strictly_between(TIME_COLUMN, *SAMPLE_WEEK),
        }
    )
    return workspace.write(features, "processed/demand_features")


def demand_box_by_hour_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of hourly demand by hour of day and by month."""
    groups = stack(["hour", "month"], "grouped_by", "group_no")
    demand = with_calendar_features(hourly_demand(spark, data_dir)).select(
        groups, "events"
    )
    return box_stats(demand, "events", ["grouped_by", "group_no"])


def demand_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hourly demand in each part of the January split, to compare the train and test distributions."""
    demand = hourly_demand(spark, data_dir).withColumn(
        "split", coalesce(JANUARY_SPLIT.part(), lit("gap"))
    )
    return describe(demand, "events", ["split"], suffix="_events")
