"""Streaming jobs for trip uploads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, year

from spokewise.functions.calendar import to_epoch_hour, from_epoch_hour
from spokewise.operators.missing import variable_summary
from spokewise.operators.series import TIME_COLUMN
from spokewise.plans.inputs import (
    FLOW_COLUMNS,
    TRIP_ENDPOINT_COLUMNS,
    flow_aggregates,
    explode_trip_endpoints,
)
from spokewise.runtime import materialize
from spokewise.sources.incremental import (
    BatchLog,
    MergedTable,
    IdDeduplicator,
    id_bucket,
    sum_by_key,
)
from spokewise.sources.schemas import column_types
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace
from spokewise.streaming.base import StreamJob

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class HourlyDemandStream(StreamJob):
    """Count trips by start hour. Trips uploaded more than 24 hours after they start are quarantined.

    Uploads and their duplicates may arrive in any order. Seen IDs are persisted as bitsets in a table,
    so the streaming query is stateless and no trip is ever dropped by a watermark.
    """

    name = "hourly_demand"
    table = "bike_trips"
    columns = ("trip_id", "started_at", "uploaded_at")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.late_trips = BatchLog(workspace, "quarantine/late_trips")
        self._counts = MergedTable(
            workspace,
            "processed/live_hourly_demand",
            year(TIME_COLUMN),
            sum_by_key([TIME_COLUMN]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.dropna()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        IdDeduplicator(
            self._counts, "trip_id", partial(self._count_on_time, batch_id)
        ).merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count_on_time(self, batch_id: int, trips: DataFrame) -> DataFrame:
        """Quarantine late records among a batch's new trips and count the rest by hour."""
        is_late = col("uploaded_at") > col("started_at") + expr(LATENESS_THRESHOLD)
        late_columns = [when(is_late, col(name)).alias(name) for name in self.columns]
        # Compute both outputs in one pass: late trips keep one row each, on-time trips are aggregated by hour.
        grouped = materialize(
            trips.groupBy(
                to_epoch_hour("started_at").alias("hour"), *late_columns
            ).count()
        )
        self.late_trips.append(
            grouped.filter(col("trip_id").isNotNull()).select(*self.columns), batch_id
        )
        on_time = grouped.filter(col("trip_id").isNull())
        return on_time.select(
            from_epoch_hour("hour").alias(TIME_COLUMN), col("count").alias("events")
        )


class StationFlowStream(StreamJob):
    """Maintain running departure and arrival totals per station. Uploads may arrive in any order.

    Duplicates may arrive arbitrarily late, so seen IDs are persisted in a table rather than the state store.
    Totals are tracked for every station ID, so a station that is registered later still has its full history.
    """

    name = "station_flows"
    table = "bike_trips"
    columns = ("trip_id", *TRIP_ENDPOINT_COLUMNS)

    def __init__(self, workspace: Workspace, stations: DataFrame):
        super().__init__(workspace)
        self._stations = stations.select("station_id", "short_name")
        self._totals = MergedTable(
            workspace,
            "processed/live_station_flows",
            id_bucket("station_id"),
            self._combine,
        )
        self._trips = IdDeduplicator(self._totals, "trip_id", self._flows)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._trips.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._stations.join(self._totals.read(), "station_id")

    @staticmethod
    def _flows(trips: DataFrame) -> DataFrame:
        by_station = explode_trip_endpoints(trips).groupBy("station_id")
        return materialize(
            by_station.agg(*flow_aggregates(), F.max("at").alias("last_event_at"))
        )

    @staticmethod
    def _combine(flows: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in FLOW_COLUMNS]
        return flows.groupBy("station_id").agg(
            *sums, F.max("last_event_at").alias("last_event_at")
        )


class MissingValueStream(StreamJob):
    """Count missing values per upload date and column. State is only one row per day, so it is never evicted."""

    name = "missing_monitor"
    table = "bike_trips"
    columns = tuple(column_types(table))
    output_mode = "complete"
    partitions = 4
    SUMMARY = "processed/live_missing_values"

    def transform(self, df: DataFrame) -> DataFrame:
        summary = variable_summary(
            df, by=[col("uploaded_at").cast("date").alias("upload_date")]
        )
        return summary.select(
            "upload_date", "variable", "n_cases", "n_missing", "pct_missing"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.workspace.write(batch_df, self.SUMMARY)

    def result(self) -> DataFrame:
        return self.workspace.read(self.SUMMARY)


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream trip uploads into hourly demand, dropping duplicates and quarantining late trips.

    Writes to ``processed/live_hourly_demand`` and ``quarantine/late_trips``.
    """
    return HourlyDemandStream(Workspace(spark, out_dir)).backfill(data_dir)


def stream_station_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream trip uploads into running departure and arrival totals for registered stations.

    Writes to ``processed/live_station_flows``.
    """
    return StationFlowStream(
        Workspace(spark, out_dir), read_table(spark, data_dir, "stations")
    ).backfill(data_dir)


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream trip uploads into missing value counts per upload date and column.

    Writes to ``processed/live_missing_values``.
    """
    return MissingValueStream(Workspace(spark, out_dir)).backfill(data_dir)
