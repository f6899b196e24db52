"""Departures and arrivals per station."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, year

from spokewise.functions.calendar import year_month_key, month_start
from spokewise.functions.values import null_to_zero
from spokewise.operators.balance import compute_daily_swings
from spokewise.operators.frequency import find_hot_keys
from spokewise.operators.ordering import with_rank
from spokewise.plans.inputs import (
    FLOW_COLUMNS,
    TRIP_ENDPOINT_COLUMNS,
    flow_aggregates,
    load_station_events,
    explode_trip_endpoints,
    load_deduplicated_trips,
)
from spokewise.runtime import run_in_parallel, materialize
from spokewise.sources.deliveries import split_into_deliveries
from spokewise.sources.incremental import MergedTable, IdDeduplicator, sum_by_key
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

# Hot-key threshold: a station with more events than this may have too many in one day to sort in a single task.
HUB_EVENTS = 500_000


def rank_station_flows(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Join event counts to the registered stations' coordinates and capacity, and rank by total events."""
    flows = events.join(stations, "station_id").select(
        "station_id", "short_name", *FLOW_COLUMNS, "lat", "lon", "capacity"
    )
    return with_rank(flows, [desc("global_events"), "station_id"])


def station_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate trips into departures, arrivals and total events per station, ranked busiest first.

    Writes ``processed/station_flows_csv`` and returns the data read back from it. Event counts for station ids
    missing from the registry are written to ``reports/unregistered_stations``.
    """
    workspace = Workspace(spark, out_dir)
    stations = read_table(spark, data_dir, "stations")
    events = materialize(load_station_events(spark, data_dir))
    stored, _ = run_in_parallel(
        spark,
        lambda: workspace.write(
            rank_station_flows(events, stations),
            "processed/station_flows_csv",
            file_format="csv",
        ),
        lambda: workspace.write(
            events.join(stations, "station_id", "left_anti"),
            "reports/unregistered_stations",
        ),
    )
    return stored


def station_yearly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registered station's events per calendar year, for year-over-year comparison.

    ``previous_events`` is 0 if the station had no events in the previous year.
    """
    endpoints = explode_trip_endpoints(
        load_deduplicated_trips(spark, data_dir, *TRIP_ENDPOINT_COLUMNS)
    ).dropna()
    yearly_flows = endpoints.groupBy("station_id", year("at").alias("year")).agg(
        *flow_aggregates()
    )
    prev_year_window = (
        Window.partitionBy("station_id").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_flows = yearly_flows.withColumn(
        "previous_events", null_to_zero(F.sum("global_events").over(prev_year_window))
    )
    return (
        read_table(spark, data_dir, "stations")
        .select("station_id", "short_name")
        .join(yoy_flows, "station_id")
    )


class MonthlyFlows:
    """Persisted departures and arrivals per station and month. A merge rewrites only the affected month partitions."""

    KEY = ("station_id", "month_start")

    def __init__(self, workspace: Workspace):
        self._table = MergedTable(
            workspace,
            "processed/station_flows_monthly",
            year_month_key("month_start"),
            sum_by_key(self.KEY),
        )
        self._trips = IdDeduplicator(self._table, "trip_id", self._monthly_counts)

    def merge(self, trips: DataFrame, batch_name: str) -> None:
        """Merge a batch of trips, which may include duplicates of earlier trips or trips arriving months late."""
        self._trips.deliver(trips.select("trip_id", *TRIP_ENDPOINT_COLUMNS), batch_name)

    def read(self) -> DataFrame:
        """Read the counts as of the last completed merge."""
        return self._table.read()

    def _monthly_counts(self, trips: DataFrame) -> DataFrame:
        endpoints = (
            explode_trip_endpoints(trips)
            .dropna()
            .withColumn("month_start", month_start("at"))
        )
        return materialize(endpoints.groupBy(*self.KEY).agg(*flow_aggregates()))


def station_flows_monthly_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge trip batches into monthly departures and arrivals per station id.

    Maintains ``processed/station_flows_monthly``; apply later batches with :meth:`MonthlyFlows.merge`.
    """
    flows = MonthlyFlows(Workspace(spark, out_dir))
    for batch_name, trips in split_into_deliveries(
        spark, data_dir, "bike_trips"
    ).items():
        flows.merge(trips, batch_name)
    return flows.read()


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily swing in bike inventory and flag days when it exceeds dock capacity."""
    raw_trips = read_table(spark, data_dir, "bike_trips")
    hot_keys = find_hot_keys(
        explode_trip_endpoints(raw_trips), "station_id", HUB_EVENTS
    )
    endpoints = explode_trip_endpoints(
        load_deduplicated_trips(spark, data_dir, *TRIP_ENDPOINT_COLUMNS)
    ).dropna()
    daily_swings = compute_daily_swings(
        endpoints, "station_id", hot_keys, n_events=2 * raw_trips.count()
    )
    capacities = read_table(spark, data_dir, "stations").select(
        "station_id", "capacity"
    )
    over_capacity = (col("swing") > col("capacity")).alias("over_capacity")
    return daily_swings.join(capacities, "station_id").select(
        *daily_swings.columns, over_capacity
    )
