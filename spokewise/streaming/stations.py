"""Streaming change detection for station feed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from spokewise.operators.ordering import with_running_max
from spokewise.runtime import run_in_parallel, materialize
from spokewise.sources.incremental import BatchLog, MergedTable, id_bucket
from spokewise.sources.station_feed import (
    flatten_feed,
    filter_valid_entries,
    filter_malformed_fetches,
)
from spokewise.sources.workspace import Workspace
from spokewise.streaming.base import StreamJob

STATE_COLUMNS = ["last_updated", "lat", "lon", "capacity"]


class StationChangeStream(StreamJob):
    """Log a change event when a station first appears, moves or changes capacity.

    Documents must arrive in fetch order. An entry is ignored as stale unless its document
    is newer than the one in which the station was last seen.
    """

    name = "station_changes"
    table = "station_feed"
    columns = ("fetch_id", "fetched_at", "body")
    needs_arrival_order = True

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.unreadable = BatchLog(workspace, "quarantine/live_station_documents")
        self._changes = BatchLog(workspace, "processed/station_changes")
        bucket = id_bucket(
            coalesce(col("station_id").try_cast("long"), xxhash64("station_id"))
        )
        self._last_seen = MergedTable(
            workspace, f"streams/{self.name}/last_seen", bucket, self._newest
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return flatten_feed(df).select(
            "fetch_id",
            "fetched_at",
            "readable",
            "entry_no",
            "station_id",
            *STATE_COLUMNS,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        flattened_feed = materialize(batch_df)
        snapshots = materialize(self._sightings(flattened_feed))
        pending_merge = self._last_seen.prepare(snapshots, batch_id)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self.unreadable.append(
                filter_malformed_fetches(flattened_feed), batch_id
            ),
            lambda: self._changes.append(
                self._compare(snapshots, pending_merge.stored), batch_id
            ),
            pending_merge.commit,
        )

    def result(self) -> DataFrame:
        return self._changes.read()

    @staticmethod
    def _sightings(flattened_feed: DataFrame) -> DataFrame:
        """Deduplicate by station and document timestamp, keeping the last entry of the earliest fetch."""
        entries = filter_valid_entries(flattened_feed).dropna(
            subset=["station_id", "last_updated"]
        )
        first = F.min(
            struct(
                "fetched_at",
                "fetch_id",
                -col("entry_no"),
                struct(*STATE_COLUMNS).alias("state"),
            )
        )
        snapshots = entries.groupBy("station_id", "last_updated").agg(
            first.alias("first")
        )
        return snapshots.select(
            "station_id", "first.state", "first.fetched_at", "first.fetch_id"
        )

    @staticmethod
    def _compare(snapshots: DataFrame, last_seen: DataFrame) -> DataFrame:
        """Detect changes by comparing each snapshot with the station's previous state.

        The state struct sorts by timestamp first, so the max over preceding rows is the last accepted state.
        """
        history = snapshots.withColumn("is_new", lit(True)).unionByName(
            last_seen.withColumn("is_new", lit(False))
        )
        with_previous = with_running_max(
            history, "state", ["is_new", "fetched_at", "fetch_id"], by=["station_id"]
        )
        current = col("state")
        previous = col("state_before")
        event = (
            when(previous.isNull(), "appeared")
            .when(current["last_updated"] <= previous["last_updated"], None)
            .when(
                ~current["lat"].eqNullSafe(previous["lat"])
                | ~current["lon"].eqNullSafe(previous["lon"]),
                "moved",
            )
            .when(~current["capacity"].eqNullSafe(previous["capacity"]), "resized")
        )
        return with_previous.filter(col("is_new") & event.isNotNull()).select(
            "station_id",
            "fetch_id",
            event.alias("event"),
            "state.lat",
            "state.lon",
            "state.capacity",
            previous["capacity"].alias("previous_capacity"),
        )

    @staticmethod
    def _newest(snapshots: DataFrame) -> DataFrame:
        latest = F.min(
            struct(-col("state.last_updated"), "fetched_at", "fetch_id", "state")
        )
        latest_snapshots = snapshots.groupBy("station_id").agg(latest.alias("newest"))
        return latest_snapshots.select(
            "station_id", "newest.state", "newest.fetched_at", "newest.fetch_id"
        )


def stream_station_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the station feed into a change log of stations that appear, move or change capacity.

    Writes to ``processed/station_changes``. Malformed fetches go to ``quarantine/live_station_documents``.
    """
    return StationChangeStream(Workspace(spark, out_dir)).backfill(data_dir)
