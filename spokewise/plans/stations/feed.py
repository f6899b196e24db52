"""Station feed ingestion and upserts into the station registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spokewise.functions.calendar import from_epoch_seconds
from spokewise.functions.text import parse_digits
from spokewise.operators.distribution import describe
from spokewise.operators.frequency import stack
from spokewise.runtime import materialize
from spokewise.sources.incremental import MergedTable, id_bucket
from spokewise.sources.station_feed import (
    flatten_feed,
    is_placeholder,
    filter_valid_entries,
    filter_malformed_fetches,
)
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

STATION_ATTRIBUTES = ["short_name", "station_name", "lat", "lon", "capacity"]
VERSION_SCHEMA = "struct<last_updated: double, fetch_id: bigint, entry_no: int>"


def station_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the fetched JSON documents into one row per station entry, dropping placeholders at longitude 0.

    Writes ``interim/station_feed``, the dropped entries to ``reports/station_placeholders`` and
    malformed fetches to ``quarantine/station_documents``.
    """
    feed = materialize(flatten_feed(read_table(spark, data_dir, "station_feed")))
    entries = filter_valid_entries(feed).withColumn(
        "last_updated", from_epoch_seconds("last_updated")
    )
    stored, *_ = Workspace(spark, out_dir).write_all(
        {
            "interim/station_feed": entries.drop("fetched_at", "readable"),
            "reports/station_placeholders": feed.filter(is_placeholder()).select(
                "fetch_id", "entry_no", "station_id"
            ),
            "quarantine/station_documents": filter_malformed_fetches(feed),
        }
    )
    return stored


def station_feed_longitude_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed longitudes with and without the placeholders at 0, to show their effect on the statistics."""
    variants = {
        "as_fetched": col("lon"),
        "without_placeholders": when(~is_placeholder(), col("lon")),
    }
    longitudes = flatten_feed(read_table(spark, data_dir, "station_feed")).select(
        stack(variants, "entries")
    )
    return describe(longitudes, "value", ["entries"], suffix="_lon")


class StationRegistry:
    """A persisted station registry, updated from the station feed.

    Each station stores the version (``stamp``) of its source entry, and merges keep the highest version.
    Stale documents therefore never overwrite newer data, and merges are idempotent and order-independent.
    """

    def __init__(self, workspace: Workspace, stations: DataFrame):
        """Open the persisted registry, initialising it from ``stations`` if it does not exist yet."""
        self._table = MergedTable(
            workspace,
            "interim/station_register",
            id_bucket("station_id"),
            self._combine,
        )
        if self._table.next_change_no() == 0:
            seed_df = stations.select(
                "station_id",
                *STATION_ATTRIBUTES,
                lit(None).cast(VERSION_SCHEMA).alias("stamp")
            )
            self._table.merge(seed_df, change_no=0)

    def merge(self, fetches: DataFrame) -> None:
        """Upsert stations from a batch of fetches. Stations are never deleted."""
        entries = filter_valid_entries(flatten_feed(fetches)).withColumn(
            "station_id", parse_digits("station_id")
        )
        updates = entries.dropna(subset=["station_id", "last_updated"]).select(
            "station_id",
            *STATION_ATTRIBUTES,
            struct("last_updated", "fetch_id", "entry_no").alias("stamp")
        )
        self._table.merge(
            materialize(self._combine(updates)), self._table.next_change_no()
        )

    def read(self) -> DataFrame:
        """Return every station with its source ``fetch_id``, null if its values did not come from the feed."""
        return self._table.read().select(
            "station_id", *STATION_ATTRIBUTES, "stamp.fetch_id"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest = df.groupBy("station_id").agg(
            F.max(struct("stamp", *STATION_ATTRIBUTES)).alias("winner")
        )
        return latest.select("station_id", "winner.*")


def station_register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all fetches into the registry and label each station as inserted, updated or unchanged.

    Maintains ``interim/station_register``; apply later fetches with :meth:`StationRegistry.merge`.
    """
    stations = read_table(spark, data_dir, "stations")
    registry = StationRegistry(Workspace(spark, out_dir), stations)
    registry.merge(read_table(spark, data_dir, "station_feed"))
    before = stations.select("station_id", struct(*STATION_ATTRIBUTES).alias("before"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*STATION_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return (
        registry.read()
        .join(before, "station_id", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )
