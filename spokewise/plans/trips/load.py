"""Load, validate and deduplicate raw trip uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from spokewise.functions.calendar import year_month_key, seconds_between
from spokewise.functions.values import nan_to_null, null_to_zero
from spokewise.operators.joins import lookup_roles
from spokewise.runtime import run_in_parallel
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace


class UnbalancedLoadError(RuntimeError):
    """Raised when written trips plus dropped duplicates do not match the input row count."""


def with_validation_status(uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the first station or timestamp check that the row fails."""
    known_stations = stations.select("station_id", lit(True))
    joined = lookup_roles(
        uploads,
        [
            (known_stations.toDF(key, f"known_{key}"), [key])
            for key in ("origin_id", "dest_id")
        ],
    )
    status = (
        when(col("started_at").isNull(), "no_start")
        .when(col("known_origin_id").isNull(), "unknown_origin")
        .when(col("dest_id").isNull() | col("ended_at").isNull(), "not_returned")
        .when(col("known_dest_id").isNull(), "unknown_destination")
        .when(col("ended_at") < col("started_at"), "ends_before_start")
        .otherwise("ok")
    )
    return joined.select(*uploads.columns, status.alias("status"))


def as_trips(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads, add ``copies``, ``start_date`` and ``duration_s``, and replace NaN ages with null."""
    trips = uploads.groupBy(*uploads.columns).agg(count("*").alias("copies"))
    return trips.withColumns(
        {
            "rider_age": nan_to_null("rider_age"),
            "start_date": col("started_at").cast("date"),
            "duration_s": floor(seconds_between("started_at", "ended_at")),
        }
    )


def trips_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploads into a trip table, removing duplicates and validating stations and timestamps.

    Writes ``interim/checked_trips`` in one pass, partitioned by status and, for ``ok`` trips, by start month.
    Invalid trips are copied to ``quarantine/trips``. Output counts must reconcile with the input row count.
    """
    workspace = Workspace(spark, out_dir)
    is_valid = col("status") == "ok"
    uploads = read_table(spark, data_dir, "bike_trips")
    trips = as_trips(
        with_validation_status(uploads, read_table(spark, data_dir, "stations"))
    )
    trips_with_month = trips.withColumn(
        "start_month", when(is_valid, year_month_key("start_date"))
    )
    written = workspace.write(
        trips_with_month,
        "interim/checked_trips",
        partition_by=["status", "start_month"],
    )
    (n_written, n_duplicates), n_input, _ = run_in_parallel(
        spark,
        written.agg(count("*"), null_to_zero(F.sum(col("copies") - 1))).first,
        uploads.count,
        lambda: workspace.write(
            written.filter(~is_valid).drop("start_month"), "quarantine/trips"
        ),
    )
    if n_written + n_duplicates != n_input:
        raise UnbalancedLoadError(
            f"{n_written} trips and {n_duplicates} copies do not add up to {n_input} rows"
        )
    return written.select("trip_id", "start_date", "duration_s", "status", "copies")
