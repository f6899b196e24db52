"""Test that station version lookups keep partition sizes bounded as trip volume grows."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from spokewise import runtime
from spokewise.operators.as_of import join_as_of
from spokewise.plans.trips import trips_station_history
from tests.partitions import max_partition_size
from tests.tables import assert_same_rows, write_tables


def test_as_of_join_splits_hot_key_into_bounded_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    events = spark.range(4_000).select(lit(1).alias("key"), col("id").alias("at"))
    joined_df = join_as_of(events, events.filter("at % 700 = 0"), "key", "at")
    result = joined_df.select("at", col("version.at").alias("of"))
    assert_same_rows(
        result,
        [(event_time, event_time - event_time % 700) for event_time in range(4_000)],
    )
    assert max_partition_size(result) <= 200


def test_trip_endpoints_are_recombined_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    times = [datetime(2023, 5, 1) + timedelta(minutes=n) for n in range(1_000)]
    trips = [
        {"trip_id": n, "origin_id": 1, "dest_id": 2, "started_at": t, "ended_at": t}
        for n, t in enumerate(times)
    ]
    stations = [
        {"station_id": n, "lat": 19.0, "lon": -99.0, "capacity": n} for n in (1, 2)
    ]
    result = trips_station_history(
        spark, write_tables(tmp_path, bike_trips=trips, stations=stations)
    )
    assert_same_rows(
        result, [(n, None, 19.0, -99.0, 1, None, 19.0, -99.0, 2) for n in range(1_000)]
    )
    assert max_partition_size(result) <= 100
