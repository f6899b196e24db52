"""Test that streams resume after an interruption and that results do not depend on micro-batch boundaries."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from spokewise import catalog
from spokewise.sources.workspace import Workspace
from spokewise.streaming.base import HistoryChangedError
from spokewise.streaming.stations import StationChangeStream
from spokewise.streaming.trips import HourlyDemandStream, MissingValueStream
from tests import awkward
from tests.tables import assert_matches_sql, assert_same_rows, write_rows, write_tables

JOBS = catalog.get_jobs()
STATEMENTS = catalog.get_expected_sql()


def count_committed_batches(root: Path) -> int:
    return len(list(root.glob("streams/*/checkpoint/commits/[0-9]*")))


def test_completed_backfill_is_idempotent_and_rejects_changed_history(spark, tmp_path):
    reports = awkward.cyclist_accidents()
    data_dir = write_tables(tmp_path / "raw", cyclist_accidents=reports[:50])
    job = JOBS["stream_accident_hot_cells"]
    assert_same_rows(
        job(spark, data_dir, tmp_path / "out").collect(),
        job(spark, data_dir, tmp_path / "out"),
    )
    write_tables(tmp_path / "raw", cyclist_accidents=reports)
    with pytest.raises(HistoryChangedError):
        job(spark, data_dir, tmp_path / "out")


def test_running_stream_drops_arbitrarily_late_duplicates_without_state_store(
    spark, tmp_path
):
    start = datetime(2023, 3, 12, 2)

    def make_trip(trip_id: int, day_offset: int, hours_to_upload: int = 1) -> dict:
        started = start + timedelta(days=day_offset)
        return {
            "trip_id": trip_id,
            "started_at": started,
            "uploaded_at": started + timedelta(hours=hours_to_upload),
        }

    first = make_trip(1, 0)
    late = make_trip(2, 0, hours_to_upload=25)
    second = make_trip(3, 30)
    third = make_trip(4, 30, 24)
    stream = HourlyDemandStream(Workspace(spark, tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = stream.start(landing_dir, processingTime="0 seconds")
    try:
        for batch_id, uploads in enumerate(
            [[first, first, late], [second, late], [first, second, third, late]]
        ):
            write_rows(tmp_path / "draft.parquet", "bike_trips", uploads)
            (tmp_path / "draft.parquet").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
        state_operators = query.lastProgress.stateOperators
    finally:
        query.stop()
    assert_same_rows(stream.result(), [(start, 1), (start + timedelta(days=30), 2)])
    assert [row.trip_id for row in stream.late_trips.read().collect()] == [2]
    assert not state_operators


def test_far_future_upload_timestamp_does_not_drop_subsequent_trips(spark, tmp_path):
    start = datetime(2023, 5, 1, 8)
    stream = HourlyDemandStream(Workspace(spark, tmp_path / "out"))
    for trip_id, uploaded_at in enumerate([datetime(2099, 1, 1), start, start]):
        trip = {"trip_id": trip_id, "started_at": start, "uploaded_at": uploaded_at}
        write_rows(tmp_path / f"landing/{trip_id}.parquet", "bike_trips", [trip])
        stream.drain(tmp_path / "landing")
    assert stream.result().collect() == [(start, 2)]
    assert [row.trip_id for row in stream.late_trips.read().collect()] == [0]


def test_uploads_at_or_before_unix_epoch_are_counted(spark, tmp_path):
    start = datetime(2023, 5, 1, 8)
    timestamps = [datetime(1970, 1, 1), datetime(1969, 1, 1), start]
    trips = [
        {"trip_id": trip_id, "started_at": start, "uploaded_at": ts}
        for trip_id, ts in enumerate(timestamps)
    ]
    assert JOBS["stream_hourly_demand"](
        spark, write_tables(tmp_path, bike_trips=trips * 2)
    ).collect() == [(start, 3)]


def test_single_batch_station_stream_matches_sql_and_quarantines_malformed_documents(
    spark, awkward_dir, tmp_path
):
    write_rows(tmp_path / "landing/all.parquet", "station_feed", awkward.station_feed())
    stream = StationChangeStream(Workspace(spark, tmp_path / "out"))
    stream.drain(tmp_path / "landing")
    assert_matches_sql(
        stream.result(), awkward_dir, STATEMENTS["stream_station_changes"]
    )
    assert stream.unreadable.read().count() == 9


def test_stream_sets_state_partitions_without_changing_session_config(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    JOBS["stream_missing_monitor"](spark, small_dir, tmp_path)
    assert (
        len(list(tmp_path.glob("streams/*/checkpoint/state/0/[0-9]*")))
        == MissingValueStream.partitions
    )
    assert spark.conf.getAll == original_conf
