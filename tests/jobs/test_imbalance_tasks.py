"""Test that the daily station imbalance job keeps partition sizes bounded as trip volume grows."""

from datetime import datetime, timedelta

import pytest

from spokewise import runtime
from spokewise.plans.stations import flows
from tests.partitions import max_partition_size
from tests.tables import assert_same_rows, write_tables


@pytest.mark.parametrize("hub_events", [10, 10_000], ids=["hubs", "no hubs"])
def test_daily_imbalance_is_computed_in_bounded_partitions(
    spark, tmp_path, monkeypatch, hub_events
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(flows, "HUB_EVENTS", hub_events)
    times = [datetime(2021, 1, 1, 12) + timedelta(days=n) for n in range(1_000)]
    trips = [
        {"trip_id": n, "origin_id": 1, "dest_id": 2, "started_at": t, "ended_at": t}
        for n, t in enumerate(times)
    ]
    stations = [{"station_id": 1, "capacity": 0}, {"station_id": 2, "capacity": 1}]
    result = flows.station_daily_imbalance(
        spark, write_tables(tmp_path, bike_trips=trips, stations=stations)
    )
    expected = [
        row
        for t in times
        for row in ((1, t.date(), 1, 0, 1, True), (2, t.date(), 0, 1, 1, False))
    ]
    assert_same_rows(result, expected)
    assert max_partition_size(result) <= 200
