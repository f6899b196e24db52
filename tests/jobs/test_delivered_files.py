"""Tests for using pre-aggregated hourly count and station flow files instead of raw trips."""

from datetime import datetime, timedelta

import pytest

from spokewise import cli
from spokewise.plans import demand, stations
from spokewise.sources.hourly_counts import import_series
from spokewise.sources.workspace import Workspace
from tests.tables import assert_same_rows, write_tables


def test_import_sums_hourly_counts_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic malformed lines. The valid lines span a DST transition in the session time zone.
    malformed_lines = [
        "2023-02-30 01:00:00,1",
        "2023-03-12 01:30:00,1",
        "2023-03-12 01:00:00,ND",
        "2023-03-12 01:00:00,1,918",
    ]
    (tmp_path / "in/late").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(
        "\ufeffFecha_Hora,Events\r\n" + "2023-03-12 02:00:00,3\r\n" * 2
    )
    late_lines = [
        "Fecha_Hora,Events",
        '"2023-03-12 04:00:00",7.0',
        "",
        *malformed_lines,
        "2023-03-12 02:00:00,2",
    ]
    (tmp_path / "in/late/b.csv").write_text("\n".join(late_lines))
    expected = [
        (datetime(2023, 3, 12, hour), *counts)
        for hour, counts in {2: (8, 2), 3: (0, 0), 4: (7, 1)}.items()
    ]
    for _ in range(2):
        assert_same_rows(
            import_series(spark, tmp_path / "in", tmp_path / "out"), expected
        )
    assert_same_rows(
        Workspace(spark, tmp_path / "out")
        .read("quarantine/hourly_count_lines")
        .select("line"),
        zip(malformed_lines),
    )


def test_features_and_forecasts_require_only_imported_series(spark, tmp_path):
    hours = [
        datetime(2023, 11, 1) + timedelta(hours=offset) for offset in range(24 * 65)
    ]
    (tmp_path / "counts.csv").write_text(
        "\n".join(["Fecha_Hora,Events", *(f"{ts},{ts.hour // 12}" for ts in hours)])
    )
    cli.main(["import-series", str(tmp_path / "counts.csv"), "--out", str(tmp_path)])
    assert demand.demand_calendar_features(
        spark, "no trips", tmp_path, imported=True
    ).count() == len(hours)
    forecast_df = demand.demand_forecast(spark, "no trips", tmp_path, imported=True)
    assert forecast_df.first().test_rmse == pytest.approx(0, abs=0.01)


def test_use_map_accepts_flow_file_instead_of_raw_trips(spark, tmp_path):
    flows_csv = "name,origin,destination,global_events,lat,lon\nA,20.0,10,30.0,1.0,2.0\nB,5,5,10,3.0,4.0\nC,1,1,2,3.0,0\n"
    (tmp_path / "old.csv").write_text(flows_csv)
    station_rows = [{"station_id": 1, "lat": 1.0, "lon": 2.0}]
    trip = {"trip_id": 1, "origin_id": 1, "dest_id": 9}
    data_dir = write_tables(tmp_path, stations=station_rows, bike_trips=[trip, trip])
    actual_df = stations.station_systems_use_map(
        spark, data_dir, tmp_path / "out", old_flows=str(tmp_path / "old.csv")
    )
    assert_same_rows(
        actual_df,
        [(512, 256, 1, 1, 30, 1, 75.0, 100.0), (1024, 768, 1, 0, 10, 0, 25.0, 0.0)],
    )
    workspace = Workspace(spark, tmp_path / "out")
    assert workspace.read("reports/old_map_centre").collect() == [(2.0, 3.0)]
    assert workspace.read("reports/new_unlisted_stations").collect() == [(9, 0, 1, 1)]
