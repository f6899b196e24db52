"""Test that job results are unchanged when lowered thresholds force the skew-handling code paths."""

import pytest

from spokewise import catalog
from spokewise.operators import joins, ordering
from spokewise.plans.stations import flows
from spokewise.plans.trips import relocations
from spokewise.sources import incremental
from tests.tables import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "bikeways_length_outliers",
        "missing_spans",
        "station_daily_imbalance",
        "station_flows_monthly_merge",
        "trips_bike_relocations",
        "trips_load",
        "trips_station_sankey",
    ],
)
def test_results_do_not_depend_on_skew_thresholds(
    spark, awkward_dir, monkeypatch, many_partitions, name
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.2)
    monkeypatch.setattr(ordering, "CROWDED_BLOCK_ROWS", 100)
    monkeypatch.setattr(incremental, "SMALL_TABLE_ROWS", 20)
    monkeypatch.setattr(incremental, "FEW_BUCKETS", 1)
    monkeypatch.setattr(flows, "HUB_EVENTS", 300)
    monkeypatch.setattr(relocations, "MAX_BIKE_TRIPS", 290)
    assert_matches_sql(
        catalog.get_jobs()[name](spark, awkward_dir),
        awkward_dir,
        catalog.get_expected_sql()[name],
    )
