"""Test the scans and shuffles in the jobs' physical plans."""

import re

import pytest

from spokewise import catalog
from spokewise.operators import joins
from tests.plans import watching_plans

JOBS = catalog.get_jobs()


def explain_job(spark, data_dir: str, name: str, capsys) -> str:
    JOBS[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("accidents_injury_classes", {"lesiones"}),
        ("accidents_per_trip_by_hour", {"fecha_even", "hora", "trip_id", "started_at"}),
        ("approx_top_routes", {"origin_id", "dest_id"}),
        ("missing_spans", {"trip_id", "rider_age"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, capsys, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explain_job(spark, small_dir, name, capsys)
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_coordinate_filter_is_pushed_down(spark, small_dir, capsys):
    (filters,) = re.findall(
        "PushedFilters: .*",
        explain_job(spark, small_dir, "accidents_nearest_station", capsys),
    )
    assert "LessThanOrEqual(coordena_1,90.0)" in filters


@pytest.mark.parametrize(
    "name",
    [
        "accidents_borough_location_check",
        "accidents_nearest_station",
        "missing_bind_shadow",
        "missing_scatter_frame",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, capsys, name):
    assert not re.search(r"\bExchange\b", explain_job(spark, small_dir, name, capsys))


@pytest.mark.parametrize(
    ("name", "widths"),
    [
        ("trips_load", [2, 9]),
        ("trips_borough_flows", [3]),
        ("trips_distance_describe", [3]),
    ],
)
def test_non_broadcast_registry_adds_at_most_one_pruned_trip_scan(
    spark, small_dir, monkeypatch, name, widths
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plans = []
    with watching_plans(spark, plans.append):
        JOBS[name](spark, small_dir).collect()
    scans = re.findall(r"FileScan parquet \[([^]]*origin_id[^]]*)\]", "".join(plans))
    assert [
        columns.count("#") for columns in scans if "copies" not in columns
    ] == widths
