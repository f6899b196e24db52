"""Test the outputs that jobs write in addition to the DataFrame they return."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnan

from spokewise.plans import (
    accidents,
    bikeways,
    demand,
    quality,
    road,
    stations,
    study,
    survey,
    trips,
)
from spokewise.plans.trips import load
from spokewise.sources.schemas import column_types
from spokewise.sources.tables import SchemaMismatchError
from spokewise.sources.workspace import Workspace
from tests import awkward
from tests.stops import stopping_at
from tests.tables import assert_same_rows, fetch_sql_rows, write_rows, write_tables


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "out")


def test_accidents_load_is_lossless_and_strict_failure_preserves_outputs(
    spark, awkward_dir, out
):
    for _ in range(2):
        accidents.accidents_clean_load(spark, awkward_dir, out.root)
    with pytest.raises(Exception, match="unlisted borough"):
        accidents.accidents_clean_load(spark, awkward_dir, out.root, strict=True)
    clean_df = out.read("interim/accidents")
    quarantined_df = out.read("quarantine/accidents")
    assert set(column_types("cyclist_accidents")) < set(clean_df.columns)
    assert clean_df.count() + quarantined_df.count() == len(awkward.cyclist_accidents())
    reasons = {
        None: "no borough",
        "oeste": "unlisted borough",
        "OESTE ": "unlisted borough",
    }
    assert dict(quarantined_df.select("alcaldia", "reason").collect()) == reasons


def test_map_layers_include_geometry(spark, awkward_dir, out):
    geometries = {row["nomgeo"]: row["geometry_json"] for row in awkward.boroughs()}
    for job in (accidents.accidents_borough_map, bikeways.bikeways_borough_map):
        job(spark, awkward_dir, out.root)
        assert (
            dict(
                out.read(f"processed/{job.__name__}")
                .select("borough", "geometry_json")
                .collect()
            )
            == geometries
        )


def test_point_layer_is_written_as_geojson(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, cyclist_accidents=[{"id": 1, "coordenada": -99.5, "coordena_1": 19.5}]
    )
    accidents.accidents_geojson_layer(spark, data_dir, out.root)
    (file,) = Path(out.require("processed/accident_features").path).glob("part-*.json")
    point = {"type": "Point", "coordinates": [-99.5, 19.5]}
    assert json.loads(file.read_text()) == {
        "type": "Feature",
        "geometry": point,
        "properties": {"id": 1},
    }


def test_rejected_report_lines_are_quarantined_with_line_numbers(
    spark, awkward_dir, out
):
    road.borough_reports_load(spark, awkward_dir, out.root)
    rejected = [
        (1, 2, "Oeste,1,918"),
        (1, 7, "Source: made up"),
        (5, 3, " "),
        (5, 4, "Oeste,2,"),
    ]
    assert_same_rows(out.read("quarantine/borough_report_lines"), rejected)
    assert out.read("interim/borough_totals").select(
        "borough"
    ).distinct().collect() == [("TOTAL",)]
    assert out.read("interim/borough_accidents").filter("borough = 'TOTAL'").isEmpty()


@pytest.mark.parametrize(
    ("job", "report", "table", "field"),
    [
        (road.road_incidents_decode, "road_unlisted_codes", "road_incidents", "mes"),
        (survey.survey_clean_load, "survey_unlisted_codes", "cyclist_survey", "p17"),
    ],
)
def test_unmapped_codes_are_reported_with_counts(
    spark, awkward_dir, out, job, report, table, field
):
    job(spark, awkward_dir, out.root)
    expected_sql = f"""
        SELECT '{field}', CAST({field} AS VARCHAR) AS given, count(*) FROM {table}
        WHERE given NOT IN (SELECT code FROM code_labels WHERE field_name = '{field}') GROUP BY given
    """
    result = out.read(f"reports/{report}").filter(col("field_name") == field)
    assert_same_rows(result, fetch_sql_rows(awkward_dir, expected_sql))


def test_pivoted_tables_match_long_format_results(spark, small_dir, out):
    def melt(table: str):
        wide_df = out.read(f"processed/{table}")
        # A column gets a trailing underscore if its category differs from another in case only.
        return [
            (row.borough, name.rstrip("_"), row[name])
            for row in wide_df.collect()
            for name in wide_df.columns[2:]
        ]

    report = bikeways.bikeways_borough_report(spark, small_dir, out.root)
    for breakdown, name in {
        "estado": "bikeways_by_status",
        "tipo_ic": "bikeways_by_kind",
    }.items():
        assert_same_rows(
            report.filter(report.breakdown == breakdown)[
                ["borough", "category", "segments"]
            ],
            melt(name),
        )
    assert_same_rows(
        bikeways.bikeways_length_matrix(spark, small_dir, out.root),
        melt("bikeway_km_matrix"),
    )
    counts = fetch_sql_rows(
        small_dir,
        "SELECT tipo_ic, count(*) FROM bikeways WHERE tipo_ic IS NOT NULL GROUP BY tipo_ic",
    )
    assert_same_rows(out.read("processed/bikeway_kinds"), counts)


def test_wide_shadow_matrix_preserves_source_column_order(spark, awkward_dir, out):
    quality.missing_shadow_matrix(spark, awkward_dir, out.root)
    indicator_columns = [
        f"{name}_NA"
        for name in column_types("bikeways")
        if name not in ("id_tramo", "vialidad")
    ]
    assert out.read("processed/bikeways_shadow").columns == [
        "id_tramo",
        *indicator_columns,
    ]


def test_sankey_nodes_match_link_endpoints(spark, awkward_dir, out):
    links = survey.survey_borough_sankey(spark, awkward_dir, out.root).collect()
    endpoints = {
        (row[f"{side}_node"], row[side], side)
        for row in links
        for side in ("source", "target")
    }
    assert_same_rows(out.read("processed/borough_flow_nodes"), endpoints)


def test_unrated_motives_are_reported_as_a_shortfall(spark, tmp_path, out):
    responses = [{"f1": 1, "p14_1": 1, "p14_2": 7}, {"f1": 2, "p14_1": 9, "p14_2": 2}]
    survey.survey_motives_matrix(
        spark, write_tables(tmp_path, cyclist_survey=responses), out.root
    )
    shortfall = out.read("reports/survey_motive_shortfall").select(
        "question", "shortfall"
    )
    assert dict(shortfall.collect()) == {"p14_1": 0, "p14_2": 1, "p14_3": 2, "p14_4": 2}


def test_feed_load_quarantines_malformed_documents_and_reports_placeholders(
    spark, awkward_dir, out
):
    stations.station_feed_load(spark, awkward_dir, out.root)
    quarantined_ids = {
        row.fetch_id for row in out.read("quarantine/station_documents").collect()
    }
    assert quarantined_ids == {92, 91, 88, 87, 86, 85, 84, 83, 82}
    assert_same_rows(
        out.read("reports/station_placeholders"),
        [(99, 1, "3"), (96, 3, "3"), (90, 2, "4")],
    )


def test_flows_are_exported_to_csv_and_unregistered_ids_are_reported(
    spark, awkward_dir, out
):
    stations.station_flows(spark, awkward_dir, out.root)
    demand.demand_hourly_series(spark, awkward_dir, out.root)
    for name, header in {
        "station_flows_csv": "station_id,short_name,",
        "hourly_demand_csv": "fecha_hora,",
    }.items():
        assert (
            next(Path(out.require(f"processed/{name}").path).glob("*.csv"))
            .read_text()
            .startswith(header)
        )
    assert [
        row.station_id for row in out.read("reports/unregistered_stations").collect()
    ] == [999]


def test_map_centre_is_mean_of_valid_station_coordinates(spark, tmp_path, out):
    station_rows = [
        {"station_id": n, "lat": 19.0 + n, "lon": lon}
        for n, lon in enumerate([-99.0, -98.0, 0.0])
    ]
    layer = stations.station_demand_heat_map(
        spark, write_tables(tmp_path, stations=station_rows), out.root
    )
    assert out.read("reports/map_centre").collect() == [(19.5, -98.5)]
    assert [row.intensity for row in layer.collect()] == [None, None]


def test_trips_are_written_once_and_partitioned_by_month_after_interruption(
    spark, awkward_dir, out
):
    with stopping_at("checked_trips/v000001"):
        trips.trips_load(spark, awkward_dir, out.root)
    result = trips.trips_load(spark, awkward_dir, out.root)
    valid_df = out.read("interim/checked_trips").filter("status = 'ok'")
    assert_same_rows(
        valid_df.select("trip_id"), result.filter("status = 'ok'").select("trip_id")
    )
    assert valid_df.filter(isnan("rider_age")).isEmpty()
    rejected_df = result.filter("status != 'ok'")
    assert_same_rows(
        out.read("quarantine/trips").select(rejected_df.columns), rejected_df
    )
    months = {
        folder.name[-6:]
        for folder in Path(out.require("interim/checked_trips").path).glob(
            "status=ok/*"
        )
    }
    assert months == {"202301", "202303", "202311", "202312", "202401"}


def test_load_fails_reconciliation_when_rows_are_dropped(
    spark, awkward_dir, monkeypatch
):
    original_as_trips = load.as_trips
    monkeypatch.setattr(
        load,
        "as_trips",
        lambda uploads: original_as_trips(uploads).filter("trip_id != 600"),
    )
    with pytest.raises(load.UnbalancedLoadError):
        trips.trips_load(spark, awkward_dir)


def test_refresh_rebuilds_only_incomplete_or_stale_outputs(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "raw", **awkward.build_tables())

    def get_versions() -> dict[str, int]:
        return {
            row.output_name: out.require(f"{row.layer}/{row.output_name}").number
            for row in manifest
        }

    with stopping_at("interim/trips/v000001"):
        study.study_refresh(spark, data_dir, out.root)
    assert out.current("manifest") is None
    manifest = study.study_refresh(spark, data_dir, out.root).collect()
    assert {name for name, version in get_versions().items() if version > 1} == {
        "trips"
    }
    assert_same_rows(study.study_refresh(spark, data_dir, out.root), manifest)
    assert "Sí" in {row.p17 for row in out.read("interim/survey").collect()}

    write_rows(tmp_path / "raw/stations.parquet", "stations", awkward.stations()[:3])
    study.study_refresh(spark, data_dir, out.root)
    assert {name for name, version in get_versions().items() if version > 1} == {
        "trips",
        "stations",
        "station_flows",
    }


def test_refresh_writes_nothing_on_input_schema_mismatch(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "raw")
    write_rows(tmp_path / "raw/bikeways.parquet", "stations", [])
    with pytest.raises(SchemaMismatchError, match="bikeways"):
        study.study_refresh(spark, data_dir, out.root)
    assert not Path(out.root).exists()
