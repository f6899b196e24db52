"""Tests for reading raw tables, imported files and station feed documents. The malformed inputs are synthetic."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from spokewise.plans.road import borough_reports_load
from spokewise.sources.imports import import_table, read_csv_table
from spokewise.sources.station_feed import flatten_feed
from spokewise.sources.tables import SchemaMismatchError, enforce_schema, read_table
from tests.tables import assert_same_rows, create_df

STATION_HEADER = "\ufeffSTATION_ID,note,Short_Name,station_name,region_id,lon,lat,capacity,rental_methods\n"


def import_and_read_table(spark, base_dir, table_name: str, files: dict[str, str]):
    (base_dir / "in").mkdir()
    for filename, text in files.items():
        (base_dir / "in" / filename).write_text(text, "utf-8")
        os.utime(base_dir / "in" / filename, (86_400, 86_400))
    import_table(spark, table_name, str(base_dir / "in"), str(base_dir / "raw"))
    return read_table(spark, str(base_dir / "raw"), table_name)


def test_schema_mismatch_error_lists_every_invalid_column(spark):
    with pytest.raises(
        SchemaMismatchError,
        match="code should be string but is int; label_text .* absent",
    ):
        enforce_schema(
            create_df(spark, "field_name string, code int", []), "code_labels"
        )


def test_enforce_schema_ignores_extra_columns_and_column_order(spark):
    df = create_df(
        spark, "note int, label_text string, code string, field_name string", []
    )
    assert enforce_schema(df, "code_labels").columns == [
        "field_name",
        "code",
        "label_text",
    ]


def test_csv_is_read_with_declared_types(spark, tmp_path):
    lines = '1,x,064,"Plaza, ""Sur""",2,-99.1,19.4,27.0,"[""KEY""]"\n2,,,,,,,,\n'
    stations_df = import_and_read_table(
        spark, tmp_path, "stations", {"stations.csv": STATION_HEADER + lines}
    )
    assert_same_rows(
        stations_df,
        [(1, "064", 'Plaza, "Sur"', 2, 19.4, -99.1, 27, ["KEY"]), (2, *[None] * 7)],
    )
    with pytest.raises(PySparkException, match="already exists"):
        import_table(spark, "stations", str(tmp_path / "in"), str(tmp_path / "raw"))


def test_csv_with_invalid_value_or_missing_column_is_rejected(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(STATION_HEADER + "1,,,,,,,27.5,\n", "utf-8")
    with pytest.raises(Exception, match="not a valid int: 27.5"):
        read_csv_table(spark, tmp_path / "bad.csv", "stations").collect()
    with pytest.raises(SchemaMismatchError, match="old_id"):
        read_csv_table(spark, tmp_path / "bad.csv", "stations_old")


def test_boroughs_are_imported_from_geojson_feature_collection(spark, tmp_path):
    geometry = {
        "type": "Polygon",
        "coordinates": [
            [[-99.123456789012, 19], [-99, 19], [-99, 20], [-99.123456789012, 19]]
        ],
    }
    feature = {
        "type": "Feature",
        "properties": {"nomgeo": "Éste", "cvegeo": "09002", "other": 1},
        "geometry": geometry,
    }
    geojson = json.dumps({"type": "FeatureCollection", "features": [feature]}, indent=1)
    (borough,) = import_and_read_table(
        spark, tmp_path, "boroughs", {"boroughs.geojson": geojson}
    ).collect()
    assert (borough.nomgeo, borough.cvegeo, json.loads(borough.geometry_json)) == (
        "Éste",
        9002,
        geometry,
    )


def test_each_feed_file_is_imported_as_separate_fetch(spark, tmp_path):
    document = json.dumps(
        {"last_updated": 5, "data": {"stations": [{"station_id": "1"}]}}, indent=1
    )
    feed_df = flatten_feed(
        import_and_read_table(
            spark, tmp_path, "station_feed", {"a.json": document, "b.json": document}
        )
    )
    assert feed_df.select("fetch_id").distinct().count() == 2
    assert_same_rows(
        feed_df.select("fetched_at", "station_id"), [(datetime(1970, 1, 2), "1")] * 2
    )


def test_report_year_is_parsed_from_filename(spark, tmp_path):
    import_and_read_table(
        spark,
        tmp_path,
        "borough_reports",
        {"totals_2021.csv": 'a,b\nOeste,"1,918"', "84.csv": "a,b\nTOTAL,7"},
    )
    lines_df = borough_reports_load(spark, str(tmp_path / "raw")).select(
        "report_year", "accidents"
    )
    assert_same_rows(lines_df, [(2021, 1918), (None, 7)])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    entries = [
        {
            "lat": {"x": [1]},
            "rental_methods": "KEY",
            "rental_uris": [1],
            "capacity": 2.5,
            "lon": 3,
            "station_id": "1",
        },
        [{"station_id": "nested"}],
        {
            "lat": "NaN",
            "capacity": True,
            "rental_uris": {"android": "a"},
            "lon": "4",
            "station_id": 2,
        },
    ]
    body = json.dumps({"last_updated": [], "data": {"stations": entries}})
    feed_df = flatten_feed(
        create_df(
            spark,
            "fetch_id long, fetched_at timestamp_ntz, body string",
            [(1, None, body)],
        )
    )
    result_df = feed_df.dropna(subset=["entry_no"]).select(
        "entry_no", "station_id", "lat", "lon", "capacity", "android_uri"
    )
    assert_same_rows(
        result_df, [(1, "1", None, 3.0, None, None), (3, "2", None, None, None, "a")]
    )
