"""Tests for Workspace reads and atomic table overwrites."""

from datetime import datetime

import pytest

from spokewise.sources.workspace import Workspace
from tests.stops import stopping_at
from tests.tables import assert_same_rows, create_df


def test_overwrite_is_visible_to_existing_readers(spark, tmp_path):
    reader = Workspace(spark, tmp_path / "not/yet/there")
    for row_count in (3, 5):
        Workspace(spark, reader.root).write(spark.range(row_count), "processed/t")
        assert reader.read("processed/t").count() == row_count


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with stopping_at("t/v000001"):
        workspace.write(spark.range(1), "t")
    with pytest.raises(FileNotFoundError):
        workspace.read("t")
    workspace.write(spark.range(2), "t")
    with stopping_at("t/v000003"):
        workspace.write(spark.range(3), "t")
    assert Workspace(spark, tmp_path).read("t").count() == 2


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "064",
        "",
        None,
        " x ",
        'a "b", c',
        "\\N",
        "\\",
        "#1",
        "line\nbreak",
        "line\r\nbreak",
        "Ñ",
    ]
    numbers = [0.1 + 0.2, float("nan"), float("-inf"), None]
    rows = [
        (text, number, datetime(2023, 3, 12, 2, 30, 0, 123_456))
        for text in texts
        for number in numbers
    ]
    df = create_df(spark, "text string, number double, time timestamp_ntz", rows)
    assert_same_rows(Workspace(spark, tmp_path).write(df, "t", file_format="csv"), rows)


def test_partitioned_write_preserves_column_order_and_types(spark, tmp_path):
    df = create_df(spark, "code string, n int", [("007", 1), (None, 2)])
    assert_same_rows(
        Workspace(spark, tmp_path).write(df, "t", partition_by=["code"]), df
    )


def test_root_defaults_to_configured_output_dir(spark, tmp_path):
    spark.conf.set("spark.spokewise.output.dir", str(tmp_path))
    try:
        assert Workspace(spark).root == str(tmp_path)
    finally:
        spark.conf.unset("spark.spokewise.output.dir")
