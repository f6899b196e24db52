"""Tests for the command-line interface."""

import pytest

from spokewise import catalog, cli
from spokewise.sources.workspace import Workspace


def test_every_job_has_a_command_with_help():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in catalog.get_jobs().items()
    )


def test_every_sql_file_belongs_to_a_job():
    assert set(catalog.get_expected_sql()) <= set(catalog.get_jobs())


def test_job_applies_options_and_writes_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "bikeways_length_histogram",
            "--data",
            small_dir,
            "--out",
            str(tmp_path),
            "--bins",
            "4",
        ]
    )
    assert "km_from" in capsys.readouterr().out
    assert (
        Workspace(spark, tmp_path).read("reports/bikeways_length_histogram").count()
        == 4
    )


def test_parses_list_options_and_flags():
    parse = cli.build_parser().parse_args
    assert parse(
        ["missing_patterns", "--data", "raw", "--columns", "p1", "p3"]
    ).columns == ["p1", "p3"]
    assert parse(
        ["accidents_clean_load", "--data", "raw", "--strict", "--conf", "a=b=c"]
    ).conf == [("a", "b=c")]
    with pytest.raises(SystemExit):
        parse(["trips_load", "--data", "raw", "--conf", "no value"])


def test_import_creates_a_raw_table(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(
        "field_name,code,label_text\nid_dia,01,First\n"
    )
    cli.main(
        [
            "import",
            "code_labels",
            str(tmp_path / "labels.csv"),
            "--data",
            str(tmp_path / "raw"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "raw/code_labels.parquet")).collect() == [
        ("id_dia", "01", "First")
    ]
