"""Rebuild the study's interim and processed tables from the raw tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spokewise.functions.geo import has_valid_coordinates
from spokewise.operators.codebook import CodeBook
from spokewise.operators.series import hourly_series
from spokewise.plans.accidents.load import clean_accidents
from spokewise.plans.inputs import count_events_per_station
from spokewise.plans.stations.flows import rank_station_flows
from spokewise.plans.survey.load import CODED_COLUMNS, label_questionnaires
from spokewise.runtime import run_in_parallel
from spokewise.sources.files import FileSystemClient
from spokewise.sources.tables import read_table, table_path
from spokewise.sources.workspace import Workspace

MANIFEST = "manifest"


class OutputTable(NamedTuple):
    """An output table definition. ``build`` is called with ``inputs``, which are raw tables or upstream outputs."""

    table: str
    source: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]


def _build_accidents(accidents: DataFrame, code_labels: DataFrame) -> DataFrame:
    return clean_accidents(accidents, code_labels).dropna(subset=["borough"])


def _build_questionnaires(forms: DataFrame, code_labels: DataFrame) -> DataFrame:
    return label_questionnaires(forms, CodeBook(code_labels, CODED_COLUMNS))


def _build_station_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    return rank_station_flows(count_events_per_station(trips), stations)


def _build_hourly_demand(trips: DataFrame) -> DataFrame:
    return hourly_series(trips, "trip_id", "started_at")


# Outputs within a stage are built in parallel.
STAGES = [
    [
        OutputTable(
            "interim/accidents",
            "cyclist_accidents",
            ["cyclist_accidents", "code_labels"],
            _build_accidents,
        ),
        OutputTable(
            "interim/survey",
            "cyclist_survey",
            ["cyclist_survey", "code_labels"],
            _build_questionnaires,
        ),
        OutputTable(
            "interim/bikeways", "bikeways", ["bikeways"], lambda segments: segments
        ),
        OutputTable(
            "interim/stations",
            "stations",
            ["stations"],
            lambda stations: stations.filter(has_valid_coordinates()),
        ),
        OutputTable(
            "interim/trips",
            "bike_trips",
            ["bike_trips"],
            lambda raw_trips: raw_trips.distinct(),
        ),
        # Counting ids is cheapest in ingestion order, which only the raw table preserves.
        OutputTable(
            "processed/hourly_demand",
            "bike_trips",
            ["bike_trips"],
            _build_hourly_demand,
        ),
    ],
    [
        OutputTable(
            "processed/station_flows",
            "bike_trips",
            ["interim/trips", "stations"],
            _build_station_flows,
        )
    ],
]
RAW_TABLES = [
    "cyclist_accidents",
    "code_labels",
    "cyclist_survey",
    "bikeways",
    "stations",
    "bike_trips",
]


def study_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the study's interim and processed tables, and return a manifest of their row counts.

    All inputs are validated before anything is written. Completed outputs with unchanged input fingerprints are
    skipped, so an interrupted run can resume. The manifest is written last.
    """
    workspace = Workspace(spark, out_dir)
    raw_fs = FileSystemClient(spark, str(data_dir))
    tables = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    fingerprints = {
        name: raw_fs.fingerprint(table_path(data_dir, name)) for name in RAW_TABLES
    }

    def refresh_output(output: OutputTable) -> DataFrame:
        lineage = {"built_from": [fingerprints[name] for name in output.inputs]}
        existing_version = workspace.current(output.table)
        if existing_version is None or existing_version.notes != lineage:
            workspace.write(
                output.build(*(tables[name] for name in output.inputs)),
                output.table,
                notes=lineage,
            )
        version = workspace.require(output.table)
        tables[output.table] = workspace.scan(version)
        fingerprints[output.table] = version.number
        return _build_manifest_entry(
            output, tables[output.source], tables[output.table]
        )

    entries = [
        entry
        for stage in STAGES
        for entry in run_in_parallel(
            spark, *(partial(refresh_output, out) for out in stage)
        )
    ]
    return workspace.write(reduce(DataFrame.union, entries), MANIFEST)


def _build_manifest_entry(
    output: OutputTable, source: DataFrame, written: DataFrame
) -> DataFrame:
    layer, name = output.table.split("/")
    return written.agg(
        lit(name).alias("output_name"),
        lit(layer).alias("layer"),
        lit(source.count()).cast("long").alias("source_rows"),
        count("*").alias("written_rows"),
    )
