"""Test that merges produce the same target table regardless of arrival order or batching."""

from pyspark.sql.functions import col

from spokewise import catalog
from spokewise.plans.accidents.corrections import AccidentCases
from spokewise.plans.stations import station_flows_monthly_merge
from spokewise.plans.stations.feed import StationRegistry
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace
from tests.stops import stopping_at
from tests.tables import assert_matches_sql, assert_same_rows, fetch_sql_rows

EXPECTED_SQL = catalog.get_expected_sql()


def test_corrections_upsert_handles_reordering_overlaps_duplicates_and_interruption(
    spark, awkward_dir, tmp_path
):
    reports = read_table(spark, awkward_dir, "cyclist_accidents")
    cases = AccidentCases(Workspace(spark, tmp_path))
    newer_df = reports.filter("id > 400")
    older_df = reports.filter("id < 700")
    cases.merge(newer_df, "late")
    snapshot = cases.read().collect()
    with stopping_at(f"{tmp_path}/interim/accident_cases/v000002"):
        cases.merge(older_df, "early")
    assert_same_rows(cases.read(), snapshot)
    cases.merge(newer_df, "late, under another name")
    assert_same_rows(cases.read(), snapshot)
    cases.merge(older_df.union(older_df), "early")

    result = cases.read()
    summary = result.select(
        "id",
        "no_folio",
        "first_id",
        "versions",
        "fecha_even",
        "alcaldia",
        "prioridad",
        "lesiones",
    )
    assert_matches_sql(
        summary, awkward_dir, EXPECTED_SQL["accidents_corrections_upsert"]
    )
    assert_same_rows(
        result.select(reports.columns), reports.join(result, "id", "left_semi")
    )


def test_monthly_flows_resume_from_first_unmerged_batch(spark, awkward_dir, tmp_path):
    table = "processed/station_flows_monthly"
    with stopping_at(f"{tmp_path}/{table}/v000002"):
        station_flows_monthly_merge(spark, awkward_dir, tmp_path)
    for _ in range(2):
        flows = station_flows_monthly_merge(spark, awkward_dir, tmp_path)
        assert_matches_sql(
            flows, awkward_dir, EXPECTED_SQL["station_flows_monthly_merge"]
        )
        assert [
            version.number for version in Workspace(spark, tmp_path).versions(table)
        ] == [4, 3, 1]


def test_stale_document_does_not_overwrite_newer_registry_record(
    spark, awkward_dir, tmp_path
):
    stations = read_table(spark, awkward_dir, "stations")
    feed = read_table(spark, awkward_dir, "station_feed")

    def open_registry() -> StationRegistry:
        return StationRegistry(Workspace(spark, tmp_path), stations)

    with stopping_at("station_register/v000002"):
        open_registry().merge(feed)
    assert (
        open_registry().read().filter(col("fetch_id").isNull()).count()
        == stations.count()
    )
    for predicate in ("fetch_id < 95", "fetch_id >= 95", "fetch_id >= 90"):
        open_registry().merge(feed.filter(predicate))
    expected = fetch_sql_rows(awkward_dir, EXPECTED_SQL["station_register_upsert"])
    assert_same_rows(open_registry().read(), [row[:-1] for row in expected])
