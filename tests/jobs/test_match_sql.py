"""Compare every job that can be expressed in plain SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise import catalog
from spokewise.runtime import materialize
from spokewise.sources.workspace import Workspace
from tests.plans import assert_scalable, physical_plan, watching_plans
from tests.tables import assert_matches_sql

EXPECTED_SQL = catalog.get_expected_sql()


def compare(spark, data_dir: str, name: str) -> None:
    result = catalog.get_jobs()[name](spark, data_dir)
    assert_matches_sql(result, data_dir, EXPECTED_SQL[name])
    assert_scalable(physical_plan(result))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future for each selected comparison. They run concurrently because each leaves most cores idle."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with watching_plans(spark, assert_scalable), ThreadPoolExecutor(6) as pool:
        return {
            (case["folder"], case["name"]): pool.submit(
                compare, spark, request.getfixturevalue(case["folder"]), case["name"]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda result: result.filter("id > 1"),
        lambda result: result.union(result.filter("id = 1")),
        lambda result: result.withColumn("x", result.x + 0.1),
        lambda result: result.withColumn("id", result.id.cast("int")),
    ],
    ids=["lost row", "doubled row", "wrong value", "wrong type"],
)
def test_comparison_detects_incorrect_result(spark, small_dir, spoil):
    result = catalog.get_jobs()["accidents_web_mercator"](spark, small_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spoil(result), small_dir, EXPECTED_SQL["accidents_web_mercator"]
        )


def test_cross_join_is_detected_upstream_of_write_or_checkpoint(spark, tmp_path):
    pairs = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    for action in (
        materialize,
        lambda df: Workspace(spark, tmp_path).write(df, "pairs"),
    ):
        with watching_plans(spark, assert_scalable), pytest.raises(
            AssertionError, match="does not scale"
        ):
            action(pairs)
