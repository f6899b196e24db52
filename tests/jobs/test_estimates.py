"""Tests that approximate and randomized jobs stay within their documented bounds of the exact result."""

import math

import pytest

from spokewise.kernels.f_distribution import f_upper_tail
from spokewise.plans import quality, trips
from tests.tables import fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write multi-file trip data with a hub, heavy-hitter routes, and route and bike cardinality far above sketch capacity."""
    folder = tmp_path_factory.mktemp("busy")
    spark.range(300_000, numPartitions=6).selectExpr(
        "id AS trip_id",
        "pmod(xxhash64(id), 90000) AS bike_id",
        "if(id % 3 = 0, 1L, pmod(xxhash64(id, 1), 300)) AS origin_id",
        "if(id % 3 = 0, bigint(exp(pmod(xxhash64(id, 2), 8000) / 1000)), pmod(xxhash64(id, 2), 5000)) AS dest_id",
        "timestamp_ntz'2023-01-01' + INTERVAL 1 SECOND * id AS started_at",
        "started_at + INTERVAL 1 SECOND * exp(pmod(xxhash64(id, 3), 9000) / 1000) AS ended_at",
        "ended_at AS uploaded_at",
        "element_at(array('F', 'M', 'O'), int(id % 3) + 1) AS rider_gender",
        "30D AS rider_age",
    ).write.parquet(str(folder / "bike_trips.parquet"))
    return write_tables(folder)


@pytest.fixture(params=["busy_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_bikes_and_destinations(spark, data_dir):
    query = """
        SELECT origin_id, count(*), count(DISTINCT bike_id), count(DISTINCT dest_id)
        FROM bike_trips WHERE origin_id IS NOT NULL GROUP BY origin_id ORDER BY origin_id
    """
    actual = sorted(trips.approx_station_distinct_bikes(spark, data_dir).collect())
    for estimate, exact in zip(actual, fetch_sql_rows(data_dir, query), strict=True):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.03
        )


def test_top_routes(spark, data_dir):
    query = "SELECT origin_id, dest_id, count(*) FROM bike_trips GROUP BY ALL"
    exact_counts = {
        (origin, dest): n
        for origin, dest, n in fetch_sql_rows(data_dir, query)
        if None not in (origin, dest)
    }
    total = sum(exact_counts.values())
    actual = trips.approx_top_routes(spark, data_dir).collect()
    assert {route for route, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[:2] for row in actual
    }
    for origin, dest, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[origin, dest] >= 0.0005 * total
        assert abs(estimate - exact_counts[origin, dest]) <= 0.00025 * total


def test_duration_quartiles(spark, data_dir):
    query = """
        SELECT hour(started_at), list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1000000))
        FROM bike_trips WHERE started_at <= ended_at GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(trips.approx_trip_duration_box(spark, data_dir).collect())
    for stats, (hour, durations) in zip(
        actual, fetch_sql_rows(data_dir, query), strict=True
    ):
        assert (stats.hour, stats.n, stats.min_s, stats.max_s) == (
            hour,
            len(durations),
            durations[0],
            durations[-1],
        )
        for quantile, value in (
            (0.25, stats.q1_s),
            (0.5, stats.median_s),
            (0.75, stats.q3_s),
        ):
            lower_index = math.floor((quantile - 0.001) * stats.n) - 1
            upper_index = math.ceil((quantile + 0.001) * stats.n)
            assert (
                durations[max(lower_index, 0)]
                <= value
                <= durations[min(upper_index, stats.n - 1)]
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_duration_anova(spark, request, folder):
    query = """
        WITH timed AS (
            SELECT DISTINCT trip_id, rider_gender AS g, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS x
            FROM bike_trips WHERE started_at <= ended_at AND rider_gender IS NOT NULL
        )
        SELECT count(*), count(DISTINCT g), sum(pow(own - overall, 2)), sum(pow(x - own, 2))
        FROM (SELECT *, avg(x) OVER (PARTITION BY g) AS own, avg(x) OVER () AS overall FROM timed)
    """
    data_dir = request.getfixturevalue(folder)
    ((n, n_groups, ss_between, ss_within),) = fetch_sql_rows(data_dir, query)
    degrees_of_freedom = n_groups - 1, n - n_groups
    f_value = (ss_between / degrees_of_freedom[0]) / (ss_within / degrees_of_freedom[1])
    expected = (
        n,
        n_groups,
        *degrees_of_freedom,
        f_value,
        f_upper_tail(f_value, *degrees_of_freedom),
    )
    assert tuple(trips.trips_duration_anova(spark, data_dir).first()) == pytest.approx(
        expected
    )


def test_scatter_frame_preserves_observed_values_and_imputes_missing_below_range(
    spark, awkward_dir
):
    segments = fetch_sql_rows(
        awkward_dir,
        "SELECT id_tramo, a_licita, long_km FROM bikeways ORDER BY id_tramo",
    )
    points = sorted(quality.missing_scatter_frame(spark, awkward_dir).collect())
    for point, (segment_id, year, km) in zip(points, segments, strict=True):
        x_na = year is None
        y_na = km is None or math.isnan(km)
        assert (point.id_tramo, point.x_na, point.y_na, point.nullity) == (
            segment_id,
            x_na,
            y_na,
            x_na or y_na,
        )
        # Finite years range from -10 to 2019, and finite lengths from -30 to 80.
        assert -1.5 <= (point.x + 9) / 2029 < -0.75 if x_na else point.x == year
        assert -1.5 <= (point.y + 27) / 110 < -0.75 if y_na else point.y == km


def test_sorted_columns_match_audit_rank_order(spark, sample_dir):
    audit_df = quality.missing_values_audit(spark, sample_dir)
    audit_rows = audit_df.filter("table_name = 'bikeways'").orderBy("rank_no").collect()
    actual_df = quality.missing_sorted_columns(spark, sample_dir)
    assert (
        actual_df.columns == [row.variable for row in audit_rows]
        and actual_df.count() == audit_rows[0].n_cases
    )
