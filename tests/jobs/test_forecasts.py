"""Test demand forecast accuracy on held-out hours."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from spokewise import catalog
from spokewise.kernels.trees import BoostingParams
from spokewise.plans import demand
from spokewise.plans.demand.model import fit_demand, load_model, predict_demand
from spokewise.plans.demand.series import JANUARY_SPLIT, hourly_demand
from spokewise.sources.workspace import Workspace
from tests.tables import assert_same_rows, fetch_sql_rows, write_tables


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def make_commuter_trips(first_day: datetime, days: int, per_peak: int) -> list[dict]:
    """Generate trips from station 1 at 08:00 and 18:00 each day."""
    peaks = [
        first_day + timedelta(days=day, hours=hour)
        for day in range(days)
        for hour in (8, 18)
    ]
    return [
        {
            "trip_id": int(f"{peak:%Y%m%d%H}{rider:03d}"),
            "origin_id": 1,
            "started_at": peak,
            "uploaded_at": peak,
        }
        for peak in peaks
        for rider in range(per_peak)
    ]


@pytest.fixture(scope="module")
def series(sample_dir) -> pd.Series:
    return pd.Series(
        dict(
            fetch_sql_rows(
                sample_dir, catalog.get_expected_sql()["demand_hourly_series"]
            )
        )
    ).sort_index()


@pytest.fixture(scope="module")
def january(spark, sample_dir, tmp_path_factory) -> tuple[pd.DataFrame, Workspace]:
    out = Workspace(spark, tmp_path_factory.mktemp("january"))
    return (
        demand.demand_forecast(spark, sample_dir, out.root)
        .toPandas()
        .set_index("fecha_hora")
        .sort_index(),
        out,
    )


def test_january_forecast_beats_mean_baseline(january, series):
    forecast, _ = january
    test = forecast["2024-01-02":]
    assert forecast.events.tolist() == series.tolist()
    assert forecast.split.tolist() == ["train"] * len(series[:"2023-12-31"]) + [
        "gap"
    ] * 24 + ["test"] * len(test)
    assert (forecast.prediction.notna() == (forecast.split == "test")).all()
    assert forecast.test_rmse.unique().tolist() == [
        pytest.approx(rmse(test.events - test.prediction))
    ]
    assert forecast.test_rmse.iloc[0] < 0.7 * rmse(
        test.events - series[:"2023-12-31"].mean()
    )


def test_saved_model_reproduces_predictions(spark, january):
    out = Workspace(spark, january[1].root)
    stored_df = (
        out.read("processed/demand_forecast")
        .dropna()
        .select("fecha_hora", "prediction")
    )
    assert_same_rows(
        predict_demand(stored_df, load_model(out, "models/demand")), stored_df
    )


def test_daily_errors_match_january_forecast(spark, sample_dir, january, tmp_path):
    test = january[0]["2024-01-02":].assign(
        miss=lambda pdf: (pdf.events - pdf.prediction).abs()
    )
    ranked_days = sorted(
        test.groupby(test.index.date), key=lambda group: -group[1].miss.mean()
    )
    expected = [
        (
            day,
            len(hours),
            int(hours.events.sum()),
            hours.prediction.sum(),
            hours.miss.mean(),
            rmse(hours.miss),
            rank,
        )
        for rank, (day, hours) in enumerate(ranked_days, start=1)
    ]
    assert_same_rows(
        demand.demand_forecast_daily_errors(spark, sample_dir, tmp_path), expected
    )
    worst_days_df = (
        Workspace(spark, tmp_path)
        .read("reports/demand_worst_days")
        .select("test_date", "test_rmse")
    )
    assert_same_rows(
        worst_days_df, [(day, rmse(test.miss)) for day, _ in ranked_days[:10]]
    )


def test_hour_has_highest_feature_importance_in_saved_model(spark, sample_dir, january):
    out = january[1]
    ranked = (
        demand.demand_forecast_importance(spark, sample_dir, out.root)
        .toPandas()
        .sort_values("rank_no")
    )
    assert ranked.feature.iloc[0] == "hour" and ranked.rank_no.tolist() == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert out.require("models/demand").number == 1


def test_retraining_replaces_earlier_predictions(
    spark, sample_dir, january, series, tmp_path
):
    out = Workspace(spark, tmp_path)
    out.write(january[1].read("processed/demand_forecast"), "processed/demand_forecast")
    result = (
        demand.demand_forecast_retrain(spark, sample_dir, out.root)
        .toPandas()
        .set_index("fecha_hora")
        .sort_index()
    )
    assert result.events.tolist() == series["2023-01-02":].tolist()
    assert result.dropna().index.tolist() == series["2023-12-01":].index.tolist()
    assert result.test_rmse.iloc[0] < 0.8 * rmse(
        series["2023-12-01":] - series["2023-01-02":"2023-11-30"].mean()
    )
    stored_df = out.read("processed/demand_forecast")
    assert stored_df.columns == [
        "fecha_hora",
        "events",
        "split",
        "prediction",
    ] and stored_df.count() == len(result)


def test_next_week_forecast_uses_full_history_and_captures_weekly_seasonality(
    spark, sample_dir, series, tmp_path
):
    week = (
        demand.demand_forecast_next_week(spark, sample_dir, tmp_path)
        .toPandas()
        .sort_values("hours_ahead")
    )
    first_trees = (
        Workspace(spark, tmp_path)
        .read("models/demand_full_history")
        .where("tree_no = 0")
        .collect()
    )
    assert [tree.n_rows for tree in first_trees] == [len(series)]
    assert sum(tree.n_rows * tree.value[0] for tree in first_trees) == pytest.approx(
        series.sum()
    )
    assert week.fecha_hora.tolist() == [
        series.index[-1] + timedelta(hours=horizon) for horizon in range(1, 169)
    ]
    means = series.groupby([series.index.dayofweek, series.index.hour]).mean()
    assert (
        np.corrcoef(
            week.prediction,
            [means[hour.dayofweek, hour.hour] for hour in week.fecha_hora],
        )[0, 1]
        > 0.9
    )
    assert (
        week.prediction.min() >= 0
        and 0.7 < week.prediction.mean() / series.mean() < 1.4
    )


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (demand.region_demand_forecast, "reports/region_demand_forecast_rmse"),
        (demand.region_demand_pooled_forecast, "reports/region_pooled_forecast_rmse"),
    ],
)
def test_region_forecasts_beat_mean_baseline(spark, sample_dir, tmp_path, job, report):
    query = """
        SELECT region_id, date_trunc('hour', started_at), count(DISTINCT trip_id)
        FROM bike_trips JOIN stations ON station_id = origin_id
        WHERE region_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
    """
    counts = pd.Series(
        {(hour, region): n for region, hour, n in fetch_sql_rows(sample_dir, query)}
    )
    counts = counts.unstack(fill_value=0).asfreq("h", fill_value=0)
    actuals = counts["2024-01-02":]
    result = (
        job(spark, sample_dir, tmp_path)
        .toPandas()
        .pivot(index="fecha_hora", columns="region_id")
    )
    assert np.array_equal(result.events, actuals) and (result.prediction >= 0).all(
        axis=None
    )
    assert rmse((actuals - result.prediction).stack()) < 0.8 * rmse(
        (actuals - counts[:"2023-12-31"].mean()).stack()
    )
    assert_same_rows(
        Workspace(spark, tmp_path).read(report),
        (actuals - result.prediction).apply(rmse).items(),
    )
    if job is demand.region_demand_pooled_forecast:
        assert (
            1
            < load_model(Workspace(spark, tmp_path), "models/region_demand")
            .pipeline.stages[-1]
            .getNumTrees
            < 100
        )


def test_future_data_does_not_leak_into_training(spark, tmp_path):
    history = make_commuter_trips(datetime(2023, 11, 1), days=61, per_peak=5)
    forecasts = []
    for per_peak in (1, 40):
        trips = history + make_commuter_trips(
            datetime(2024, 1, 1), days=5, per_peak=per_peak
        )
        data_dir = write_tables(tmp_path / str(per_peak), bike_trips=trips)
        forecasts.append(
            demand.demand_forecast(spark, data_dir)
            .select("fecha_hora", "prediction")
            .dropna()
        )
    assert_same_rows(*forecasts)
    assert dict(forecasts[0].collect())[datetime(2024, 1, 3, 8)] == pytest.approx(
        5, abs=0.1
    )


def test_january_forecast_is_robust_to_1970_timestamp_outlier(spark, tmp_path):
    trips = make_commuter_trips(datetime(2023, 1, 1), days=370, per_peak=5)
    outlier = make_commuter_trips(datetime(1970, 1, 1), days=1, per_peak=1)[:1]
    # Use few trees and a high learning rate to keep training on 54 years of hourly data fast.
    params = BoostingParams(max_trees=60, max_depth=3, learning_rate=0.5, patience=10)
    forecasts = []
    for name, rows in (("clean", trips), ("stray", outlier + trips)):
        hourly_df = hourly_demand(spark, write_tables(tmp_path / name, bike_trips=rows))
        scored_df = predict_demand(
            JANUARY_SPLIT.test(hourly_df),
            fit_demand(JANUARY_SPLIT.train(hourly_df), params),
        )
        forecasts.append(dict(scored_df.select("fecha_hora", "prediction").collect()))
    assert [
        forecast[datetime(2024, 1, 3, 8)] for forecast in forecasts
    ] == pytest.approx([5, 5], abs=0.25)
    assert forecasts[1] == pytest.approx(forecasts[0], abs=0.25)


def test_saved_model_is_not_reused_when_training_data_changes(spark, tmp_path):
    for per_peak in (2, 6):
        data_dir = write_tables(
            tmp_path / "raw",
            bike_trips=make_commuter_trips(datetime(2023, 11, 20), 45, per_peak),
        )
        predictions = demand.demand_forecast(spark, data_dir, tmp_path / "out").select(
            "fecha_hora", "prediction"
        )
        assert dict(predictions.collect())[datetime(2024, 1, 3, 8)] == pytest.approx(
            per_peak, abs=0.2
        )


def test_forecast_jobs_handle_empty_training_set(spark, tmp_path):
    trips = make_commuter_trips(datetime(2024, 1, 5), days=2, per_peak=1)
    data_dir = write_tables(
        tmp_path, bike_trips=trips, stations=[{"station_id": 1, "region_id": 7}]
    )
    assert {row[-2:] for row in demand.demand_forecast(spark, data_dir).collect()} == {
        (None, None)
    }
    assert demand.demand_forecast_daily_errors(spark, data_dir).isEmpty()
    ranked = (
        demand.demand_forecast_importance(spark, data_dir).orderBy("rank_no").collect()
    )
    assert {row.importance for row in ranked} == {0} and ranked == sorted(ranked)
    for job in (demand.region_demand_forecast, demand.region_demand_pooled_forecast):
        assert {row.prediction for row in job(spark, data_dir).collect()} == {0}


def test_next_week_forecast_is_empty_without_trips(spark, empty_dir):
    assert demand.demand_forecast_next_week(spark, empty_dir).isEmpty()


def test_backtest_scores_each_month_using_only_prior_data(spark, sample_dir, series):
    months = (
        demand.demand_forecast_backtest(spark, sample_dir, months=3)
        .orderBy("test_month")
        .collect()
    )
    assert [f"{month.test_month:%Y-%m}" for month in months] == [
        "2023-11",
        "2023-12",
        "2024-01",
    ]
    for month in months:
        train, test = (
            series[series.index.date < month.test_month],
            series[f"{month.test_month:%Y-%m}"],
        )
        means = train.groupby([train.index.dayofweek, train.index.hour]).mean()
        baseline_rmse = rmse(
            test - [means[hour.dayofweek, hour.hour] for hour in test.index]
        )
        assert (month.n_hours, month.baseline_rmse) == (
            len(test),
            pytest.approx(baseline_rmse),
        )
        assert month.model_rmse < 0.8 * rmse(test - train.mean())
