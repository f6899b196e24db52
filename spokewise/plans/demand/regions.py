"""Forecasts of hourly departures for every service region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from spokewise.functions.values import null_to_zero
from spokewise.kernels.trees import BoostingParams
from spokewise.operators.boosting import fit_pooled
from spokewise.operators.joins import lookup
from spokewise.operators.series import hourly_series, rmse
from spokewise.plans.demand.model import (
    FEATURES,
    fit_demand,
    is_held_out,
    predict_demand,
    save_model,
)
from spokewise.plans.demand.series import JANUARY_SPLIT, with_calendar_features
from spokewise.runtime import materialize
from spokewise.sources.tables import read_table
from spokewise.sources.workspace import Workspace

# Upper bound only: early stopping on validation error ends both fits well before this.
MAX_TREES = 1_000


def hourly_demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per ``region_id`` and ``fecha_hora``, as gapless series of equal length."""
    origins = read_table(spark, data_dir, "stations").select(
        col("station_id").alias("origin_id"), "region_id"
    )
    trips = lookup(
        read_table(spark, data_dir, "bike_trips"),
        origins.dropna(),
        ["origin_id"],
        "inner",
    )
    return hourly_series(trips, "trip_id", "started_at", ["region_id"])


def region_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Forecast January's hourly departures with one model per service region, trained in parallel.

    Training stops after ten trees without improvement on the validation days, or at ``max_trees``.
    Writes ``processed/region_demand_forecast`` and each region's RMSE to ``reports/region_demand_forecast_rmse``.
    """
    demand = hourly_demand_by_region(spark, data_dir)
    params = BoostingParams(max_trees, max_depth=3, learning_rate=0.2, patience=10)
    model = fit_demand(JANUARY_SPLIT.train(demand), params, ["region_id"])
    predictions = predict_demand(JANUARY_SPLIT.test(demand), model).withColumn(
        "prediction", null_to_zero("prediction")
    )
    return _save_forecast(
        predictions, Workspace(spark, out_dir), "region_demand_forecast"
    )


def region_demand_pooled_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Forecast all regions with one MLlib model, so low-volume regions share the seasonality of high-volume ones.

    Each region is encoded as its mean demand in the training set. Training stops when validation error
    stops improving, or at ``max_trees``. Saves ``models/region_demand`` and writes
    ``processed/region_pooled_forecast`` and ``reports/region_pooled_forecast_rmse``.
    """
    workspace = Workspace(spark, out_dir)
    demand = hourly_demand_by_region(spark, data_dir)
    region_means = materialize(
        JANUARY_SPLIT.train(demand)
        .groupBy("region_id")
        .agg(avg("events").alias("level"))
    )
    if region_means.isEmpty():
        predictions = JANUARY_SPLIT.test(demand).withColumn("prediction", lit(0.0))
    else:
        demand = lookup(demand, region_means, ["region_id"])
        train_df = with_calendar_features(JANUARY_SPLIT.train(demand))
        params = BoostingParams(max_trees, max_depth=5, learning_rate=0.3, patience=1)
        fitted_model = fit_pooled(
            train_df, [*FEATURES, "level"], "events", is_held_out(), params
        )
        model = save_model(workspace, "models/region_demand", fitted_model)
        predictions = predict_demand(JANUARY_SPLIT.test(demand), model).drop("level")
    return _save_forecast(predictions, workspace, "region_pooled_forecast")


def _save_forecast(
    predictions: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    stored = workspace.write(predictions, f"processed/{name}")
    workspace.write(
        stored.groupBy("region_id").agg(rmse().alias("rmse")), f"reports/{name}_rmse"
    )
    return stored
