"""Citywide hourly demand forecasts using only calendar features.

With ``imported``, a job reads the series previously imported into the output directory instead of the trip data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from spokewise.functions.calendar import to_epoch_hour, from_epoch_hour
from spokewise.kernels.trees import BoostingParams
from spokewise.operators.ordering import with_rank
from spokewise.operators.series import (
    TIME_COLUMN,
    absolute_error,
    daily_errors,
    rmse,
    descending_error_order,
)
from spokewise.plans.demand.model import (
    FEATURES,
    predict_demand,
    predict_weekly_mean,
    load_or_fit_model,
)
from spokewise.plans.demand.series import (
    DECEMBER_SPLIT,
    JANUARY_SPLIT,
    TrainTestSplit,
    load_city_demand,
    hourly_demand,
)
from spokewise.runtime import select_constants, materialize
from spokewise.sources.workspace import Workspace

SHALLOW_TREES = BoostingParams(
    max_trees=1_000, max_depth=3, learning_rate=0.01, patience=50
)
DEEP_TREES = BoostingParams(
    max_trees=10_000, max_depth=30, learning_rate=0.1, patience=500
)

N_WORST_DAYS = 10
FORECAST_HORIZON_HOURS = 168

# The January jobs share this model, so it is fitted only by the first one to run in a given output directory.
JANUARY_MODEL = "models/demand"


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Forecast January 2024 with shallow boosted trees, and return the series with the predictions.

    Saves ``models/demand``, predicts with the reloaded model and writes ``processed/demand_forecast``.
    """
    workspace = Workspace(spark, out_dir)
    return _fit_and_save_forecast(
        load_city_demand(workspace, data_dir, imported),
        JANUARY_SPLIT,
        SHALLOW_TREES,
        workspace,
        JANUARY_MODEL,
    )


def demand_forecast_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Retrain with deep trees on 2023 data through November, and predict from December onwards.

    Saves ``models/demand_deep`` and overwrites ``processed/demand_forecast``, including any earlier predictions.
    """
    workspace = Workspace(spark, out_dir)
    series = load_city_demand(workspace, data_dir, imported).filter(
        DECEMBER_SPLIT.part().isNotNull()
    )
    return _fit_and_save_forecast(
        series, DECEMBER_SPLIT, DEEP_TREES, workspace, "models/demand_deep"
    )


def demand_forecast_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Rank the calendar features by gain-based importance in the January model."""
    workspace = Workspace(spark, out_dir)
    train_df = JANUARY_SPLIT.train(load_city_demand(workspace, data_dir, imported))
    importances = load_or_fit_model(
        workspace, JANUARY_MODEL, train_df, SHALLOW_TREES
    ).importances()
    ranked = [
        struct(
            lit(name).alias("feature"),
            lit(importances[name]).alias("importance"),
            lit(rank).alias("rank_no"),
        )
        for rank, name in enumerate(
            sorted(FEATURES, key=lambda name: (-importances[name], name)), start=1
        )
    ]
    return select_constants(spark, inline(array(*ranked)))


def demand_forecast_daily_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Evaluate the January forecast per day, and rank the days by descending error.

    Writes ``processed/demand_hourly_errors``, and the ten worst days with the overall root mean squared
    error to ``reports/demand_worst_days``.
    """
    workspace = Workspace(spark, out_dir)
    series = load_city_demand(workspace, data_dir, imported)
    model = load_or_fit_model(
        workspace, JANUARY_MODEL, JANUARY_SPLIT.train(series), SHALLOW_TREES
    )
    scored = predict_demand(JANUARY_SPLIT.test(series), model).dropna()
    errors = scored.select(
        TIME_COLUMN, "events", "prediction", absolute_error().alias("abs_error")
    )
    stored = workspace.write(errors, "processed/demand_hourly_errors")
    ranked_days = _rank_days_by_error(stored)
    workspace.write(
        _select_worst_days(ranked_days, stored), "reports/demand_worst_days"
    )
    return ranked_days


def demand_baseline_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean per weekday and hour as a January forecast, and return its ten worst days.

    This is the baseline that a model must outperform.
    """
    series = hourly_demand(spark, data_dir)
    scored = materialize(
        predict_weekly_mean(JANUARY_SPLIT.test(series), JANUARY_SPLIT.train(series))
    )
    return _select_worst_days(_rank_days_by_error(scored), scored)


def demand_forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    imported: bool = False,
) -> DataFrame:
    """Train on the full history and forecast the next 168 hours.

    Saves ``models/demand_full_history`` and predicts with the reloaded model.
    """
    workspace = Workspace(spark, out_dir)
    history = load_city_demand(workspace, data_dir, imported)
    model = load_or_fit_model(
        workspace, "models/demand_full_history", history, SHALLOW_TREES
    )
    future_hours = (
        history.agg(F.max(to_epoch_hour(TIME_COLUMN)).alias("last_hour"))
        .dropna()
        .withColumn(
            "hours_ahead", explode(sequence(lit(1), lit(FORECAST_HORIZON_HOURS)))
        )
        .withColumn(TIME_COLUMN, from_epoch_hour(col("last_hour") + col("hours_ahead")))
    )
    return predict_demand(future_hours, model).select(
        TIME_COLUMN, "hours_ahead", "prediction"
    )


def _fit_and_save_forecast(
    series: DataFrame,
    split: TrainTestSplit,
    params: BoostingParams,
    workspace: Workspace,
    model_name: str,
) -> DataFrame:
    """Load or fit a model, then write the series with its test set predictions."""
    model = load_or_fit_model(workspace, model_name, split.train(series), params)
    predictions = predict_demand(split.test(series), model).select(
        TIME_COLUMN, "prediction"
    )
    labelled = series.select(
        TIME_COLUMN, "events", coalesce(split.part(), lit("gap")).alias("split")
    )
    stored = workspace.write(
        labelled.join(predictions, TIME_COLUMN, "left"), "processed/demand_forecast"
    )
    return stored.withColumn("test_rmse", stored.agg(rmse()).scalar())


def _rank_days_by_error(scored: DataFrame) -> DataFrame:
    ranked_days = with_rank(
        daily_errors(scored), descending_error_order(), name="worst_rank"
    )
    return ranked_days.withColumn("worst_rank", col("worst_rank").cast("int"))


def _select_worst_days(ranked_days: DataFrame, scored: DataFrame) -> DataFrame:
    worst_days = ranked_days.filter(col("worst_rank") <= N_WORST_DAYS)
    overall_rmse = scored.agg(rmse()).scalar().alias("test_rmse")
    return worst_days.select(
        "test_date", "worst_rank", "n_hours", "mean_abs_error", overall_rmse
    )
