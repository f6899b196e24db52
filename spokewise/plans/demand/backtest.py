"""Multi-month backtest of the demand model, since a single test month can over- or understate accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit

from spokewise.functions.calendar import month_start
from spokewise.operators.series import TIME_COLUMN, rmse
from spokewise.plans.demand.forecast import SHALLOW_TREES
from spokewise.plans.demand.model import fit_demand, predict_demand, predict_weekly_mean
from spokewise.plans.demand.series import hourly_demand
from spokewise.runtime import materialize


def demand_forecast_backtest(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Run an expanding-window backtest over the last ``months`` months against the weekly mean baseline.

    The per-month models are fitted in parallel. ``baseline_rmse`` is the error of the mean per weekday and
    hour. Errors are null for a month with no training data.
    """
    series = materialize(hourly_demand(spark, data_dir))
    (last_month,) = series.agg(F.max(month_start(TIME_COLUMN))).first()
    folds = series.withColumn(
        "months_back", explode(lit(list(range(months))))
    ).withColumn(
        "test_month", add_months(lit(last_month).cast("date"), -col("months_back"))
    )
    train_df = folds.filter(month_start(TIME_COLUMN) < col("test_month"))
    test_df = folds.filter(month_start(TIME_COLUMN) == col("test_month"))

    model_preds = predict_demand(
        test_df, fit_demand(train_df, SHALLOW_TREES, ["months_back"])
    )
    baseline_preds = predict_weekly_mean(test_df, train_df, ["months_back"])
    model_errors = model_preds.groupBy("test_month").agg(
        count("*").alias("n_hours"), rmse().alias("model_rmse")
    )
    return model_errors.join(
        baseline_preds.groupBy("test_month").agg(rmse().alias("baseline_rmse")),
        "test_month",
        "left",
    )
