"""Training, persistence and inference for hourly demand models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, when, xxhash64
from pyspark.sql.types import StructType

from spokewise.functions.values import deterministic_uniform
from spokewise.kernels.trees import BoostingParams
from spokewise.operators.boosting import PooledTrees, SeriesTrees, TreeModel, fit_series
from spokewise.operators.series import TIME_COLUMN
from spokewise.plans.demand.series import with_calendar_features
from spokewise.sources.workspace import Workspace

# Calendar features used as model inputs.
FEATURES = ["dayofyear", "hour", "dayofweek", "quarter", "month", "year"]

HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 42
MLLIB_FORMAT = "mllib"


def is_held_out() -> Column:
    """Flag a deterministic 10% of days as holdout. Whole days are sampled because their hours are correlated."""
    return (
        deterministic_uniform(HOLDOUT_SEED, col(TIME_COLUMN).cast("date"))
        < HOLDOUT_FRACTION
    )


def fit_demand(
    series: DataFrame, params: BoostingParams, by: Sequence[str] = ()
) -> SeriesTrees:
    """Fit one model per series, over its full time range, to predict ``events`` from calendar features only."""
    return fit_series(
        with_calendar_features(series), by, FEATURES, "events", is_held_out(), params
    )


def load_or_fit_model(
    workspace: Workspace, name: str, series: DataFrame, params: BoostingParams
) -> TreeModel:
    """Load the saved model if its training data and hyperparameters match; otherwise fit and save a new one."""
    n_hours, checksum = series.agg(
        count("*"), bit_xor(xxhash64(TIME_COLUMN, "events"))
    ).first()
    fingerprint = f"one model by {params} on {n_hours} hours with checksum {checksum}"
    version = workspace.current(name)
    if version and version.notes.get("origin") == fingerprint:
        return load_model(workspace, name)
    return save_model(workspace, name, fit_demand(series, params), fingerprint)


def predict_demand(series: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``prediction`` for each hour, clipped at zero. It is null for a series without a model."""
    series = series.drop("prediction")
    prediction = when(col("prediction") < 0, 0.0).otherwise(col("prediction"))
    return model.predict(with_calendar_features(series)).select(
        *series.columns, prediction.alias("prediction")
    )


def predict_weekly_mean(
    series: DataFrame, history: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Predict the historical mean for the same weekday and hour. Rows with no matching history are dropped."""
    join_keys = [*by, "dayofweek", "hour"]
    means = (
        with_calendar_features(history)
        .groupBy(join_keys)
        .agg(avg("events").alias("prediction"))
    )
    return (
        with_calendar_features(series)
        .join(means, join_keys)
        .select(*series.columns, "prediction")
    )


def save_model(
    workspace: Workspace, name: str, model: TreeModel, fingerprint: str | None = None
) -> TreeModel:
    """Save a model, replacing any previous version, and return the reloaded model."""
    if isinstance(model, PooledTrees):
        workspace.publish(name, model.pipeline.save, MLLIB_FORMAT, StructType())
    else:
        metadata = {"by": model.by, "features": model.features, "origin": fingerprint}
        workspace.write(model.trees, name, notes=metadata)
    return load_model(workspace, name)


def load_model(workspace: Workspace, name: str) -> TreeModel:
    """Load the latest model saved under ``name``."""
    version = workspace.require(name)
    if version.file_format == MLLIB_FORMAT:
        return PooledTrees(PipelineModel.load(version.path))
    if version.notes.get("n_members", 1) > 1:
        raise ValueError(
            f"{name} holds several partial models, whose trees do not add up; fit it again"
        )
    return SeriesTrees(
        workspace.scan(version), version.notes["by"], version.notes["features"]
    )
