"""Tests for boosted trees: splits against exhaustive search, early stopping, and holdout accuracy of both learners."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokewise import runtime
from spokewise.kernels.trees import BoostingParams, predict_tree, fit_boosted_trees
from spokewise.operators import boosting
from tests.partitions import max_partition_size

RNG = np.random.default_rng(0)
FEATURES = RNG.integers(0, 9, (300, 3)).astype(float)
EMPTY_HOLDOUT_MASK = np.zeros(300, dtype=bool)


def fit_exhaustive_tree(
    features: np.ndarray, target: np.ndarray, depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its fitted values."""
    split_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    split_masks = [
        left for left in split_masks if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    fitted = np.full(len(target), target.mean())
    if depth and split_masks:
        left = min(
            split_masks,
            key=lambda left: target[left].var() * left.sum()
            + target[~left].var() * (~left).sum(),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_exhaustive_tree(
                features[mask], target[mask], depth - 1, min_leaf_rows
            )
    return fitted


@pytest.mark.parametrize("depth", [1, 3, 30])
def test_boosting_matches_exhaustive_search(depth):
    target = FEATURES[:, 0] * FEATURES[:, 2] + np.random.default_rng(1).normal(size=300)
    expected = np.full(300, target.mean())
    for _ in range(4):
        expected += 0.3 * fit_exhaustive_tree(
            FEATURES, target - expected, depth, min_leaf_rows=5
        )
    trees = fit_boosted_trees(
        FEATURES,
        target,
        EMPTY_HOLDOUT_MASK,
        BoostingParams(4, depth, 0.3, patience=4, min_leaf_rows=5),
    )
    np.testing.assert_allclose(
        sum(predict_tree(tree, FEATURES) for tree in trees), expected
    )


def test_fitting_noise_triggers_early_stopping():
    noise = np.random.default_rng(2).normal(size=300)
    assert (
        len(
            fit_boosted_trees(
                FEATURES,
                noise,
                np.arange(300) < 100,
                BoostingParams(1_000, 5, 0.3, patience=20),
            )
        )
        < 20
    )


@pytest.mark.parametrize(
    "by", [["g"], [], None], ids=["two series", "one series", "pooled"]
)
def test_series_and_pooled_models_predict_unseen_rows(spark, monkeypatch, by):
    monkeypatch.setattr(boosting, "SCORED_ROWS_PER_TASK", 10)
    df = spark.range(1_000, numPartitions=2).selectExpr(
        "id", "id % 2 AS g", "id % 5 AS x", "id % 7 AS idle"
    )
    df = df.withColumn("y", when(col("x") > 2, 10 + 5 * col("g")).otherwise(0))
    train_df = df.filter("id < 900")
    fit_args = ("y", col("id") < 90, BoostingParams(8, 2, 0.6, 8))
    if by is not None:
        model = boosting.fit_series(
            train_df,
            by,
            [name for name in ("idle", "x", "g") if name not in by],
            *fit_args,
        )
    else:
        model = boosting.fit_pooled(train_df, ["idle", "x", "g"], *fit_args)
    scored_df = model.predict(
        df.filter("id >= 900").withColumn("prediction", lit(-1.0))
    )
    assert scored_df.columns == [*df.columns, "prediction"]
    assert scored_df.agg(F.max(F.abs(col("y") - col("prediction")))).first()[0] < 0.1
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1) and importances["x"] > 0.8


def test_prediction_is_null_for_series_without_model(spark):
    df = spark.range(100).selectExpr("id % 2 AS g", "id AS x", "3 AS y")
    fit_args = ["g"], ["x"], "y", lit(True), BoostingParams(5, 2, 0.5, 5)
    model = boosting.fit_series(df.filter("g = 0"), *fit_args)
    assert dict(model.predict(df).select("g", "prediction").distinct().collect()) == {
        0: 3.0,
        1: None,
    }
    assert model.importances() == {"x": 0.0}


def test_fit_pooled_reads_all_rows_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    train_dfs = []
    original_fit = boosting.Pipeline.fit
    monkeypatch.setattr(
        boosting.Pipeline,
        "fit",
        lambda pipeline, df: train_dfs.append(df) or original_fit(pipeline, df),
    )
    n_rows = 300 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id", "id % 2 AS x", "id % 2 * 10 AS y"
    )
    model = boosting.fit_pooled(
        df, ["x"], "y", col("id") < 90, BoostingParams(2, 1, 0.5, 1)
    )
    assert [
        (train_df.count(), max_partition_size(train_df) <= 110)
        for train_df in train_dfs
    ] == [(n_rows, True)] * 2
    assert dict(model.predict(df).select("x", "prediction").distinct().collect()) == {
        0: 0.0,
        1: 10.0,
    }
