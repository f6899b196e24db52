"""Gradient-boosted regression trees, as one model per series or one MLlib model over all series.

MLlib runs several Spark jobs per level of every tree, which suits a few trees on very large datasets. An hourly
series has 8,760 rows a year regardless of event volume and needs about a thousand trees, so each series is fitted
within a single task. The caller chooses the learner; each behaves the same way at any data size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, explode, inline, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from spokewise.kernels.trees import (
    BoostingParams,
    Tree,
    predict_tree,
    fit_boosted_trees,
)
from spokewise.operators.joins import lookup
from spokewise.runtime import (
    materialize,
    partition_count_for,
    repartition_for_compute,
    task_count,
)

SCORED_ROWS_PER_TASK = 50_000
MIN_POOLED_GAIN = 0.01

TREE_SCHEMA = """
    n_rows long, tree_no long,
    feature array<long>, threshold array<double>, left array<long>, value array<double>, gain array<double>
"""


@dataclass(frozen=True)
class SeriesTrees:
    """One model per ``by`` group.

    ``trees`` is a regular DataFrame with one row per group and tree, including the training row count ``n_rows``.
    """

    trees: DataFrame
    by: Sequence[str]
    features: Sequence[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add or replace ``prediction`` using the model for each row's group; null if the group has no model."""
        rows = rows.drop("prediction")
        features = self.features
        input_cols = [*self.by, *self.features]
        distinct_inputs = materialize(rows.select(*input_cols).distinct())
        n_blocks = _count_required_partitions(
            distinct_inputs, self.by, SCORED_ROWS_PER_TASK
        )

        def predict_block(inputs: pa.Table, trees: pa.Table) -> pa.Table:
            inputs, trees = inputs.select(input_cols)[
                : len(inputs) if len(trees) else 0
            ], trees.sort_by("tree_no")
            matrix = _to_feature_matrix(inputs, features)
            tree_arrays = zip(*(trees[name].to_numpy() for name in Tree._fields))
            total = sum(
                (predict_tree(Tree(*tree), matrix) for tree in tree_arrays),
                np.zeros(len(inputs)),
            )
            return inputs.append_column("prediction", pa.array(total))

        block_key = [*self.by, "block"]
        salted_inputs = repartition_for_compute(
            distinct_inputs.withColumn("block", pmod(F.hash(*features), lit(n_blocks))),
            *block_key,
        )
        # Fresh column ids disambiguate the two sides of the cogroup when the model was fitted on the same table.
        replicated_trees = repartition_for_compute(
            self.trees.toDF(*self.trees.columns).withColumn(
                "block", _explode_range(n_blocks)
            ),
            *block_key,
        )
        cogrouped = salted_inputs.groupBy(*block_key).cogroup(
            replicated_trees.groupBy(*block_key)
        )
        predictions = materialize(
            cogrouped.applyInArrow(
                predict_block, _build_schema(distinct_inputs, "prediction double")
            )
        )
        return lookup(rows, predictions, input_cols).select(*rows.columns, "prediction")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared-error reduction; all 0 if there are no splits."""
        splits = self.trees.select(inline(arrays_zip("feature", "gain")))
        gains = dict(splits.groupBy("feature").agg(F.sum("gain")).collect())
        total = sum(gains.values()) or 1.0
        return {
            name: gains.get(index, 0.0) / total
            for index, name in enumerate(self.features)
        }


@dataclass(frozen=True)
class PooledTrees:
    """One MLlib model for all rows."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add or replace the ``prediction`` column."""
        return self.pipeline.transform(rows.drop("prediction")).drop("_features")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared-error reduction; all 0 if there are no splits."""
        assembler, gbt_model = self.pipeline.stages
        return dict(
            zip(
                assembler.getInputCols(),
                gbt_model.featureImportances.toArray().tolist(),
            )
        )


TreeModel = SeriesTrees | PooledTrees


def fit_series(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    is_validation: Column,
    params: BoostingParams,
) -> SeriesTrees:
    """Fit one model per ``by`` group.

    Features must not be null. A group's validation rows determine its number of trees, and the model is then
    refitted on all of the group's rows.
    """
    projected = materialize(
        rows.select(*by, *features, target, is_validation.alias("_held_out"))
    )
    schema = _build_schema(projected.select(*by), TREE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(series: pa.Table) -> pa.Table:
        series = series.sort_by([(name, "ascending") for name in (*features, target)])
        labels = series[target].to_numpy().astype(float)
        trees = fit_boosted_trees(
            _to_feature_matrix(series, features),
            labels,
            series["_held_out"].to_numpy(),
            params,
        )
        metadata = {key: [series[key][0]] * len(trees) for key in by} | {
            "n_rows": [len(series)] * len(trees)
        }
        return pa.table(
            {
                **metadata,
                "tree_no": range(len(trees)),
                **dict(zip(Tree._fields, zip(*trees))),
            },
            arrow_schema,
        )

    # With only a few series, hash partitioning would often assign several to the same task.
    partitioned = (
        projected.repartitionByRange(task_count(rows.sparkSession), *by)
        if by
        else projected
    )
    return SeriesTrees(
        partitioned.groupBy(*by).applyInArrow(fit_group, schema), by, features
    )


def fit_pooled(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    is_validation: Column,
    params: BoostingParams,
) -> PooledTrees:
    """Fit one model across the cluster.

    MLlib's early stopping has no patience setting. It stops at the first tree whose relative improvement in
    validation error is below ``MIN_POOLED_GAIN``, and the model is then refitted on all rows with that many trees.
    If the training or validation split is empty, all rows are used for both.
    """
    # Rebalance first, because MLlib caches all partitions and scans them for every level of every tree.
    # These rows compress so well that, beyond one partition per core, partitions must be sized by row count.
    spark = rows.sparkSession
    projected = rows.select(*features, target, is_validation.alias("_held_out"))
    n_partitions = partition_count_for(spark, projected.count())
    is_large = n_partitions > spark.sparkContext.defaultParallelism
    partitioned = (
        projected.repartition(n_partitions)
        if is_large
        else projected.hint("rebalance", *features)
    )
    training_df = materialize(partitioned.sortWithinPartitions(*features, target))

    def fit_pipeline(
        df: DataFrame, n_trees: int, **early_stopping_params: object
    ) -> PipelineModel:
        tree_params = {
            "maxIter": n_trees,
            "maxDepth": params.max_depth,
            "minInstancesPerNode": params.min_leaf_rows,
        }
        regressor = GBTRegressor(
            featuresCol="_features",
            labelCol=target,
            stepSize=params.learning_rate,
            seed=0,
            **tree_params,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
        return Pipeline(
            stages=[assembler, regressor.setParams(**early_stopping_params)]
        ).fit(df)

    tuning_df = training_df
    if training_df.select("_held_out").distinct().count() < 2:
        tuning_df = training_df.withColumn("_held_out", explode(lit([False, True])))
    tuned_model = fit_pipeline(
        tuning_df,
        params.max_trees,
        validationIndicatorCol="_held_out",
        validationTol=MIN_POOLED_GAIN,
    )
    return PooledTrees(fit_pipeline(training_df, tuned_model.stages[-1].getNumTrees))


def _count_required_partitions(
    rows: DataFrame, by: Sequence[str], rows_per_partition: int
) -> int:
    """Return the number of partitions needed for the largest group."""
    (max_group_size,) = rows.groupBy(*by).count().agg(F.max("count")).first()
    return math.ceil((max_group_size or 1) / rows_per_partition)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _build_schema(keys: DataFrame, extra_ddl: str) -> StructType:
    return StructType(
        [
            *(StructField(field.name, field.dataType) for field in keys.schema),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def _to_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in features]).astype(float)
