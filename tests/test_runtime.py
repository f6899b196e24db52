"""Tests for the shared checkpoint directory, bounded collects and parallel execution."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from spokewise import runtime


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf=conf
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(5))
    checkpoint_path = (
        materialized_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in checkpoint_path


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({runtime.CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(mock_cluster_session({}))


def test_collect_at_most(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3)) == 3
    assert runtime.collect_at_most(spark.range(4), 3) is None


def test_parallel_steps_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]
