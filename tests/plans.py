"""Test helpers for inspecting a job's intermediate physical plans, which its returned DataFrame no longer exposes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plan: str) -> None:
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ], "the plan has a step that does not scale"


@contextmanager
def watching_plans(spark: SparkSession, look: Callable[[str], None]) -> Iterator[None]:
    """Call ``look`` with the physical plan of every DataFrame checkpointed, written or collected within the context."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            look(physical_plan(self._df if isinstance(self, DataFrameWriter) else self))
            return action(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", wrap_action(DataFrameWriter.save))
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield
