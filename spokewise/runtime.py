"""Spark runtime helpers for session setup, checkpointing, partitioning and bounded collects."""

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# This many narrow rows use about 100 MB in a task that sorts, groups or caches them.
ROWS_PER_TASK = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile longer methods, which makes scans of the 40-column tables several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("spokewise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and SHUFFLE_PARTITIONS_KEY not in spark.conf.getAll
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which every executor can access.

    Only a local session falls back to a temporary directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="spokewise-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each DataFrame created in this context as soon as it has been executed.

    Otherwise they remain until the driver runs garbage collection, and accumulate across chained checkpoints.
    DataFrames that are executed more than once must be created outside this context.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Return all rows of ``df``, or ``None`` if it has more than ``limit``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Select literals, or a generator over them, without a source table or a Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that is compute-intensive relative to its input size.

    Adaptive query execution coalesces partitions by size, which would leave such a step with very few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def task_count(spark: SparkSession) -> int:
    """Return the default parallelism or the shuffle partition count, whichever is larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def partition_count_for(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and limits partitions to about ``ROWS_PER_TASK`` rows.

    Adaptive query execution sizes partitions by compressed bytes, so one task can get millions of narrow rows.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def has_oversized_partitions(materialized_df: DataFrame, n_rows: int) -> bool:
    """Return whether a materialized DataFrame averages more than ``ROWS_PER_TASK`` rows per partition."""
    return n_rows > ROWS_PER_TASK * materialized_df.rdd.getNumPartitions()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks in one step do not leave executors idle.

    Returns their results in order. If a step fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
