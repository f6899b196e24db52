"""Registry of jobs and the reference SQL that defines their expected results."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from spokewise import streaming
from spokewise.plans import (
    accidents,
    bikeways,
    demand,
    quality,
    road,
    stations,
    study,
    survey,
    trips,
)

JOB_MODULES = [
    accidents,
    road,
    bikeways,
    survey,
    stations,
    trips,
    demand,
    quality,
    study,
    streaming,
]


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by all job modules, keyed by name."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def get_expected_sql() -> dict[str, str]:
    """Return each job's reference DuckDB query, which reads from views named after the raw tables."""
    sql_files = [
        file for module in JOB_MODULES for file in (files(module) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(sql_files, key=str)
    }
