"""Read raw tables and validate their schemas."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.schemas import column_types


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a raw table or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table: a Parquet file or directory named after the table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in schema order, or raise an error listing every mismatch."""
    expected_types = column_types(table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and validate it against its declared schema."""
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def read_unvalidated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the raw data directory without schema validation."""
    return spark.read.parquet(table_path(data_dir, table))
