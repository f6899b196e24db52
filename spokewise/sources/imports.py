"""Ingest source files in their published formats into raw Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_replace,
    regexp_substr,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
)

from spokewise.functions.calendar import from_epoch_seconds
from spokewise.functions.values import as_column
from spokewise.sources.geojson import read_features
from spokewise.sources.schemas import column_types
from spokewise.sources.tables import SchemaMismatchError, enforce_schema, table_path


def import_table(spark: SparkSession, table: str, source: str, data_dir: str) -> None:
    """Create a raw table in ``data_dir`` from a file or directory. An existing table is never overwritten.

    ``boroughs`` is read from GeoJSON, ``station_feed`` from JSON documents, ``borough_reports`` from whole
    report files, and every other table from CSV.
    """
    readers = {
        "boroughs": read_boroughs,
        "station_feed": read_station_documents,
        "borough_reports": read_report_files,
    }
    df = (
        readers[table](spark, source)
        if table in readers
        else read_csv_table(spark, source, table)
    )
    enforce_schema(df, table).write.parquet(table_path(data_dir, table))


def read_csv_table(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Read a raw table from CSV files with a common header, ignoring header case and extra columns.

    Types are declared, not inferred, so that a code such as ``064`` keeps its leading zero. A value that cannot
    be cast to its column type fails the read. ``options``, such as ``encoding``, are passed to Spark's CSV reader.
    """
    return read_csv_columns(spark, path, column_types(table), **options)


def read_csv_columns(
    spark: SparkSession, path: str, schema: Mapping[str, str], **options: str
) -> DataFrame:
    """Read CSV files like :func:`read_csv_table`, given a mapping of lowercase column names to types."""
    csv_options = {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
        **options,
    }
    raw_df = spark.read.options(**csv_options).csv(str(path))
    headers = {name.lower(): name for name in raw_df.columns}
    if missing_cols := [name for name in schema if name not in headers]:
        raise SchemaMismatchError(f"{path}: the header lacks {', '.join(missing_cols)}")
    return raw_df.select(
        *(
            _parse_as_type(as_column(headers[name]), dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def read_boroughs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``boroughs`` from a GeoJSON feature collection. Codes may be numbers or padded strings."""
    features = read_features(spark, path, "nomgeo: string, cvegeo: string")
    return features.withColumn("cvegeo", _parse_as_type(col("cvegeo"), "int"))


def read_station_documents(
    spark: SparkSession, path: str, region_id: int = 0
) -> DataFrame:
    """Read ``station_feed`` from saved JSON documents, using each file's modification time as ``fetched_at``."""
    return _read_whole_files(spark, path).select(
        col("file_id").alias("fetch_id"),
        lit(region_id).cast("long").alias("region_id"),
        from_epoch_seconds(unix_seconds("modificationTime")).alias("fetched_at"),
        "body",
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``borough_reports`` from report files, extracting the year from the file name if present."""
    year = regexp_substr(
        substring_index("path", "/", -1), lit(r"(?<!\d)(19|20)\d\d(?!\d)")
    )
    return _read_whole_files(spark, path).select(
        col("file_id").alias("report_id"), year.cast("int").alias("report_year"), "body"
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    return files.withColumns(
        {"file_id": xxhash64("path"), "body": col("content").cast("string")}
    )


def _parse_as_type(text: Column, dtype: str) -> Column:
    """Parse a string column as ``dtype``, failing on invalid values. Integers may end in ``.0``; arrays are JSON."""
    if dtype == "string":
        return text
    if dtype.startswith("array"):
        value = from_json(text, dtype)
    else:
        value = (
            regexp_replace(text, r"\.0*$", "") if dtype in ("int", "bigint") else text
        ).try_cast(dtype)
    return when(
        text.isNotNull(),
        coalesce(value, raise_error(concat(lit(f"not a valid {dtype}: "), text))),
    )
