"""Missing-value analysis of the raw tables. A value is missing if it is null or NaN.

Jobs with a ``table`` parameter accept any table in the raw data directory.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from spokewise.operators import missing
from spokewise.runtime import run_in_parallel
from spokewise.sources.tables import read_unvalidated_table, read_table
from spokewise.sources.workspace import Workspace

AUDITED_TABLES = [
    "bike_trips",
    "bikeways",
    "cyclist_accidents",
    "cyclist_survey",
    "stations",
]
SEQUENCED_TABLES = ["bike_trips", "bikeways", "cyclist_accidents", "stations"]

# Placeholders entered in accident reports when a value is unknown.
ACCIDENT_NULL_SENTINELS = ["SD", "", "0", "99"]


def missing_values_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: list[str] | None = None,
) -> DataFrame:
    """Count missing values per column and rank the columns of each table (default: ``AUDITED_TABLES``).

    Writes ``processed/missing_values_audit``. :func:`missing_sorted_columns` returns a table in the ranked order.
    """
    audit = _summarise_tables(
        spark, data_dir, tables or AUDITED_TABLES, missing.variable_summary
    )
    return Workspace(spark, out_dir).write(audit, "processed/missing_values_audit")


def missing_sorted_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "bikeways",
    most_missing_first: bool = True,
) -> DataFrame:
    """Return a raw table with its columns sorted by missing-value count, descending by default."""
    return missing.sort_columns_by_missingness(
        read_unvalidated_table(spark, data_dir, table), most_missing_first
    )


def missing_totals(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None
) -> DataFrame:
    """Count the missing and non-missing values in each table (default: ``AUDITED_TABLES``)."""
    return _summarise_tables(spark, data_dir, tables or AUDITED_TABLES, missing.totals)


def missing_gaps_report(
    spark: SparkSession,
    data_dir: str,
    tables: list[str] | None = None,
    order_by: str = "",
    columns: list[str] | None = None,
    span_rows: int = 500,
) -> DataFrame:
    """Report whether each column's missing values are scattered or occur in consecutive runs.

    Defaults to all columns of ``SEQUENCED_TABLES``, with each table ordered by its first column.
    """

    def build_report(df: DataFrame) -> DataFrame:
        return missing.gap_report(df, order_by or df.columns[0], span_rows, columns)

    return _summarise_tables(spark, data_dir, tables or SEQUENCED_TABLES, build_report)


def missing_case_summary(
    spark: SparkSession, data_dir: str, table: str = "cyclist_accidents"
) -> DataFrame:
    """Return the count and share of missing values in each row, identified by the table's first column."""
    df = read_unvalidated_table(spark, data_dir, table)
    return missing.case_summary(df, df.columns[:1])


def missing_variable_table(
    spark: SparkSession, data_dir: str, table: str = "cyclist_accidents"
) -> DataFrame:
    """Count columns by their number of missing values."""
    return missing.variable_table(read_unvalidated_table(spark, data_dir, table))


def missing_scan_count(
    spark: SparkSession,
    data_dir: str,
    table: str = "cyclist_accidents",
    sentinels: list[str] | None = None,
) -> DataFrame:
    """Count missing-value sentinels, such as ``SD`` and 99, in every column.

    Sentinels given as numeric strings are parsed as numbers.
    """
    values = [
        _parse_number_or_text(text) for text in sentinels or ACCIDENT_NULL_SENTINELS
    ]
    return missing.count_sentinel_values(
        read_unvalidated_table(spark, data_dir, table), values
    )


def missing_case_table(
    spark: SparkSession, data_dir: str, table: str = "cyclist_survey"
) -> DataFrame:
    """Count rows (survey responses by default) by their number of missing values."""
    return missing.case_table(read_unvalidated_table(spark, data_dir, table))


def missing_patterns(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    table: str = "cyclist_survey",
) -> DataFrame:
    """Count rows per missingness pattern across the given columns (default: all)."""
    return missing.count_missing_patterns(
        read_unvalidated_table(spark, data_dir, table), columns
    )


def missing_spans(
    spark: SparkSession,
    data_dir: str,
    span_rows: int = 500,
    table: str = "bike_trips",
    column: str = "rider_age",
    order_by: str = "trip_id",
) -> DataFrame:
    """Count missing values in ``column`` per block of ``span_rows`` rows, ordered by ``order_by``."""
    return missing.spans(
        read_unvalidated_table(spark, data_dir, table), column, order_by, span_rows
    )


def missing_runs(
    spark: SparkSession,
    data_dir: str,
    table: str = "bike_trips",
    column: str = "rider_age",
    order_by: str = "trip_id",
) -> DataFrame:
    """Find consecutive runs of missing and non-missing values in ``column``, to detect outages."""
    return missing.runs(
        read_unvalidated_table(spark, data_dir, table), column, order_by
    )


def missing_bind_shadow(
    spark: SparkSession,
    data_dir: str,
    missing_label: str = "Missing",
    present_label: str = "Not Missing",
    table: str = "bike_trips",
) -> DataFrame:
    """Append a shadow (missing-value indicator) column for each column of the table."""
    return missing.bind_shadow(
        read_unvalidated_table(spark, data_dir, table), missing_label, present_label
    )


def missing_shadow_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the shadow matrix of the bikeway columns with missing values, one row per segment and column.

    Writes the wide format to ``processed/bikeways_shadow``.
    """
    matrix = missing.shadow_matrix(
        read_table(spark, data_dir, "bikeways"), ["id_tramo"], only_missing=True
    )
    stored = Workspace(spark, out_dir).write(matrix, "processed/bikeways_shadow")
    shadow_cols = stored.columns[1:]
    shadow_map = map_from_arrays(lit(shadow_cols), array(*shadow_cols)).cast(
        "map<string,string>"
    )
    return stored.select(
        "id_tramo", explode(shadow_map).alias("shadow_column", "shadow")
    )


def missing_scatter_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scatter-plot data of tender year vs. segment length, jittering missing values below the observed range."""
    return missing.build_scatter_data(
        read_table(spark, data_dir, "bikeways"), "a_licita", "long_km", ["id_tramo"]
    )


def _parse_number_or_text(text: str) -> int | float | str:
    if not re.fullmatch(r"-?\d+(\.\d+)?", text):
        return text
    return float(text) if "." in text else int(text)


def _summarise_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def summarise_table(table: str) -> DataFrame:
        return summarise(read_unvalidated_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, *(partial(summarise_table, table) for table in tables)),
    )
