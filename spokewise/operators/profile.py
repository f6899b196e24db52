"""Whole-table profiling. Columns are selected by type, so any table can be profiled."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    posexplode,
    signum,
    stddev_pop,
    struct,
    try_divide,
    try_subtract,
    when,
)
from pyspark.sql.types import NumericType

from spokewise.functions.values import (
    as_column,
    finite_or_null,
    is_missing,
    null_to_zero,
)
from spokewise.operators.distribution import describe
from spokewise.operators.frequency import stack
from spokewise.runtime import select_constants


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe_table(df: DataFrame) -> DataFrame:
    """Compute the :func:`describe` statistics for every numeric column, one row per ``variable``."""
    names = _require_numeric(df)
    unpivoted = df.select(
        posexplode(array(*(as_column(name).cast("double") for name in names)))
    )
    variables = select_constants(
        df.sparkSession, posexplode(lit(names)).alias("pos", "variable")
    )
    return (
        variables.join(describe(unpivoted, "col", ["pos"]), "pos", "left")
        .drop("pos")
        .fillna(0, ["n"])
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type and exact row, non-missing and distinct counts.

    Columns of the same type are unpivoted to (ordinal, value) rows and counted together. Each column is read once.
    """
    cols_by_type: dict[str, dict[int, Column]] = {}
    for ordinal, field in enumerate(df.schema, start=1):
        value_or_null = when(~is_missing(field), as_column(field.name))
        cols_by_type.setdefault(field.dataType.simpleString(), {})[
            ordinal
        ] = value_or_null
    counts = reduce(
        DataFrame.union,
        (
            _count_values(df, cols_by_ordinal)
            for cols_by_ordinal in cols_by_type.values()
        ),
    )
    metadata = [
        struct(lit(name).alias("name"), lit(dtype).alias("kind"))
        for name, dtype in df.dtypes
    ]
    columns = df.agg(count("*").alias("n_rows")).select(
        "n_rows", stack(dict(enumerate(metadata, 1)), "ordinal")
    )
    return columns.join(counts, "ordinal", "left").select(
        col("value.name").alias("variable"),
        "ordinal",
        col("value.kind").alias("data_type"),
        "n_rows",
        null_to_zero("n_present").alias("n_present"),
        null_to_zero("n_distinct").alias("n_distinct"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ordinal, type, row and non-missing counts, and any numeric statistics per ``table_name`` and column.

    Numeric values from all tables are unioned and described together, so more tables add rows but no steps.
    """
    metadata_dfs, numeric_dfs = [], []
    for table_name, df in tables.items():
        table_name_col, numeric_cols = lit(table_name).alias(
            "table_name"
        ), numeric_columns(df)
        columns = [
            struct(
                lit(field.name).alias("variable"),
                lit(ordinal).alias("ordinal"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("n_rows"),
                count_if(~is_missing(field)).alias("n_present"),
            )
            for ordinal, field in enumerate(df.schema, start=1)
        ]
        metadata_dfs.append(
            df.agg(array(*columns).alias("columns")).select(
                table_name_col, inline("columns")
            )
        )
        values = {
            column: as_column(column).cast("double") for column in numeric_cols
        } or {"": lit(None).cast("double")}
        numeric_dfs.append(df.select(table_name_col, stack(values)))
    key = ["table_name", "variable"]
    statistics = describe(reduce(DataFrame.union, numeric_dfs), "value", key).drop("n")
    return reduce(DataFrame.union, metadata_dfs).join(statistics, key, "left")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``n_pairs`` for each ``variable_a`` and ``variable_b``.

    Every pair of numeric columns uses the rows where both are finite. The coefficient is null if
    either is constant on those rows.
    """
    names = _require_numeric(df)
    # Subtract each column's minimum to avoid losing precision to a large common offset.
    minima = df.agg(*(F.min(finite_or_null(name)) for name in names)).first()
    shifted = df.select(
        *(
            _subtract_minimum(name, minimum).alias(name)
            for name, minimum in zip(names, minima)
        )
    )
    pairs = dict(enumerate(combinations_with_replacement(names, 2)))
    values = {
        pair_id: struct(as_column(a).alias("x"), as_column(b).alias("y"))
        for pair_id, (a, b) in pairs.items()
    }
    points = shifted.select(stack(values, "pair")).select("pair", "value.*").dropna()

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pair_stats = points.groupBy("pair").agg(
        count("*").alias("n_pairs"), when(has_variance, coefficient).alias("r")
    )

    entries = [
        struct(
            lit(pair_id).alias("pair"),
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
        )
        for pair_id, pair in pairs.items()
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    matrix = select_constants(df.sparkSession, inline(array(*entries))).join(
        pair_stats, "pair", "left"
    )
    # Rounding error can leave the diagonal slightly off 1, or push a perfect correlation outside [-1, 1].
    is_perfect = (col("variable_a") == col("variable_b")) | (F.abs("r") > 1)
    correlation = when(is_perfect, signum("r")).otherwise(col("r")).alias("correlation")
    return matrix.select(
        "variable_a",
        "variable_b",
        null_to_zero("n_pairs").alias("n_pairs"),
        correlation,
    )


def _count_values(df: DataFrame, cols_by_ordinal: dict[int, Column]) -> DataFrame:
    counts = (
        df.select(stack(cols_by_ordinal, "ordinal"))
        .filter(col("value").isNotNull())
        .groupBy("ordinal", "value")
        .count()
    )
    return counts.groupBy("ordinal").agg(
        F.sum("count").alias("n_present"), count("*").alias("n_distinct")
    )


def _subtract_minimum(name: str, minimum: object) -> Column:
    value = finite_or_null(name)
    return coalesce(
        try_subtract(value, lit(minimum)).cast("double"), value.cast("double") - minimum
    )


def _require_numeric(df: DataFrame) -> list[str]:
    names = numeric_columns(df)
    if not names:
        raise ValueError("the table has no numeric column")
    return names
