"""Expressions for missing values, ratios and rounding."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    nanvl,
    nullif,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so that dots and backticks are treated literally."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def is_missing(field: StructField) -> Column:
    """Check for null or NaN. Empty strings and sentinel codes do not count as missing."""
    column = as_column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return column.isNull() | isnan(column)
    return column.isNull()


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(as_column(value), lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise using a balanced expression tree, which stays shallow even for wide tables."""
    columns = list(columns)
    if len(columns) <= 1:
        return columns[0] if columns else lit(0)
    middle = len(columns) // 2
    return sum_columns(columns[:middle]) + sum_columns(columns[middle:])


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full bigint range."""
    return call_function(
        "div", as_column(dividend).cast("long"), lit(divisor).cast("long")
    )


def rate(numerator: ColumnOrName, denominator: ColumnOrName, per: float = 1) -> Column:
    """Return ``per * numerator / denominator``, or null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) * float(per) / denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return rate(numerator, denominator, per=100)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded half-even to two decimals.

    Rounding uses integer arithmetic because floating point cannot reliably detect exact ties.
    """
    scaled = as_column(numerator).cast("long") * 10_000
    denominator = nullif(as_column(denominator), lit(0))
    basis_points = integer_divide(scaled, denominator)
    round_up = scaled % denominator * 2 + basis_points % 2 > denominator
    return (basis_points + round_up.cast("int")) / 100


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double half-even, avoiding the per-row decimal conversion of ``bround``."""
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a pseudo-random number in [0, 1), independent of partitioning and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *map(as_column, keys)), 11) / float(
        2**53
    )
