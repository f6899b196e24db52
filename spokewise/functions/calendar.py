"""Date and wall-clock time expressions, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    dayofmonth,
    dayofyear,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    nullif,
    quarter,
    substring_index,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from spokewise.functions.text import full_match_or_null, normalize_name
from spokewise.functions.values import ColumnOrName, as_column

# Spanish month and weekday names in calendar order, without accents.
MONTH_NAMES = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
WEEKDAY_NAMES = "lunes martes miercoles jueves viernes sabado domingo".split()

TIME_OF_DAY_PATTERN = "([01]?[0-9]|2[0-3]):[0-5][0-9]"


def timestamp_ntz_literal(iso_text: str) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(iso_text).cast("timestamp_ntz")


def in_period(
    ts: ColumnOrName, start: str | None = None, end: str | None = None
) -> Column:
    """Check whether ``start <= ts < end``; either bound may be omitted."""
    ts = as_column(ts)
    after_start = ts >= timestamp_ntz_literal(start) if start else ts.isNotNull()
    return after_start & (ts < timestamp_ntz_literal(end)) if end else after_start


def strictly_between(ts: ColumnOrName, start: str, end: str) -> Column:
    """Check whether ``start < ts < end``."""
    return (as_column(ts) > timestamp_ntz_literal(start)) & (
        as_column(ts) < timestamp_ntz_literal(end)
    )


def name_ordinal(name: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the 1-based position of a month or weekday name in ``names``, or null if not found."""
    return nullif(array_position(lit(list(names)), normalize_name(name)), lit(0)).cast(
        "int"
    )


def parse_hour(text: ColumnOrName) -> Column:
    """Parse the hour from a string formatted exactly as H:MM or HH:MM; null otherwise."""
    return substring_index(full_match_or_null(text, TIME_OF_DAY_PATTERN), ":", 1).cast(
        "int"
    )


def combine_date_time(date: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and an H:MM or HH:MM string into a timestamp; null if either is missing or malformed."""
    minute = substring_index(as_column(time_text), ":", -1).try_cast("int")
    return as_column(date).cast("timestamp_ntz") + make_dt_interval(
        hours=parse_hour(time_text), mins=minute
    )


def to_epoch_hour(ts: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01 00:00."""
    ts = as_column(ts)
    return unix_date(ts.cast("date")).cast("long") * 24 + hour(ts)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert a :func:`to_epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_ntz_literal("1970-01-01") + expr("INTERVAL 1 HOUR") * as_column(
        epoch_hour
    )


def year_month_key(ts: ColumnOrName) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202401."""
    return year(as_column(ts)) * 100 + month(as_column(ts))


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(as_column(ts).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    valid_seconds = when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)
    return (
        timestamp_ntz_literal("1970-01-01") + expr("INTERVAL 1 SECOND") * valid_seconds
    )


def calendar_features(ts: ColumnOrName) -> dict[str, Column]:
    """Extract calendar features from a timestamp, keyed by name. Monday is day 0 and weeks are ISO weeks."""
    ts = as_column(ts)
    return {
        "hour": hour(ts),
        "dayofweek": weekday(ts),
        "quarter": quarter(ts),
        "month": month(ts),
        "year": year(ts),
        "dayofyear": dayofyear(ts),
        "dayofmonth": dayofmonth(ts),
        "weekofyear": weekofyear(ts),
    }
