"""Recode categorical values using small lookup maps embedded in the query plan."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from spokewise.functions.values import ColumnOrName, as_column, nan_to_null


def format_code(field: StructField) -> Column:
    """Format a column's values as codebook keys: plain decimal notation, ``8.0`` as ``'8'``, NaN as null."""
    value = as_column(field.name)
    if not isinstance(field.dataType, FractionalType):
        return value.cast("string")
    integer_part = value.try_cast("long")
    decimal_text = regexp_replace(
        value.try_cast("decimal(38,17)").cast("string"), r"\.?0+$", ""
    )
    return coalesce(
        when(integer_part == value, integer_part.cast("string")),
        decimal_text,
        nan_to_null(value).cast("string"),
    )


def lookup_label(code: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Look up the label for a code; null if the code is unmapped."""
    return _literal_map(labels, "string")[as_column(code).cast("string")]


def lookup_field_label(field: StructField, labels: Mapping[str, str]) -> Column:
    """Look up each value's label by its :func:`format_code` key. Integer columns skip the cast to string."""
    if not isinstance(field.dataType, IntegralType):
        return lookup_label(format_code(field), labels)
    int_codes = [code for code in labels if re.fullmatch("0|-?[1-9][0-9]{0,18}", code)]
    labels_by_int = {
        int(code): labels[code] for code in int_codes if -(2**63) <= int(code) < 2**63
    }
    return _literal_map(labels_by_int, "bigint")[as_column(field.name)]


def recode(code: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Replace exact matches with their labels; unmapped values pass through as strings."""
    return coalesce(lookup_label(code, labels), as_column(code).cast("string"))


def require_label(label: ColumnOrName, code: ColumnOrName, description: str) -> Column:
    """Return the label, failing the job with the offending code if the label is null."""
    code_text = coalesce(as_column(code).cast("string"), lit("null"))
    return coalesce(
        as_column(label),
        raise_error(concat(lit(f"unlisted {description}: "), code_text)),
    )


def merge_categories(
    value: ColumnOrName, categories: Sequence[object], into: object
) -> Column:
    """Replace any of ``categories`` with ``into``, to merge categories or reset a sentinel code."""
    value = as_column(value)
    return when(value.isin(*categories), lit(into)).otherwise(value)


def choice_at_index(choices: Sequence[object], index: ColumnOrName) -> Column:
    """Return the choice at a zero-based index, or null if out of bounds."""
    return get(lit(list(choices)), as_column(index).try_cast("int"))


def _literal_map(labels: Mapping[object, str], key_type: str) -> Column:
    """Build a map from a single literal; ``create_map`` would need two JVM calls per entry."""
    entries = json.dumps(
        [{"key": key, "value": value} for key, value in labels.items()]
    )
    return map_from_entries(
        from_json(lit(entries), f"array<struct<key: {key_type}, value: string>>")
    )
