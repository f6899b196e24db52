"""Expressions for cleaning, classifying and parsing strings."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    json_array_length,
    length,
    lit,
    octet_length,
    replace,
    rtrim,
    split,
    translate,
    trim,
    when,
)

from spokewise.functions.values import ColumnOrName, as_column

# Spanish letters with diacritics, and their ASCII equivalents in the same order.
ACUTE_LETTERS = "áéíóúÁÉÍÓÚ"
ACUTE_PLAIN = "aeiouAEIOU"
OTHER_LETTERS = "üñÜÑ"
OTHER_PLAIN = "unUN"


def strip_accents(text: ColumnOrName) -> Column:
    """Strip diacritics from Spanish letters, leaving all other characters unchanged."""
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(
        translate(text, ACUTE_LETTERS + OTHER_LETTERS, ACUTE_PLAIN + OTHER_PLAIN)
    )


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name for comparison: trim spaces, strip acute accents and lowercase A to Z."""
    return translate(
        trim(as_column(text)),
        ascii_uppercase + ACUTE_LETTERS,
        ascii_lowercase + ACUTE_PLAIN.lower(),
    )


def contains_any(
    text: ColumnOrName, substrings: Sequence[str], ignore_case: bool = False
) -> Column:
    """Check whether the text contains any of the substrings; false for null."""
    text = as_column(text)
    if ignore_case:
        has_match = text.rlike("(?iu)" + "|".join(map(re.escape, substrings)))
    else:
        has_match = reduce(or_, map(text.contains, substrings))
    return coalesce(has_match, lit(False))


def classify_by_substring(
    text: ColumnOrName, rules: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label in ``rules`` with a matching substring, falling back to the original text."""
    matches = [
        when(contains_any(text, substrings), label)
        for label, substrings in rules.items()
    ]
    return coalesce(*matches, as_column(text))


def join_words(parts: Sequence[ColumnOrName], drop: str) -> Column:
    """Join the words of the non-null parts with single spaces, omitting the filler word ``drop``."""
    words = split(concat_ws(" ", *map(as_column, parts)), " ")
    return array_join(array_remove(array_remove(words, ""), drop), " ")


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the regular expression, otherwise null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def valid_json_or_null(text: ColumnOrName) -> Column:
    """Return the text if it is exactly one JSON value, otherwise null.

    ``from_json`` partially parses truncated documents and ignores trailing content. Wrapping the text
    as the first element of a two-element array and checking the array length rejects both cases.
    """
    text = as_column(text)
    return when(json_array_length(concat(lit("["), text, lit(",0]"))) == 2, text)


def parse_digits(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse a string of at most ``max_digits`` digits as a bigint; null for any other input."""
    return full_match_or_null(text, f"[0-9]{{1,{max_digits}}}").cast("long")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count that may have thousands separators and surrounding spaces, such as ``1,918``."""
    return parse_digits(trim(replace(as_column(text), lit(","))))


def parse_rounded(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal and round it half-even to an int; null for any other input.

    Fractional digits are compared as strings, so ties are detected at any precision.
    """
    parts = split(
        full_match_or_null(trim(as_column(text)), r"[0-9]{1,9}(\.[0-9]+)?"), r"\."
    )
    integer_part = get(parts, 0).cast("int")
    fraction_digits = rtrim(get(parts, 1), lit("0"))
    round_up = (fraction_digits > "5") | (
        (fraction_digits == "5") & (integer_part % 2 == 1)
    )
    return when(round_up, integer_part + 1).otherwise(integer_part)
