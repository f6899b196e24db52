"""String column expressions that run in linear time, even for long texts with many spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from spokewise.functions.values import integer_divide

CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substrings between ``starts`` and ``ends``, given as zero-based code point offsets.

    ``substring`` scans from the beginning of the text on every call, so the text is split into chunks once and each
    substring reads only the chunks it overlaps. Invalid UTF-8 is replaced by U+FFFD.
    """

    def extract(chunks: Column, start: Column, end: Column) -> Column:
        chunk_indices = sequence(
            *(
                integer_divide(offset, CHUNK_CHARS).cast("int")
                for offset in (start, end)
            )
        )
        chunk_text = array_join(transform(chunk_indices, lambda i: get(chunks, i)), "")
        return substring(chunk_text, start % CHUNK_CHARS + 1, end - start)

    text_chunks = regexp_extract_all(
        make_valid_utf8(text), lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0
    )
    return let(
        text_chunks,
        lambda chunks: zip_with(
            starts, ends, lambda start, end: extract(chunks, start, end)
        ),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``.

    Spans must be sorted, non-overlapping structs whose ``start`` and ``end`` are zero-based code point offsets.
    """
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))
    return when(
        size(spans) > 0, array_join(extract_substrings(text, starts, ends), "")
    ).otherwise(text)
