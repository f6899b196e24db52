"""Column expressions for the edit distance between two strings, measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    call_function,
    get,
    getbit,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokewise.functions.values import sum_columns
from spokewise.llm.expressions import let

MAX_BAND_EDITS = 30


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance if it is at most ``max_edits``, otherwise some value above ``max_edits``.

    Uses Myers's bit-parallel algorithm with Hyyrö's diagonal band. The ``2 * max_edits + 1`` cells of a matrix column
    nearest the diagonal are packed into one integer, and each character of ``right`` updates them all at once.
    ``rises`` and ``falls`` are the vertical delta vectors (VP and VN), marking cells that differ from the cell above
    by +1 and -1.
    """
    if not 0 <= max_edits <= MAX_BAND_EDITS:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_BAND_EDITS}, so that the band fits in a bigint"
        )
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    pad_mask = (1 << max_edits) - 1

    def make_state(**fields: Column) -> Column:
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def compute_diagonal_zeros(state: Column, matches: Column) -> Column:
        carry_bits = (matches.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carry_bits.bitwiseOR(matches).bitwiseOR(state.falls).bitwiseAND(band_mask)
        )

    def scan(left_chars: Column, length_diff: Column) -> Column:
        def update_state(state: Column, diagonal_zeros: Column) -> Column:
            horizontal_pos = state.falls.bitwiseOR(
                bitwise_nor(diagonal_zeros, state.rises)
            )
            horizontal_neg = diagonal_zeros.bitwiseAND(state.rises)
            shifted_zeros = shiftright(diagonal_zeros, 1)
            # Track the distance along the diagonal that ends in the last cell, where it never decreases.
            return make_state(
                rises=horizontal_neg.bitwiseOR(
                    bitwise_nor(shifted_zeros, horizontal_pos)
                ),
                falls=shifted_zeros.bitwiseAND(horizontal_pos),
                distance=state.distance
                + 1
                - getbit(diagonal_zeros, length_diff + max_edits),
            )

        def advance(acc: Column, column: Column) -> Column:
            equal = (
                get(left_chars, column.place + (bit - max_edits)) == column.character
                for bit in range(width)
            )
            matches = sum_columns(
                when(is_equal, 1 << bit).otherwise(0)
                for bit, is_equal in enumerate(equal)
            )
            zeros = let(matches, lambda bits: compute_diagonal_zeros(acc, bits))
            return when(acc.distance > max_edits, acc).otherwise(
                let(zeros, lambda bits: update_state(acc, bits))
            )

        columns = transform(
            _split_characters(right),
            lambda c, i: struct(c.alias("character"), i.alias("place")),
        )
        initial = make_state(
            rises=lit(band_mask - pad_mask),
            falls=lit(pad_mask),
            distance=F.abs(length_diff),
        )
        return aggregate(columns, initial, advance).distance

    length_diff_expr = length(left) - length(right)
    return let(
        _split_characters(left),
        lambda chars: let(length_diff_expr, lambda diff: scan(chars, diff)),
    )


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit signature in which each bit is the parity of the number of character bigrams hashed to it."""

    def hash_bigram(first: Column, second: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), F.hash(first, second).bitwiseAND(63)
        )

    def compute_parities(chars: Column) -> Column:
        bits = zip_with(chars, F.slice(chars, 2, size(chars)), hash_bigram)
        return aggregate(
            bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
        )

    return let(_split_characters(text), compute_parities)


def may_be_within_distance(
    left_parities: Column, right_parities: Column, max_edits: int
) -> Column:
    """Return false only if the distance exceeds ``max_edits``. Each edit removes and adds at most two bigrams."""
    return bit_count(left_parities.bitwiseXOR(right_parities)) <= 4 * max_edits


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix. Stripping it from both strings preserves their edit distance."""
    matches = zip_with(
        _split_characters(left), _split_characters(right), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(matches, False), False).cast("int") - 1


def _split_characters(text: Column) -> Column:
    return when(text != "", split(text, "")).otherwise(array())
