"""Bitmaps of integer ids, stored as 64-bit words: each row represents up to 64 consecutive ids.

Setting a bit is idempotent, so ids are deduplicated before any shuffle. Ids that increase over time
pack densely, which makes an exact set up to 64 times smaller than the equivalent list of ids.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, call_function, lit, shiftright

from spokewise.functions.values import ColumnOrName, as_column, null_to_zero


def bitmap_word_index(id_col: ColumnOrName) -> Column:
    """Return the index of the bitmap word that holds an id."""
    return shiftright(as_column(id_col).cast("long"), 6)


def bitmap_word_agg(id_col: ColumnOrName) -> Column:
    """Aggregate ids that share a word index into one word with their bits set."""
    return bit_or(_bit_mask(id_col))


def bitmap_word_contains(word: ColumnOrName, id_col: ColumnOrName) -> Column:
    """Check whether the id's bit is set in its word. A null word is treated as empty."""
    return null_to_zero(word).bitwiseAND(_bit_mask(id_col)) != 0


def _bit_mask(id_col: ColumnOrName) -> Column:
    bit_position = as_column(id_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
