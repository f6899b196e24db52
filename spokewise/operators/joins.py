"""Joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spokewise.functions.values import sum_columns, as_column, null_to_zero
from spokewise.runtime import SHUFFLE_PARTITIONS_KEY

BROADCAST_BYTES = 32 << 20
HOT_SHARE = 0.001

# Salted keys hash to arbitrary partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4
MAX_SALTS = 4_096

VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has at most one row per join key.

    The dimension is broadcast if its estimated size is small enough. Otherwise, one pass over the fact keys finds
    up to ``1 / HOT_SHARE`` hot keys, which are salted within a single shuffle join.
    Either input may be read twice, so pass table scans or materialized results.
    """
    return lookup_roles(facts, [(dimension, on)], how)


def lookup_roles(
    facts: DataFrame,
    roles: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Run :func:`lookup` against a role-playing dimension, such as stations as both origins and destinations.

    Each role pairs the dimension, under role-specific column names, with its join key. Only the first role's size
    is estimated, so put the widest first. Hot keys for all roles are detected in a single pass.
    """
    if fits_broadcast(roles[0][0]):
        for dimension, on in roles:
            facts = facts.join(broadcast(dimension), list(on), how)
        return facts

    # Equal keys of different types, such as int and bigint, must get the same hash on both sides.
    keys = [
        xxhash64(*(col(name).try_cast(facts.schema[name].dataType) for name in on))
        for _, on in roles
    ]
    hashed = facts.select(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
    for (dimension, on), key, hot_keys in zip(
        roles, keys, hashed.freqItems(hashed.columns, HOT_SHARE).first()
    ):
        facts = _salted_join(facts, dimension, on, how, key.isin(hot_keys))
    return facts


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is at most ``BROADCAST_BYTES``."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as eight bytes per cell plus the length of variable-width values.

    The result is cached per DataFrame.
    """
    if df not in _size_cache:
        varlen_cols = [
            as_column(field.name)
            for field in df.schema
            if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
        ]
        row_bytes = 8 * (1 + len(df.columns)) + sum_columns(
            null_to_zero(octet_length(c.cast("string"))) for c in varlen_cols
        )
        _size_cache[df] = df.agg(F.sum(row_bytes)).first()[0] or 0
    return _size_cache[df]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted by partition ID, which also spreads duplicate rows and is stable across retries."""
    n_partitions = int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    n_salts = when(
        is_hot, min(SALTS_PER_PARTITION * n_partitions, MAX_SALTS)
    ).otherwise(1)
    salted = facts.withColumn("_salt", spark_partition_id() % n_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
