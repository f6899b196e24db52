"""Salt the skewed buckets of a similarity search into tiles of bounded size that run in separate tasks.

A skewed bucket is mostly one group of near duplicates, which can be identified without comparing all pairs. Trial
tiles scale linearly and can resolve most entries; probe tiles handle the rest without missing any candidates.

A non-skewed bucket is a single tile. Entries are scanned twice and need a ``bucket`` and a ``fingerprint`` that is
unique within the bucket. ``limit`` applies to the sum of their ``weight``, which defaults to the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from spokewise.operators.joins import lookup
from spokewise.runtime import materialize


def with_trial_tiles(
    entries: DataFrame, limit: int, weight: Column | int = 1
) -> DataFrame:
    """Add ``tile``, assigning each entry of a skewed bucket to up to two tiles so that the overlap connects them.

    A tile holds at most about twice the limit. ``in_crowd`` flags one copy of each entry of a skewed bucket.
    """
    n_salts = col("n_parts")
    salts = array_distinct(
        array(_fingerprint_salt(n_salts, draw=1), _fingerprint_salt(n_salts, draw=2))
    )
    salted = _with_salt_counts(entries, limit, n_parts=lit(weight)).select(
        "*", posexplode(salts).alias("copy", "part")
    )
    is_first_skewed_copy = (n_salts > 1) & (col("copy") == 0)
    return salted.select(
        *entries.columns,
        xxhash64("bucket", "part").alias("tile"),
        is_first_skewed_copy.alias("in_crowd")
    )


def with_probe_tiles(
    entries: DataFrame, limit: int, weight: Column | int = 1
) -> DataFrame:
    """Replicate entries so that each probe/index pair in a bucket shares exactly one ``tile``.

    ``is_probe`` distinguishes the two sides. Each side of a tile is bounded by roughly the limit.
    """
    is_probe = col("is_probe")
    with_counts = _with_salt_counts(
        entries,
        limit,
        probe_parts=when(is_probe, weight),
        index_parts=when(~is_probe, weight),
    )
    salt = _fingerprint_salt(
        when(is_probe, col("probe_parts")).otherwise(col("index_parts"))
    )
    other_salts = sequence(
        lit(0), when(is_probe, col("index_parts")).otherwise(col("probe_parts")) - 1
    )
    tile = when(is_probe, xxhash64("bucket", salt, "other_part")).otherwise(
        xxhash64("bucket", "other_part", salt)
    )
    return with_counts.withColumn("other_part", explode(other_salts)).select(
        *entries.columns, tile.alias("tile")
    )


def _with_salt_counts(entries: DataFrame, limit: int, **weights: Column) -> DataFrame:
    """Add a column per named weight with the number of salts needed to split the bucket's total by ``limit``.

    A single entry cannot be split, whatever its weight, so the salt count is capped at the number of entries.
    """
    salt_counts = [
        least(ceil(F.sum(weight) / limit), count(weight)).alias(name)
        for name, weight in weights.items()
    ]
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(*salt_counts)
        .filter(greatest(lit(1), *weights) > 1)
    )
    with_counts = lookup(entries, materialize(skewed_buckets), ["bucket"])
    return with_counts.withColumns({name: greatest(name, lit(1)) for name in weights})


def _fingerprint_salt(n_salts: Column, draw: int = 0) -> Column:
    return pmod(xxhash64("fingerprint", lit(draw)), n_salts)
