"""Sketch-based approximate counts whose shuffle size does not grow with the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    spark_partition_id,
)

HLL_PRECISION = 14
SKETCH_MERGE_TASKS = 256


def estimate_distinct_count(column: str) -> Column:
    """Return a HyperLogLog aggregate that counts distinct non-null values with a standard error under 1%."""
    sketch = hll_sketch_agg(column, HLL_PRECISION)
    # The self-union forces a register-only estimate, which is independent of row order and partitioning.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def frequent_items(df: DataFrame, item: Column, support: float) -> DataFrame:
    """Return all non-null items with a relative frequency of at least ``support``, and none below ``support / 2``.

    The error in ``estimate`` is at most ``support / 4`` of ``total``, the exact number of rows with a non-null item.
    """
    # A frequent-items sketch has an error bound of 3.5 * rows / slots and a load factor of 0.75.
    max_items_tracked = int(11 / support)
    k = int(2 / support)
    items = df.select(
        item.alias("item"), (spark_partition_id() % SKETCH_MERGE_TASKS).alias("merger")
    ).dropna()
    partial_sketches = items.groupBy("merger").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
        ).alias("top"),
    )
    candidates = merged.select(inline("top").alias("item", "estimate"), "total")
    return candidates.filter(col("estimate") >= col("total") * support * 0.75)
