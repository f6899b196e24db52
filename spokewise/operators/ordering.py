"""Running totals and row numbers computed in parallel regardless of group or table size.

A plain window sends each group to one task. Here the rows are range-partitioned, a window runs within
each partition, and one summary row per partition propagates the aggregates across partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
)

from spokewise.functions.values import ColumnOrName, null_to_zero
from spokewise.runtime import has_oversized_partitions, materialize, partition_count_for

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

# A block is 2 ** BLOCK_BITS consecutive ids. It can exceed CROWDED_BLOCK_ROWS only if ids are duplicated.
BLOCK_BITS = 15
CROWDED_BLOCK_ROWS = 1 << 16


def with_running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``.

    ``order_by`` must be unique within each group.
    """
    return _with_running_aggregate(
        df,
        columns,
        order_by,
        by,
        F.sum,
        lambda offset, local: null_to_zero(offset) + null_to_zero(local),
    )


def with_running_max(
    df: DataFrame,
    column: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows, or null for the first row.

    Passing an estimate of ``n_rows`` avoids range-partitioning a large table twice.
    """
    return _with_running_aggregate(
        df, [column], order_by, by, F.max, greatest, n_rows
    ).drop(f"{column}_total")


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "rank_no",
    totals: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, and add ``<column>_total`` for the columns in ``totals``."""
    running_sums = with_running_sums(
        df.withColumn("_row", lit(1)), ["_row", *totals], order_by, by
    )
    group_totals = [f"{column}_total" for column in totals]
    return running_sums.select(
        *df.columns, *group_totals, (col("_row_before") + 1).alias(name)
    )


def running_sums_by_id(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``order_by``, ``columns`` and ``<column>_before`` for a sort key that starts with an integer id.

    Rows are partitioned by id range, so a raw table needs no sorted copy. Rows that tie on ``order_by``
    may be summed into one row, which prevents a heavily duplicated id from causing skew.
    """
    block_id = coalesce(
        shiftright(col(order_by[0]).cast("long"), BLOCK_BITS), lit(-(2**62))
    )
    rows = df.select(block_id.alias("_block"), *order_by, *columns)
    sums = [F.sum(column).alias(column) for column in columns]
    blocks = with_running_sums(
        rows.groupBy("_block").agg(count("*").alias("_size"), *sums),
        columns,
        ["_block"],
    )
    if not blocks.select("_size").filter(col("_size") > CROWDED_BLOCK_ROWS).isEmpty():
        rows = rows.groupBy("_block", *order_by).agg(*sums)

    preceding_window = (
        Window.partitionBy("_block").orderBy(*order_by).rowsBetween(*PRECEDING_ROWS)
    )
    local_sums = rows.withColumns(
        {
            f"_local_{column}": null_to_zero(F.sum(column).over(preceding_window))
            for column in columns
        }
    )
    offsets = blocks.select("_block", *(f"{column}_before" for column in columns))
    running_sums = [
        (col(f"{c}_before") + col(f"_local_{c}")).alias(f"{c}_before") for c in columns
    ]
    return local_sums.join(offsets, "_block").select(*order_by, *columns, *running_sums)


def _with_running_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
    n_rows: int | None = None,
) -> DataFrame:
    partitioned = _range_partition(df, [*by, *order_by], n_rows)
    window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    n_partitions = partitioned.rdd.getNumPartitions()
    is_multi_partition = n_partitions > 1
    if is_multi_partition:
        join_condition = [
            col(key).eqNullSafe(col(f"_of_{key}")) for key in ("_slice", *by)
        ]
        # Hash partitioning would often put several ranges of a large group into one task.
        repartitioned = partitioned.repartitionById(n_partitions, "_slice")
        partitioned = repartitioned.join(
            broadcast(_aggregate_boundary_groups(partitioned, columns, by, aggregate)),
            join_condition,
            "left",
        )

    agg_cols = []
    for column in columns:
        offset, overall = (
            col(f"_{kind}_{column}") if is_multi_partition else lit(None)
            for kind in ("carried", "overall")
        )
        running_agg = merge(
            offset, aggregate(column).over(window.rowsBetween(*PRECEDING_ROWS))
        )
        total = coalesce(overall, aggregate(column).over(window.rowsBetween(*ALL_ROWS)))
        agg_cols += [
            running_agg.alias(f"{column}_before"),
            total.alias(f"{column}_total"),
        ]
    return partitioned.select(*df.columns, *agg_cols)


def _range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_rows: int | None
) -> DataFrame:
    """Split the rows into range partitions of bounded size, and add the partition id as ``_slice``."""
    n_partitions = (
        [] if n_rows is None else [partition_count_for(df.sparkSession, n_rows)]
    )
    # Range bounds come from a sample, so materialize the partitions to keep them stable when reused.
    partitioned = materialize(
        df.repartitionByRange(*n_partitions, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    if n_partitions or partitioned.rdd.getNumPartitions() <= 1:
        return partitioned
    n_rows = partitioned.count()
    return (
        _range_partition(partitioned.drop("_slice"), order_by, n_rows)
        if has_oversized_partitions(partitioned, n_rows)
        else partitioned
    )


def _aggregate_boundary_groups(
    partitioned: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Aggregate each group that spans partitions over its preceding partitions and over all of them.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    partial_aggs = partitioned.groupBy("_slice", *by).agg(
        *(aggregate(column).alias(column) for column in columns)
    )
    window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = window.rowsBetween(*PRECEDING_ROWS)
    full_window = window.rowsBetween(*ALL_ROWS)
    return partial_aggs.select(
        (count("*").over(full_window) > 1).alias("_spans"),
        *(col(key).alias(f"_of_{key}") for key in ("_slice", *by)),
        *(
            aggregate(column).over(preceding_window).alias(f"_carried_{column}")
            for column in columns
        ),
        *(
            aggregate(column).over(full_window).alias(f"_overall_{column}")
            for column in columns
        ),
    ).filter("_spans")
