"""Per-group summary statistics, box plots and histograms for a numeric column.

Exact quartiles are computed without loading a whole group into one task: rows are counted per distinct
value, the counts are accumulated in value order, and each quartile is looked up by cumulative count.
Null, NaN and infinite values are ignored throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from spokewise.functions.values import is_finite, null_to_zero
from spokewise.operators.joins import lookup
from spokewise.operators.ordering import with_running_sums
from spokewise.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    suffix: str = "",
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, ``min``, ``q1``, ``median``, ``q3`` and ``max`` for each group.

    ``weight`` names a column of frequency weights (observations per row). ``suffix``, such as a
    unit, is appended to the name of every statistic except ``n``.
    """
    n = F.sum("_n")
    mean = col("_mass_total") / col("_n_total")
    sum_of_squares = F.sum(col("_n") * F.pow(col("_value") - mean, 2))
    is_constant = F.min("_value") == F.max("_value")
    summary = (
        _cumulative_value_counts(df, value_col, by, weight)
        .groupBy(*by)
        .agg(
            null_to_zero(n).alias("n"),
            F.max(mean).alias("mean"),
            when(
                n > 1, when(is_constant, 0.0).otherwise(sqrt(sum_of_squares / (n - 1)))
            ).alias("std"),
            F.min("_value").alias("min"),
            *_quartiles(),
            F.max("_value").alias("max"),
        )
    )
    return summary.withColumnsRenamed(
        {name: name + suffix for name in ("mean", "std", "min", *QUARTILES, "max")}
    )


def box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return ``n``, quartiles, ``whisker_low``, ``whisker_high`` and ``outliers`` for each non-null group.

    Whiskers extend to the most extreme values within the Tukey fences, 1.5 * IQR beyond ``q1`` and ``q3``.
    """
    counts = _cumulative_value_counts(df.dropna(subset=list(by)), value_col, by)
    with_fences = lookup(
        counts.select(*by, "_value", "_n"),
        materialize(_fences(counts, by)),
        by,
        "inner",
    )
    above_low = col("_value") >= col("fence_low")
    below_high = col("_value") <= col("fence_high")
    return with_fences.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        least(F.min(when(above_low, col("_value"))), F.max("q1")).alias("whisker_low"),
        greatest(F.max(when(below_high, col("_value"))), F.max("q3")).alias(
            "whisker_high"
        ),
        F.sum(when(above_low & below_high, 0).otherwise(col("_n"))).alias("outliers"),
    )


def find_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return rows strictly outside their group's Tukey fences, with the ``side`` and the ``fence`` exceeded."""
    valid = df.dropna(subset=list(by)).filter(is_finite(value_col))
    with_fences = lookup(
        valid,
        materialize(_fences(_cumulative_value_counts(valid, value_col, by), by)),
        by,
        "inner",
    )
    is_low = col(value_col) < col("fence_low")
    is_high = col(value_col) > col("fence_high")
    return with_fences.filter(is_low | is_high).select(
        *df.columns,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, col("fence_low")).otherwise(col("fence_high")).alias("fence"),
    )


def approx_box_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = (), accuracy: int = 5_000
) -> DataFrame:
    """Return exact ``n``, ``min`` and ``max``, and quartiles with a rank error of at most ``n / accuracy``.

    Runs in a single pass and shuffles only a fixed-size sketch per group and task.
    """
    summary = (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("min"),
            percentile_approx(value_col, list(QUARTILES.values()), accuracy).alias(
                "_quartiles"
            ),
            F.max(value_col).alias("max"),
        )
    )
    quartiles = [col("_quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return summary.select(*by, "n", "min", *quartiles, "max")


def histogram(
    df: DataFrame, value_col: str, low: float, high: float, bins: int
) -> DataFrame:
    """Return ``bin_no``, ``bin_from``, ``bin_to`` and count ``n`` for equal-width bins, including empty ones.

    Bins are left-closed, and the last also includes its upper edge. Out-of-range values are excluded.
    """

    def bin_edge(index: Column) -> Column:
        return low + index * float(high - low) / bins

    x = col(value_col)
    estimate = floor((x - low) * bins / float(high - low))
    # Floating-point rounding can put the estimate off by one near a bin edge, so correct it against the edges.
    bin_no = (
        estimate
        - (x < bin_edge(estimate)).cast("int")
        + (x >= bin_edge(estimate + 1)).cast("int")
    )
    binned = df.filter(x.between(low, high)).select(
        least(bin_no, lit(bins - 1)).alias("id")
    )
    return (
        df.sparkSession.range(bins, numPartitions=1)
        .join(binned.groupBy("id").count(), "id", "left")
        .select(
            col("id").cast("int").alias("bin_no"),
            bin_edge(col("id")).alias("bin_from"),
            bin_edge(col("id") + 1).alias("bin_to"),
            null_to_zero("count").alias("n"),
        )
    )


def count_histogram(df: DataFrame, value_col: str) -> DataFrame:
    """Return the count ``n`` of each integer from 0 to the maximum of ``value_col``, along with ``n_total``."""
    counts = materialize(df.groupBy(value_col).count())
    max_value, total = counts.agg(
        coalesce(F.max(value_col), lit(-1)), null_to_zero(F.sum("count"))
    ).first()
    all_values = df.sparkSession.range(max_value + 1).toDF(value_col)
    return all_values.join(counts, value_col, "left").select(
        value_col,
        null_to_zero("count").alias("n"),
        lit(total).cast("long").alias("n_total"),
    )


def _cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    counts = (
        df.filter(is_finite(value_col))
        .groupBy(*by, col(value_col).cast("double").alias("_value"))
        .agg(F.sum(weight or lit(1)).alias("_n"))
        .withColumn("_mass", col("_value") * col("_n"))
    )
    return with_running_sums(counts, ["_n", "_mass"], ["_value"], by)


def _quartiles() -> list[Column]:
    """Build quartile aggregates over cumulative counts, interpolating linearly at rank ``p * (n - 1)``."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_n_before") <= rank, col("_value")))

    quartiles = []
    for name, probability in QUARTILES.items():
        rank = (col("_n_total") - 1) * probability
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        quartiles.append(
            (lower + (upper - lower) * F.max(rank - floor(rank))).alias(name)
        )
    return quartiles


def _fences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    quartiles = counts.groupBy(*by).agg(*_quartiles())
    return quartiles.withColumns(
        {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    )
