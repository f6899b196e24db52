"""One-way analysis of variance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, var_pop, when

from spokewise.functions.values import is_finite, null_to_zero
from spokewise.kernels.f_distribution import f_upper_tail
from spokewise.runtime import select_constants, materialize


def one_way_anova(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between the non-null groups.

    Returns one row: ``n``, ``n_groups``, ``df_between``, ``df_within``, ``f_value`` and its upper-tail
    ``p_value``. The last two are null unless both degrees of freedom and the within-group variance are positive.
    """
    observations = df.filter(col(group_col).isNotNull() & is_finite(value_col))
    variance = when(F.min(value_col) < F.max(value_col), var_pop(value_col)).otherwise(
        0.0
    )
    group_stats = materialize(
        observations.groupBy(col(group_col).alias("group")).agg(
            F.count("*").alias("n"),
            avg(value_col).alias("mean"),
            variance.alias("variance"),
        )
    )
    n = col("n")
    grand_mean = group_stats.agg(F.sum(n * col("mean")) / F.sum(n)).scalar()
    totals = group_stats.withColumn("offset", col("mean") - grand_mean).agg(
        null_to_zero(F.sum(n)),
        F.count("*"),
        F.sum(n * F.pow("offset", 2)),
        F.sum(n * col("variance")),
    )
    n_rows, n_groups, ss_between, ss_within = totals.first()

    counts = {
        "n": n_rows,
        "n_groups": n_groups,
        "df_between": n_groups - 1,
        "df_within": n_rows - n_groups,
    }
    f_value = p_value = None
    if counts["df_between"] > 0 and counts["df_within"] > 0 and ss_within > 0:
        f_value = (ss_between / counts["df_between"]) / (
            ss_within / counts["df_within"]
        )
        p_value = f_upper_tail(f_value, counts["df_between"], counts["df_within"])
    return select_constants(
        df.sparkSession,
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        lit(f_value).cast("double").alias("f_value"),
        lit(p_value).cast("double").alias("p_value"),
    )
