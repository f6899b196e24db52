"""Frequency tables, proportions and rating matrices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from spokewise.functions.idsets import bitmap_word_agg, bitmap_word_index
from spokewise.functions.recode import merge_categories
from spokewise.functions.values import sum_columns, as_column
from spokewise.operators.ordering import with_rank
from spokewise.runtime import select_constants, materialize


def stack(
    columns: Mapping[object, Column] | Sequence[str],
    name: str = "variable",
    value: str = "value",
) -> Column:
    """Unpivot columns of the same type into one row each, so they can be processed in a single scan."""
    by_name = (
        columns
        if isinstance(columns, Mapping)
        else {column: as_column(column) for column in columns}
    )
    return inline(
        array(
            *(
                struct(lit(key).alias(name), c.alias(value))
                for key, c in by_name.items()
            )
        )
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Count rows per key combination, excluding rows with a null key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias(name))


def count_distinct_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], name: str = "n"
) -> DataFrame:
    """Like :func:`count_by`, but count distinct values of the integer column ``id_col``.

    The count is exact. Only ID bitmaps are shuffled, so this never shuffles more rows than ``distinct`` would.
    """
    by_word = df.dropna(subset=[id_col, *keys]).groupBy(
        *keys, bitmap_word_index(id_col)
    )
    bitmap_words = by_word.agg(bitmap_word_agg(id_col).alias("_bits"))
    return bitmap_words.groupBy(*keys).agg(F.sum(bit_count("_bits")).alias(name))


def find_hot_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the values of ``key`` with more than ``max_rows`` rows, materialized for reuse across joins."""
    return materialize(count_by(df, [key]).filter(col("n") > max_rows).select(key))


def value_counts(
    df: DataFrame, columns: Mapping[str, Column] | Sequence[str]
) -> DataFrame:
    """Return ``variable``, ``value`` and count ``n`` for each non-null value in each column."""
    return count_by(df.select(stack(columns)), ["variable", "value"])


def regroup_counts(counts: DataFrame, value_expr: Column) -> DataFrame:
    """Regroup value counts by an expression on ``value``, evaluating it per distinct value instead of per row.

    Values for which the expression is null are dropped.
    """
    # Filter on the aggregate to prevent predicate pushdown, which would evaluate the expression on every source row.
    valid_count = F.sum(when(value_expr.isNotNull(), col("n"))).alias("n")
    return (
        counts.groupBy("variable", value_expr.alias("value"))
        .agg(valid_count)
        .filter(col("n").isNotNull())
    )


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``n_total`` and ``rank_no`` to value counts, ranking by descending count, then by value."""
    return with_rank(counts, [desc("n"), "value"], by=["variable"], totals=["n"])


def merge_category_counts(
    counts: DataFrame, column: str, categories: Sequence[str], into: str
) -> DataFrame:
    """Merge the counts ``n`` of ``categories`` into one category, which is included even if its count is 0."""
    merged = counts.select(
        merge_categories(column, categories, into).alias(column), "n"
    )
    return fill_counts(
        merged, select_constants(counts.sparkSession, lit(into).alias(column))
    )


def fill_counts(counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Sum the counts ``n`` by the columns of ``levels``, filling unobserved levels with 0."""
    zeros = levels.withColumn("n", lit(0))
    return (
        counts.select(zeros.columns)
        .union(zeros)
        .groupBy(levels.columns)
        .agg(F.sum("n").alias("n"))
    )


def rating_counts(
    df: DataFrame, questions: Sequence[str], codes: Sequence[int]
) -> DataFrame:
    """Count rating-scale responses per ``question`` in a single pass, without a group-by shuffle.

    ``counts`` holds the frequency of each value in ``codes``, ``base`` is their sum and ``respondents``
    is the total row count.
    """
    aggregated = df.agg(
        count("*").alias("respondents"),
        *(
            array(*(count_if(col(q) == code) for code in codes)).alias(q)
            for q in questions
        ),
    )
    base = sum_columns(col("counts")[i] for i in range(len(codes)))
    return aggregated.select(
        stack(questions, "question", "counts"), "respondents"
    ).withColumn("base", base)
