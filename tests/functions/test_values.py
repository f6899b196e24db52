"""Tests for ratios, rounding and bitmap ID sets."""

from fractions import Fraction

from pyspark.sql.functions import col

from spokewise.functions.idsets import (
    bitmap_word_agg,
    bitmap_word_contains,
    bitmap_word_index,
)
from spokewise.functions.values import (
    as_column,
    finite_or_null,
    rate,
    round_half_even,
    rounded_percent,
    deterministic_uniform,
)
from tests.tables import evaluate_expression, create_df


def test_rounded_percent_rounds_exact_ratio_half_even(spark):
    cases = [
        (part, total)
        for total in (3, 160, 800, 20_000)
        for part in range(60)
        if part <= total
    ]
    cases.append((10**12 + 1, 8 * 10**14))
    expected = [float(round(Fraction(100 * part, total), 2)) for part, total in cases]
    actual = evaluate_expression(
        spark, rounded_percent("a", "b"), "a long, b long", [*cases, (0, 0), (None, 4)]
    )
    assert actual == [*expected, None, None]


def test_round_half_even(spark):
    assert evaluate_expression(
        spark, round_half_even("x", 2), "x double", [0.125, 0.375, -0.001, None]
    ) == [0.12, 0.38, 0, None]


def test_rate_is_null_unless_denominator_is_positive(spark):
    cases = [(1, 4.0), (1, 0.0), (1, -2.0), (1, None)]
    assert evaluate_expression(
        spark, rate("a", "b", per=1000), "a int, b double", cases
    ) == [250, None, None, None]


def test_finite_or_null(spark):
    values = [-1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_expression(spark, finite_or_null("x"), "x double", values) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_as_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(as_column("a.`b")).first() == (0,)


def test_deterministic_uniform_is_uniform_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        spark.range(4000, numPartitions=n)
        .select(deterministic_uniform(42, "id"))
        .collect()
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert all(
        320 < sum(bucket <= 10 * u < bucket + 1 for (u,) in single_partition) < 480
        for bucket in range(10)
    )


def test_bitmap_words_contain_exactly_the_aggregated_ids(spark):
    member_ids = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1]
    bitmap_df = (
        create_df(spark, "id long", zip(member_ids))
        .groupBy(bitmap_word_index("id").alias("w"))
        .agg(bitmap_word_agg("id").alias("b"))
    )
    probe_df = create_df(
        spark, "id long", zip([*set(member_ids), -66, -2, 1, 62, 65, 1000])
    ).withColumn("w", bitmap_word_index("id"))
    matched_df = probe_df.join(bitmap_df, "w", "left").filter(
        bitmap_word_contains(col("b"), "id")
    )
    assert {row.id for row in matched_df.collect()} == set(member_ids)
