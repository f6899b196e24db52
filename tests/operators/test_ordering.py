"""Tests that running aggregates computed across partitions match plain window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id, zeroifnull

from spokewise.operators import ordering
from tests.tables import assert_same_rows, create_df


@pytest.fixture
def rows(spark):
    rng = random.Random(0)
    groups = ["hot"] * 10 + [None] * 4 + list("abcdefgxyz")
    records = [
        (rng.choice(groups), row_id, rng.randint(-5, 9)) for row_id in range(1_500)
    ]
    return create_df(spark, "g string, id long, x long", records)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_sums_and_max_match_window_functions(rows, many_partitions, by):
    window = Window.partitionBy(*by).orderBy("id")
    preceding_window = window.rowsBetween(*ordering.PRECEDING_ROWS)
    unbounded_window = window.rowsBetween(*ordering.ALL_ROWS)
    expected_sums = rows.select(
        "*",
        zeroifnull(F.sum("x").over(preceding_window)),
        F.sum("x").over(unbounded_window),
    )
    assert_same_rows(ordering.with_running_sums(rows, ["x"], ["id"], by), expected_sums)
    assert_same_rows(
        ordering.with_running_max(rows, "x", ["id"], by),
        rows.select("*", F.max("x").over(preceding_window)),
    )


def test_rank_supports_descending_order_with_tiebreaker(rows, many_partitions):
    order_by = [desc("x"), "id"]
    expected = rows.select(
        "*", row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert_same_rows(ordering.with_rank(rows, order_by, by=["g"]), expected)


def test_single_group_is_ranked_across_multiple_partitions(spark, many_partitions):
    ranked_df = ordering.with_rank(spark.range(8_000), ["id"])
    assert (
        ranked_df.groupBy(spark_partition_id())
        .agg(F.max("rank_no"))
        .filter("`max(rank_no)` > 0")
        .count()
        > 2
    )


def test_rank_handles_empty_input(rows, many_partitions):
    assert ordering.with_rank(rows.limit(0), ["id"], by=["g"]).collect() == []
