"""Tests that lookup joins return the same rows above and below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from spokewise.operators import joins
from tests.tables import assert_same_rows, create_df


@pytest.fixture
def facts(spark):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(30_000, numPartitions=60).withColumn("key", join_key)


@pytest.fixture
def dimension(spark):
    return spark.range(1, 30_000, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_on_large_dimension_matches_plain_join(
    facts, dimension, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert_same_rows(
        joins.lookup(facts, dimension, ["key"], how), facts.join(dimension, "key", how)
    )


def test_hot_key_matches_across_integer_types(facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert (
        joins.lookup(facts, int_key_df, ["key"], "inner").count()
        == facts.join(dimension, "key").count()
    )


def test_hot_and_null_keys_do_not_skew_partitions(
    facts, dimension, monkeypatch, many_partitions, configure
):
    configure("spark.sql.shuffle.partitions", "20")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    partition_sizes = (
        joins.lookup(facts, dimension, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 3_000


def test_size_estimate_includes_long_strings_and_nested_values(spark):
    df = create_df(
        spark,
        "id long, text string, items array<string>",
        [(1, "x" * 5_000, ["y" * 5_000]), (2, None, None)],
    )
    assert 10_000 < joins.estimate_size_bytes(df) < 10_200
    assert joins.estimate_size_bytes(df.limit(0)) == 0


def test_dimension_size_estimate_is_cached(facts, dimension, monkeypatch):
    expected_count = joins.lookup(facts, dimension, ["key"], "inner").count()
    monkeypatch.setattr(dimension, "agg", lambda *_: pytest.fail("measured again"))
    assert (
        joins.lookup(facts, dimension, ["key"], "left_semi").count() == expected_count
    )
