"""Tests for incremental merges, including retries and interrupted runs."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from spokewise.sources import deliveries, incremental
from spokewise.sources.incremental import (
    BatchLog,
    MergedTable,
    IdDeduplicator,
    sum_by_key,
)
from spokewise.sources.workspace import Workspace
from tests.stops import stopping_at
from tests.tables import assert_same_rows, create_df, write_tables


@pytest.fixture(autouse=True)
def buckets_from_the_start(monkeypatch):
    monkeypatch.setattr(incremental, "SMALL_TABLE_ROWS", 0)


def open_counts_table(spark, root) -> MergedTable:
    return MergedTable(
        Workspace(spark, root), "counts", col("key") % 2, sum_by_key(["key"])
    )


def create_changes_df(spark, *rows):
    return create_df(spark, "key long, n long", rows)


def test_merge_rewrites_only_affected_buckets_and_is_idempotent(spark, tmp_path):
    table = open_counts_table(spark, tmp_path)
    table.merge(create_changes_df(spark, (1, 1), (2, 1)), 0)
    for _ in range(2):
        table.merge(create_changes_df(spark, (1, 10), (3, 10)), 1)
    table.merge(create_changes_df(spark), 2)
    assert dict(open_counts_table(spark, tmp_path).read().collect()) == {
        1: 11,
        2: 1,
        3: 10,
    }
    assert [
        bucket_dir.name for bucket_dir in (tmp_path / "counts/v000003").glob("bucket=*")
    ] == ["bucket=1"]


def test_small_merges_across_all_buckets_have_low_write_amplification(spark, tmp_path):
    table = open_counts_table(spark, tmp_path)
    table.merge(spark.range(1_000).selectExpr("id AS key", "1L AS n"), 0)
    for change_no in range(1, 6):
        table.merge(
            create_changes_df(spark, (change_no, 1), (change_no + 1, 1)), change_no
        )
    rows_written = [
        spark.read.parquet(str(version)).count()
        for version in sorted(tmp_path.glob("counts/v*"))
    ]
    assert rows_written[0] == 1_000 and max(rows_written[1:]) <= 6
    assert_same_rows(
        table.read(),
        (dict.fromkeys(range(1_000), 1) | {1: 2, 2: 3, 3: 3, 4: 3, 5: 3, 6: 2}).items(),
    )


def test_small_table_uses_single_bucket_until_size_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "SMALL_TABLE_ROWS", 3)
    table = open_counts_table(spark, tmp_path)
    for change_no, rows in enumerate([[(1, 1), (2, 1)], [(1, 1)], [(1, 1)], [(2, 1)]]):
        table.merge(create_changes_df(spark, *rows), change_no)
    assert_same_rows(table.read(), [(1, 3), (2, 2)])
    assert [
        len(list(version.glob("bucket=*")))
        for version in sorted(tmp_path.glob("counts/v*"))
    ] == [1, 1, 2, 1]


def test_read_and_last_merge_retry_work_without_obsolete_folders(spark, tmp_path):
    table = open_counts_table(spark, tmp_path / "full")
    for change_no, key in enumerate([2, 1, 1, 1]):
        table.merge(create_changes_df(spark, (key, 1)), change_no)
    assert table.obsolete_folders() == [str(tmp_path / "full/counts/v000002")]
    shutil.copytree(
        tmp_path / "full", tmp_path / "tidy", ignore=shutil.ignore_patterns("v000002")
    )
    vacuumed_table = open_counts_table(spark, tmp_path / "tidy")
    vacuumed_table.merge(create_changes_df(spark, (1, 1)), 3)
    assert dict(vacuumed_table.read().collect()) == {1: 3, 2: 1}


def test_interrupted_delivery_has_no_effect_when_another_precedes_its_retry(
    spark, tmp_path
):
    def ingest_and_read(name: str, ids: list[int]) -> dict:
        table = open_counts_table(spark, tmp_path / "out")
        deduplicator = IdDeduplicator(
            table, "id", lambda df: df.selectExpr("id AS key", "1L AS n")
        )
        deduplicator.deliver(create_df(spark, "id long", zip(ids)), name)
        return dict(table.read().collect())

    ingest_and_read("first", [1, 2, 2])
    with stopping_at("out/counts/v000002"):
        ingest_and_read("second", [2, 3, 4])
    assert ingest_and_read("third", [1, 4, 500]) == dict.fromkeys([1, 2, 4, 500], 1)
    assert ingest_and_read("second", [2, 3, 4]) == dict.fromkeys([1, 2, 3, 4, 500], 1)
    assert 9 not in ingest_and_read("second", [9])


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(Workspace(spark, tmp_path), "log")
    for batch_no in (0, 1, 1, 3):
        log.append(spark.range(batch_no, batch_no + 1), batch_no)
    assert_same_rows(log.read(), [(0,), (1,), (3,)])


def test_large_history_is_split_into_more_deliveries_in_arrival_order(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(deliveries, "DELIVERY_BYTES", 3_000)
    numbered_df = deliveries.read_with_delivery_number(
        spark, awkward_dir, "cyclist_accidents"
    ).orderBy("id")
    delivery_numbers = [
        row.delivery for row in numbered_df.select("delivery").collect()
    ]
    delivery_dfs = deliveries.split_into_deliveries(
        spark, awkward_dir, "cyclist_accidents"
    )
    assert len(delivery_dfs) > deliveries.MIN_DELIVERIES and delivery_numbers == sorted(
        delivery_numbers
    )
    assert [df.count() for df in delivery_dfs.values()] == [
        delivery_numbers.count(number) for number in range(len(delivery_dfs))
    ]


def test_outlier_timestamp_does_not_skew_delivery_sizes(spark, tmp_path):
    timestamps = [
        datetime(1970, 1, 1),
        *(datetime(2023, 1, 1) + timedelta(hours=hours) for hours in range(2_999)),
    ]
    data_dir = write_tables(
        tmp_path,
        bike_trips=[
            {"trip_id": n, "uploaded_at": ts} for n, ts in enumerate(timestamps)
        ],
    )
    sizes = [
        df.count()
        for df in deliveries.split_into_deliveries(
            spark, data_dir, "bike_trips"
        ).values()
    ]
    assert sum(sizes) == 3_000 and sizes == pytest.approx([1_000] * 3, rel=0.2)
