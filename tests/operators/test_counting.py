"""Tests for frequency tables, crosstabs, flow nodes and codebooks."""

import pytest
from pyspark.sql.functions import col, count_distinct

from spokewise.operators import codebook, crosstab
from spokewise.operators.flows import build_flow_nodes, with_node_ids
from spokewise.operators.frequency import (
    count_distinct_ids,
    merge_category_counts,
    rank_counts,
    regroup_counts,
    value_counts,
)
from tests.tables import assert_same_rows, create_df


def test_count_distinct_ids_matches_builtin_count_distinct(spark):
    df = spark.range(-3_000, 3_000).selectExpr(
        "nullif(id % 7, 0) AS g", "id % 400 AS id"
    )
    assert_same_rows(
        count_distinct_ids(df, "id", ["g"]),
        df.dropna().groupBy("g").agg(count_distinct("id")),
    )


def test_rank_counts_breaks_ties_by_code_point(spark):
    df = create_df(spark, "x string", zip(["b", "á", "Z", "c", "c", None]))
    ranked_df = rank_counts(value_counts(df, ["x"])).orderBy("rank_no")
    assert ranked_df.select("value", "n", "n_total").collect() == [
        ("c", 2, 5),
        ("Z", 1, 5),
        ("b", 1, 5),
        ("á", 1, 5),
    ]


def test_regroup_counts_merges_equivalent_values_and_drops_unparseable_ones(spark):
    counts_df = value_counts(
        create_df(spark, "x string", zip(["7", "07", "7", "SD"])), ["x"]
    )
    assert regroup_counts(counts_df, col("value").try_cast("int")).collect() == [
        ("x", 7, 3)
    ]


def test_merge_category_counts_preserves_total_and_always_includes_target_category(
    spark,
):
    counts_df = create_df(
        spark,
        "answer string, n long",
        [("yes", 5), ("unsure", 2), ("silent", 1), ("other", 4)],
    )
    assert_same_rows(
        merge_category_counts(counts_df, "answer", ["unsure", "silent"], "other"),
        [("yes", 5), ("other", 7)],
    )
    assert_same_rows(
        merge_category_counts(counts_df.limit(0), "answer", ["unsure"], "other"),
        [("other", 0)],
    )


def test_wide_crosstab_disambiguates_categories_differing_only_in_case(spark):
    df = create_df(
        spark,
        "r string, c string",
        [("p", "a"), ("p", "A"), ("p", "A"), ("q", "total"), (None, "z")],
    )
    (wide_df,) = crosstab.CrossTabs(df, {"tab": ("r", "c")}).wide("tab", "place")
    assert wide_df.columns == ["place", "total", "A", "a_", "total_"]
    assert_same_rows(wide_df, [("p", 3, 2, 1, 0), ("q", 1, 0, 0, 1)])


def test_high_cardinality_crosstab_includes_every_cell(spark, monkeypatch):
    monkeypatch.setattr(crosstab, "MAX_LISTED_CATEGORIES", 5)
    monkeypatch.setattr(crosstab, "CATEGORIES_PER_SHARD", 4)
    df = spark.range(20).selectExpr("string(id % 3) AS r", "string(id) AS c")
    crosstabs = crosstab.CrossTabs(df, {"tab": ("r", "c")})
    assert_same_rows(
        crosstabs.long(),
        [("tab", str(r), str(c), int(c % 3 == r)) for r in range(3) for c in range(20)],
    )
    monkeypatch.setattr(crosstab, "CATEGORIES_PER_TABLE", 8)
    wide_dfs = list(crosstabs.wide("tab", "r"))
    assert [len(wide_df.columns) - 2 for wide_df in wide_dfs] == [8, 8, 4]
    cells = [
        ("tab", row.r, c, row[c])
        for wide_df in wide_dfs
        for row in wide_df.collect()
        for c in wide_df.columns[2:]
    ]
    assert_same_rows(cells, crosstabs.long())


def test_target_nodes_are_numbered_by_first_appearance(spark, many_partitions):
    links_df = create_df(
        spark,
        "source string, target string",
        [("b", "a"), ("a", "z"), ("a", "y"), ("b", "z")],
    )
    nodes_df = build_flow_nodes(links_df)
    assert [row.name for row in nodes_df.orderBy("node").collect()] == [
        "a",
        "b",
        "y",
        "z",
        "a",
    ]
    expected = [("b", "a", 1, 4), ("a", "z", 0, 3), ("a", "y", 0, 2), ("b", "z", 1, 3)]
    assert_same_rows(with_node_ids(links_df, nodes_df), expected)


@pytest.mark.parametrize("inline_codes", [100, 2], ids=["inlined", "joined"])
def test_codebook_decodes_values_and_reports_unlisted_codes(
    spark, monkeypatch, inline_codes
):
    monkeypatch.setattr(codebook, "INLINE_CODES", inline_codes)
    labels = [
        ("i", "1", "one"),
        ("i", "02", "two"),
        ("d", "1", "uno"),
        ("s", "09", "nine"),
        ("other", "2", "no"),
    ]
    code_book = codebook.CodeBook(
        create_df(spark, "field_name string, code string, label_text string", labels),
        ["i", "d", "s"],
    )
    encoded_df = create_df(
        spark,
        "i int, d double, s string",
        [(1, 1.0, "09"), (2, 8.0, "9"), (2, float("nan"), None)],
    )
    assert_same_rows(
        code_book.decode(encoded_df),
        [("one", "uno", "nine"), ("2", "8", "9"), ("2", None, None)],
    )
    assert_same_rows(
        code_book.unlisted(encoded_df), [("i", "2", 2), ("d", "8", 1), ("s", "9", 1)]
    )
