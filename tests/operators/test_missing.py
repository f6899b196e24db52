"""Tests for the missing-value operators."""

import random
from itertools import groupby

import pytest

from spokewise.operators import missing, ordering
from tests.tables import assert_same_rows, create_df

NAN = float("nan")


@pytest.fixture
def table(spark):
    rows = [
        (1, 0.0, "SD", None, []),
        (2, NAN, "", None, None),
        (3, None, "99", None, [None]),
        (99, -10.0, "x", None, []),
    ]
    return create_df(
        spark, "id int, `a.b` double, text string, day date, tags array<string>", rows
    )


@pytest.fixture(params=["plain blocks", "crowded blocks"])
def sequence(request, spark, monkeypatch, many_partitions):
    """Return a shuffled DataFrame with non-contiguous IDs and one hot ID, plus its ordered (id, is_missing) pairs."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    monkeypatch.setattr(missing, "SPANS_PER_CHUNK", 3)
    if request.param == "crowded blocks":
        monkeypatch.setattr(ordering, "CROWDED_BLOCK_ROWS", 50)
    rng, rows, value = random.Random(0), [], 1.0
    for key in [*range(-200, 900, 3), 2**62]:
        value = rng.choice([1.0, None, NAN]) if rng.random() < 0.3 else value
        rows += [(key, value)] * (200 if key == 100 else rng.choice([1, 1, 2]))
    shuffled_df = create_df(spark, "id long, x double", rng.sample(rows, len(rows)))
    return shuffled_df, [(key, value != 1.0) for key, value in rows]


def test_totals_and_summaries(table):
    assert missing.totals(table).collect() == [(4, 5, 7, 13)]
    summary_df = missing.variable_summary(table).select(
        "rank_no", "variable", "n_missing"
    )
    assert_same_rows(
        summary_df,
        [(1, "day", 4), (2, "a.b", 2), (3, "tags", 1), (4, "id", 0), (5, "text", 0)],
    )
    assert_same_rows(
        missing.case_summary(table, ["id"]),
        [(1, 1, 20.0), (2, 3, 60.0), (3, 2, 40.0), (99, 1, 20.0)],
    )
    assert_same_rows(
        missing.case_table(table), [(1, 2, 50.0, 1), (2, 1, 25.0, 2), (3, 1, 25.0, 3)]
    )
    assert missing.variable_table(table).filter("rank_no = 1").collect() == [
        (0, 2, 40.0, 1)
    ]


def test_sorts_columns_by_missingness_in_both_directions(table):
    assert missing.sort_columns_by_missingness(table).columns == [
        "day",
        "a.b",
        "tags",
        "id",
        "text",
    ]
    assert missing.sort_columns_by_missingness(
        table, most_missing_first=False
    ).columns == ["text", "id", "tags", "a.b", "day"]


def test_counts_missing_patterns_for_selected_columns(table):
    assert_same_rows(
        missing.count_missing_patterns(table, ["a.b", "tags"]),
        [("", 0, 2), ("a.b", 1, 1), ("a.b,tags", 2, 1)],
    )


def test_sentinel_values_match_only_compatible_column_types(table):
    counts_df = missing.count_sentinel_values(table, ["SD", "", 0, 99]).select(
        "variable", "n"
    )
    assert dict(counts_df.collect()) == {
        "id": 1,
        "a.b": 1,
        "text": 2,
        "day": 0,
        "tags": 0,
    }


def test_bind_shadow_supports_custom_labels_and_skipping_complete_columns(table):
    shadow_df = table.transform(
        missing.bind_shadow, missing=True, present=False, only_missing=True
    )
    assert shadow_df.columns == [*table.columns, "a.b_NA", "day_NA", "tags_NA"]
    assert shadow_df.filter("id = 3").first()[-3:] == (True, True, False)


def test_spans_are_split_by_row_count(sequence):
    df, ordered_flags = sequence
    spans = [
        [is_missing for _, is_missing in ordered_flags[start : start + 7]]
        for start in range(0, len(ordered_flags), 7)
    ]
    result_df = missing.spans(df, "x", "id", 7).select(
        "span_counter", "n_missing", "n_complete"
    )
    assert_same_rows(
        result_df,
        [(index, sum(span), span.count(False)) for index, span in enumerate(spans)],
    )


def test_runs_cross_block_boundaries(sequence):
    df, ordered_flags = sequence
    runs = [list(run) for _, run in groupby(ordered_flags, key=lambda row: row[1])]
    expected = [
        (n, "missing" if run[0][1] else "complete", len(run), run[0][0])
        for n, run in enumerate(runs, 1)
    ]
    assert_same_rows(missing.runs(df, "x", "id"), expected)


def test_runs_require_integer_order_column(table):
    with pytest.raises(TypeError, match="integer column"):
        missing.runs(table, "a.b", "text")


def test_scatter_placeholders_are_jittered_below_observed_values_regardless_of_partitioning(
    spark,
):
    missing_rows = [(row_id, None, NAN) for row_id in range(2, 400)]
    df = create_df(
        spark,
        "id int, a int, b double",
        [(0, -10, float("inf")), (1, 30, None), *missing_rows],
    )
    points = sorted(missing.build_scatter_data(df, "a", "b", ["id"]).collect())
    assert points == sorted(
        missing.build_scatter_data(df.repartition(5), "a", "b", ["id"]).collect()
    )
    assert points[:2] == [
        (0, -10.0, float("inf"), False, False, False),
        (1, 30.0, None, False, True, True),
    ]
    placeholders = [point.x for point in points[2:]]
    assert -69 <= min(placeholders) < -68 and -40 < max(placeholders) < -39
    assert {point.y for point in points[2:]} == {None}
