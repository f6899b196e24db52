"""Tests for profiles and gap reports, using Python reference implementations and a user-supplied table."""

import math
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokewise import cli
from spokewise.plans import quality
from spokewise.plans.quality.missing_values import SEQUENCED_TABLES
from spokewise.plans.quality.profiles import PROFILED_TABLES
from spokewise.sources.schemas import column_types
from spokewise.sources.workspace import Workspace
from tests.tables import assert_same_rows, create_df


def iter_columns(data_dir: str, tables: list[str]):
    for table in tables:
        arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
        for ordinal, (name, values) in enumerate(
            arrow_table.sort_by(arrow_table.column_names[0]).to_pydict().items(),
            start=1,
        ):
            yield table, name, ordinal, values, [
                value is None or value != value for value in values
            ]


@pytest.mark.parametrize(
    ("folder", "span_rows"),
    [("small_dir", 500), ("awkward_dir", 3), ("empty_dir", 500)],
)
def test_gaps_report_matches_sequential_scan(spark, request, folder, span_rows):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, name, _, _, missing_mask in iter_columns(data_dir, SEQUENCED_TABLES):
        gaps = [
            list(indices)
            for is_gap, indices in groupby(
                range(len(missing_mask)), missing_mask.__getitem__
            )
            if is_gap
        ]
        missing_per_span = [
            sum(missing_mask[start : start + span_rows])
            for start in range(0, len(missing_mask), span_rows)
        ]
        longest_gap = max(gaps, key=len, default=[])
        location_stats = (
            (
                longest_gap[0] + 1,
                missing_per_span.index(max(missing_per_span)),
                max(missing_per_span),
            )
            if gaps
            else (None, None, 0)
        )
        expected.append(
            (
                table,
                name,
                sum(missing_mask),
                len(gaps),
                len(longest_gap),
                *location_stats,
            )
        )
    assert_same_rows(
        quality.missing_gaps_report(spark, data_dir, span_rows=span_rows), expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_profiles_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, name, ordinal, values, missing_mask in iter_columns(
        data_dir, PROFILED_TABLES
    ):
        data_type = column_types(table)[name]
        finite_values = np.array(
            [v for v in values if isinstance(v, int | float) and math.isfinite(v)],
            float,
        )
        statistics = [None] * 7
        if len(finite_values):
            statistics = map(
                float,
                (
                    finite_values.mean(),
                    finite_values.std(ddof=1),
                    *np.quantile(finite_values, np.linspace(0, 1, 5)),
                ),
            )
        expected.append(
            (
                table,
                name,
                ordinal,
                data_type,
                len(values),
                len(values) - sum(missing_mask),
                *statistics,
            )
        )
    assert_same_rows(quality.raw_tables_profile(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("command", "columns", "expected"),
    [
        (
            "raw_tables_profile --tables rain",
            "variable n_present median",
            [("day", 4, 2.5), ("mm", 2, 1.5)],
        ),
        (
            "trips_column_info --table rain",
            "variable n_distinct",
            [("day", 4), ("mm", 2)],
        ),
        (
            "missing_gaps_report --tables rain --columns mm",
            "longest_gap longest_gap_start",
            [(2, 2)],
        ),
        (
            "missing_runs --table rain --column mm --order-by day",
            "run_no run_length",
            [(1, 1), (2, 2), (3, 1)],
        ),
        (
            "missing_spans --table rain --column mm --order-by day --span-rows 3",
            "n_missing",
            [(2,), (0,)],
        ),
        (
            "missing_case_summary --table rain",
            "day n_missing",
            [(1, 0), (2, 1), (3, 1), (4, 0)],
        ),
        (
            "missing_scan_count --table rain --stand-ins -1 4",
            "*",
            [("day", 1), ("mm", 2)],
        ),
    ],
)
def test_commands_accept_user_supplied_table(
    spark, tmp_path, command, columns, expected
):
    rain_df = create_df(
        spark, "day int, mm double", [(1, 4.0), (2, None), (3, math.nan), (4, -1.0)]
    )
    rain_df.write.parquet(str(tmp_path / "rain.parquet"))
    cli.main(
        [*command.split(), "--data", str(tmp_path), "--out", str(tmp_path / "out")]
    )
    report_df = Workspace(spark, tmp_path / "out").read(f"reports/{command.split()[0]}")
    assert_same_rows(
        (
            row[: len(expected[0])]
            for row in report_df.select(columns.split()).collect()
        ),
        expected,
    )
