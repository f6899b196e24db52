"""Tests for building and validating gapless hourly time series."""

from datetime import datetime

import pytest

from spokewise.operators.series import (
    IrregularSeriesError,
    check_gapless,
    hourly_series,
)
from tests.tables import assert_same_rows, create_df


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2023, 3, 12, hour, minute)


def test_all_groups_cover_the_same_hours(spark):
    rows = [(1, "a", at(0, 59)), (1, "a", at(0, 59)), (2, "a", at(4))]
    rows += [(3, "b", at(2)), (4, "b", at(2, 1)), (5, "c", None)]
    series_df = hourly_series(
        create_df(spark, "id long, g string, t timestamp_ntz", rows), "id", "t", ["g"]
    )
    counts = {"a": [1, 0, 0, 0, 1], "b": [0, 0, 2, 0, 0]}
    assert_same_rows(
        series_df,
        [
            (group, at(hour), n)
            for group in counts
            for hour, n in enumerate(counts[group])
        ],
    )


@pytest.mark.parametrize("hours", [[0, 2], [0, 1, 1], [0, 0, 2]])
def test_check_gapless_rejects_missing_and_duplicate_hours(spark, hours):
    with pytest.raises(IrregularSeriesError):
        check_gapless(create_df(spark, "fecha_hora timestamp_ntz", zip(map(at, hours))))
