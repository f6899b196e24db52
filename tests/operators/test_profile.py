"""Tests for profiling tables with arbitrary schemas."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from spokewise.operators import profile
from tests.tables import assert_same_rows, create_df


@pytest.fixture
def mixed(spark):
    schema = (
        "`a.b` float, price decimal(5,2), blank short, name string, tags array<string>"
    )
    rows = [
        (0.0, Decimal("1.50"), None, "7", []),
        (-0.0, Decimal("2.50"), None, "7 ", ["x"]),
        (np.nan, None, None, None, []),
    ]
    return create_df(spark, schema, rows)


def test_describe_table_selects_numeric_columns(mixed):
    expected = [
        ("a.b", 2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("price", 2, 2.0, 0.5**0.5, 1.5, 1.75, 2.0, 2.25, 2.5),
        ("blank", 0, *[None] * 7),
    ]
    assert_same_rows(profile.describe_table(mixed), expected)


def test_column_info(mixed):
    expected = [
        ("a.b", 1, "float", 3, 2, 1),
        ("price", 2, "decimal(5,2)", 3, 2, 2),
        ("blank", 3, "smallint", 3, 0, 0),
        ("name", 4, "string", 3, 2, 2),
        ("tags", 5, "array<string>", 3, 3, 2),
    ]
    assert_same_rows(profile.column_info(mixed), expected)


def test_correlations_are_pairwise_complete_and_stable_with_large_offset(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"x": rng.integers(0, 50, 200), "y": rng.random(200), "value": 1.0}
    )
    pdf["y"] = (pdf.x * pdf.y).mask(pdf.index % 5 == 0)
    rows = [(x + 10**17, y, value) for x, y, value in pdf.itertuples(index=False)]
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), None if np.isnan(r) else float(r))
        for (a, b), r in pdf.corr().unstack().items()
    ]
    assert_same_rows(
        profile.correlation_matrix(
            create_df(spark, "x long, y double, value double", rows)
        ),
        expected,
    )


def test_describe_table_rejects_table_without_numeric_columns(mixed):
    with pytest.raises(ValueError, match="no numeric column"):
        profile.describe_table(mixed.select("name"))
