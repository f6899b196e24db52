"""Tests for one-way ANOVA, with the F distribution checked against closed-form results."""

import math

import pytest

from spokewise.kernels.f_distribution import f_upper_tail
from spokewise.operators.anova import one_way_anova
from tests.tables import create_df


@pytest.mark.parametrize("f_value", [0.0, 1e-6, 0.5, 1.0, 3.7, 40.0])
def test_f_upper_tail_matches_closed_forms(f_value):
    for df_within in (1, 9, 1_000, 10**7):
        expected = math.exp(-df_within / 2 * math.log1p(2 * f_value / df_within))
        assert f_upper_tail(f_value, 2, df_within) == pytest.approx(expected, rel=1e-8)
    assert f_upper_tail(f_value, 1, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(f_value**0.5)
    )
    assert f_upper_tail(f_value, 1, 10**10) == pytest.approx(
        math.erfc((f_value / 2) ** 0.5), rel=1e-5
    )


@pytest.mark.parametrize("offset", [0, 1e9])
def test_three_group_anova_matches_manual_calculation(spark, offset):
    groups = {"a": [1, 2, 3], "b": [2, 3, 4], "c": [5, 6, 7], None: [50]}
    rows = [(name, x + offset) for name, xs in groups.items() for x in xs] + [
        ("a", None),
        ("d", float("nan")),
    ]
    result = one_way_anova(
        create_df(spark, "g string, x double", rows), "x", "g"
    ).first()
    assert tuple(result) == pytest.approx((9, 3, 2, 6, 13.0, (3 / 16) ** 3))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 1.0), ("a", 2.0)],
        [("a", 1.0), ("b", 2.0)],
        [("a", 0.1)] * 3 + [("b", 0.7)] * 3,
    ],
    ids=["no rows", "one group", "one row per group", "no spread"],
)
def test_anova_returns_nulls_when_undefined(spark, rows):
    assert one_way_anova(
        create_df(spark, "g string, x double", rows), "x", "g"
    ).first()[-2:] == (None, None)
