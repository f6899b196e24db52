"""Tests for summary statistics, box plots and histograms, using NumPy as the reference."""

import numpy as np
import pytest

from spokewise.operators import distribution
from tests.tables import assert_same_rows, create_df

RNG = np.random.default_rng(0)
GROUPS = {
    "hot": RNG.standard_t(2, 1_500),
    "ties": RNG.integers(0, 4, 301).astype(float),
    "offset": 1e6 + RNG.random(50),
    "constant": np.full(7, 0.1),
    "lopsided": np.array([0.0, 0.0, 0.0, 100.0]),
    "one": np.array([-3.0]),
}


@pytest.fixture
def values(spark):
    rows = [(name, float(x)) for name, xs in GROUPS.items() for x in xs]
    rows += [
        (name, x) for name in ("hot", "empty") for x in (None, np.nan, np.inf, -np.inf)
    ]
    return create_df(spark, "g string, x double", rows)


def tukey_fences(xs: np.ndarray) -> tuple[float, float]:
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def test_describe_matches_numpy(values, many_partitions):
    expected = [
        (
            name,
            len(xs),
            xs.mean(),
            xs.std(ddof=1) if len(xs) > 1 else None,
            *np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, xs in GROUPS.items()
    ]
    assert_same_rows(distribution.describe(values, "x", ["g"]), expected)


def test_frequency_weights_are_equivalent_to_repeated_rows(values):
    weighted_df = distribution.describe(
        values.groupBy("x").count(), "x", weight="count"
    )
    assert_same_rows(weighted_df, distribution.describe(values, "x"))


def test_describe_returns_null_stats_without_finite_values(values):
    assert distribution.describe(values.filter("g = 'empty'"), "x").collect() == [
        (0, *[None] * 7)
    ]


def test_box_stats_match_numpy(values, many_partitions):
    expected = []
    for name, xs in GROUPS.items():
        low, high = tukey_fences(xs)
        q1, median, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
        inliers = xs[(xs >= low) & (xs <= high)]
        whiskers = min(q1, inliers.min()), max(q3, inliers.max())
        expected.append(
            (name, len(xs), q1, median, q3, *whiskers, len(xs) - len(inliers))
        )
    assert_same_rows(distribution.box_stats(values, "x", ["g"]), expected)


def test_find_outliers_returns_values_outside_tukey_fences(values, many_partitions):
    expected = []
    for name, xs in GROUPS.items():
        low, high = map(float, tukey_fences(xs))
        expected += [(name, x, "low", low) for x in xs[xs < low].tolist()]
        expected += [(name, x, "high", high) for x in xs[xs > high].tolist()]
    assert_same_rows(distribution.find_outliers(values, "x", ["g"]), expected)


def test_histogram_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    edges = np.arange(31) / 6
    xs = np.concatenate([edges, np.nextafter(edges, -1), np.nextafter(edges, 9)[::2]])
    bins_df = distribution.histogram(
        create_df(spark, "x double", zip([*xs, np.nan, None])), "x", 0, 5, 30
    )
    assert [row.n for row in sorted(bins_df.collect())] == np.histogram(xs, edges)[
        0
    ].tolist()


def test_count_histogram_zero_fills_empty_bins(spark):
    counts_df = distribution.count_histogram(
        create_df(spark, "k long", [(3,), (1,), (3,)]), "k"
    )
    assert_same_rows(counts_df, [(0, 0, 3), (1, 1, 3), (2, 0, 3), (3, 2, 3)])
