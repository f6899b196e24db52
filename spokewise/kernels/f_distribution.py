"""Survival function (upper tail) of the F distribution, which Spark does not provide."""

import math
from itertools import count


def f_upper_tail(f_value: float, df_between: int, df_within: int) -> float:
    """Return the p-value of an F statistic under the null hypothesis that all group means are equal."""
    if f_value <= 0:
        return 1.0
    a, b = df_within / 2, df_between / 2
    odds = df_between * f_value / df_within
    x = 1 / (1 + odds)
    prefactor = math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    )
    if x < (a + 1) / (a + b + 2):
        return prefactor / a / _beta_continued_fraction(a, b, x)
    return 1 - prefactor / b / _beta_continued_fraction(b, a, odds * x)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation when subtracting two large log-gammas.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (a + b))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value, c, d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        c = (1 + term / c) or 1e-300
        d = 1 / ((1 + term * d) or 1e-300)
        value *= c * d
        if not abs(c * d - 1) > 1e-15:
            return value
