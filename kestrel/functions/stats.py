"""Distribution tails used by the statistical tests, as small vectorized column functions.

Spark SQL has no normal or chi-square distribution functions, so these are Pandas UDFs over
numbers that were already aggregated by Spark (one value per test row).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import DoubleType


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    # Lower regularized gamma P(a, x) by its power series (converges for x < a + 1).
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_fraction(a: float, x: float) -> float:
    # Upper regularized gamma Q(a, x) by Lentz's continued fraction (for x >= a + 1).
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(x: float, dof: int) -> float:
    """P(X >= x) for X chi-square distributed with ``dof`` degrees of freedom."""
    if dof <= 0 or x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    a, h = dof / 2.0, x / 2.0
    if h < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, h))
    return _gamma_cont_fraction(a, h)


@pandas_udf(DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if pd.isna(v) else normal_two_sided_p(float(v)))


@pandas_udf(DoubleType())
def chi2_p_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if pd.isna(a) or pd.isna(k) else chi2_upper_tail(float(a), int(k)) for a, k in zip(x, dof)]
    )


def normal_p(z: F.Column) -> F.Column:
    return normal_p_udf(z)


def chi2_p(x: F.Column, dof: F.Column) -> F.Column:
    return chi2_p_udf(x, dof)
