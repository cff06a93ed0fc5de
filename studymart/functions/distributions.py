"""Tail probabilities and critical values for the per-learner significance tests.

Tail probabilities use the special functions in Commons Math, which is always on the Spark
classpath, so no Python worker is needed.
"""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    nanvl,
    signum,
    try_divide,
    try_reflect,
    when,
)

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Solve for critical values up to this df. Above it, the series in 1/df is accurate to about 1e-11.
_MAX_PRECOMPUTED_DEGREES = 200


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    doubles = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *doubles
    )
    return nanvl(result.cast("double"), lit(None))


def f_upper_tail(statistic: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail probability of the F-distribution at ``statistic``."""
    x = try_divide(df_within, df_within + df_between * statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", x, df_within / 2, df_between / 2
    )


def chi_squared_upper_tail(statistic: Column, df: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution at ``statistic``."""
    return _call_special_function("Gamma", "regularizedGammaQ", df / 2, statistic / 2)


def t_two_sided(statistic: Column, df: Column) -> Column:
    """Return the two-sided p-value of ``statistic`` under Student's t-distribution."""
    return f_upper_tail(statistic * statistic, lit(1), df)


def t_cdf(statistic: Column, df: Column) -> Column:
    """Return the CDF of Student's t-distribution at ``statistic``."""
    sign = signum(statistic)
    return (1 + sign) / 2 - sign * t_two_sided(statistic, df) / 2


def t_critical(level: float, df: Column) -> Column:
    """Return the two-sided critical value of Student's t at confidence level ``level``."""
    lookup = expr(
        f"array({', '.join(f'{t!r}D' for t in _compute_critical_values(level))})"
    )
    z = NormalDist().inv_cdf((1 + level) / 2)
    # Abramowitz and Stegun, Handbook of Mathematical Functions, formula 26.7.5.
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    inv_df = try_divide(lit(1.0), df)
    series = z + inv_df * (g1 + inv_df * (g2 + inv_df * (g3 + inv_df * g4)))
    return when(df > _MAX_PRECOMPUTED_DEGREES, series).otherwise(
        get(lookup, (df - 1).try_cast("int"))
    )


@cache
def _compute_critical_values(level: float) -> list[float]:
    """Compute the critical values for 1 to ``_MAX_PRECOMPUTED_DEGREES`` degrees of freedom.

    With t = sqrt(df) * tan(angle), the probability is an integral of cos ** (df - 1) up to the
    angle. It is concave in the angle, so Newton's method converges from 0 without overshooting.
    """
    if not 0 < level < 1:
        raise ValueError(f"the interval level must lie between 0 and 1, not {level}")
    df = np.arange(1, _MAX_PRECOMPUTED_DEGREES + 1)
    log_ratio = np.array([math.lgamma((d + 1) / 2) - math.lgamma(d / 2) for d in df])
    target_area = level * math.sqrt(math.pi) / 2 / np.exp(log_ratio)
    nodes, weights = np.polynomial.legendre.leggauss(32)
    angle = np.zeros(len(df))
    for _ in range(40):
        area = (
            weights @ np.cos(np.outer((nodes + 1) / 2, angle)) ** (df - 1) * angle / 2
        )
        angle += (target_area - area) / np.cos(angle) ** (df - 1)
    return (np.sqrt(df) * np.tan(angle)).tolist()
