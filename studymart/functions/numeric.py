"""Numeric helpers for results that must not depend on floating-point summation order."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

# Reported values that differ by less than this are considered equal.
TOLERANCE = 1e-9
# For values of typical magnitude, smaller differences are floating-point error.
FLOAT_EPSILON = 1e-12


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, treating values within ``TOLERANCE`` of a midpoint as ties.

    Weighted scores often fall on a midpoint, where the last bit of a floating-point sum would
    otherwise determine the rounding direction.
    """
    scale = 10.0**digits
    return signum(value) * floor((F.abs(value) + TOLERANCE) * scale + 0.5) / scale


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even, treating values within ``TOLERANCE`` of a midpoint as ties."""
    scale = 10.0**digits
    scaled = value * scale
    midpoint = floor(scaled) + 0.5
    return (
        rint(
            when(F.abs(scaled - midpoint) <= TOLERANCE * scale, midpoint).otherwise(
                scaled
            )
        )
        / scale
    )


def snap_to_zero(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that zeroes values with magnitude below ``TOLERANCE``."""
    return {
        name: when(F.abs(name) < TOLERANCE, 0.0).otherwise(col(name)) for name in names
    }


def null_to_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(or_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than ``FLOAT_EPSILON``; never null."""
    return null_to_false(value > threshold + FLOAT_EPSILON)


def sample_sd(n: Column, value_sum: Column, square_sum: Column) -> Column:
    """Compute the sample standard deviation of integers from their count, sum and sum of squares.

    The sum of squares is first centred on the integer nearest the mean. This shift is exact, so
    identical values yield exactly 0. Returns null for a single value.
    """
    rounded_mean = rint(try_divide(value_sum, n))
    residual = value_sum - rounded_mean * n
    sum_sq_dev = (
        square_sum
        - rounded_mean * (value_sum + residual)
        - try_divide(residual * residual, n)
    )
    return when(n > 1, sqrt(try_divide(greatest(sum_sq_dev, lit(0.0)), n - 1)))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log odds."""
    return log(probability) - log1p(-probability)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
