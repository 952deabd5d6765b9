"""Column expressions for rounding, clamping, and Jaccard and Pearson similarity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    least,
    length,
    lit,
    nanvl,
    shiftright,
    signum,
    sqrt,
    when,
)

Bounds = tuple[float, float]

# The range to which neighbourhood predictions are clamped.
RATING_BOUNDS: Bounds = (1.0, 5.0)

# A variance below this fraction of the mean square is floating-point error from constant ratings.
_VARIANCE_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def round9(value: Column) -> Column:
    """Round to nine decimals, half away from zero, so that floating-point error cannot break ties.

    Uses plain arithmetic because ``round`` allocates a decimal object for every row.
    """
    return signum(value).cast("long") * floor(F.abs(value) * 1e9 + 0.5) / 1e9


def clamp(value: Column, bounds: Bounds = RATING_BOUNDS) -> Column:
    """Clamp ``value`` to ``bounds``, preserving nulls, which ``least`` would replace with a bound."""
    low, high = (lit(float(bound)) for bound in bounds)
    return when(value.isNotNull(), least(greatest(value, low), high))


def floor_power_of_two(count: Column) -> Column:
    """Return the largest power of two less than or equal to a positive count."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def pair_count(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    return shiftright(count * (count - 1), 1)


def jaccard(n_common: Column, n_a: Column, n_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and intersection size."""
    return n_common / (n_a + n_b - n_common)


def pearson(
    n: Column,
    sum_a: Column,
    sum_b: Column,
    sum_aa: Column,
    sum_bb: Column,
    sum_ab: Column,
) -> Column:
    """Compute Pearson correlation from sums over ``n`` pairs, to nine decimals; 0 if undefined."""
    scaled_var_a = n * sum_aa - sum_a * sum_a
    scaled_var_b = n * sum_bb - sum_b * sum_b
    has_variance = (scaled_var_a > _VARIANCE_TOLERANCE * n * sum_aa) & (
        scaled_var_b > _VARIANCE_TOLERANCE * n * sum_bb
    )
    corr = nanvl(
        (n * sum_ab - sum_a * sum_b) / sqrt(scaled_var_a) / sqrt(scaled_var_b), lit(0.0)
    )
    clamped = greatest(least(round9(corr), lit(1.0)), lit(-1.0))
    return when(has_variance, clamped).otherwise(0.0)
