"""Arithmetic and aggregate expressions that handle invalid numeric values safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN (which Spark sorts above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def is_tradable(price: Column) -> Column:
    """Check whether a price is finite and positive, and so safe to use in ratios and logarithms."""
    return (price > 0) & (price < math.inf)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def can_correlate(x: Column, y: Column, min_rows: int = 3) -> Column:
    """Aggregate: check that a group of non-null pairs has at least ``min_rows`` rows and neither column is constant."""
    return (F.count(x) >= min_rows) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs, or null for too few rows or a constant column.

    The built-in ``corr`` fails the job under ANSI mode when either column is constant.
    """
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(can_correlate(x, y), pearson)


def median_of_array(values: Column) -> Column:
    """Return the median of a sorted, non-empty array as a double, averaging the middle two values for an even size."""
    size = F.size(values)
    lower = values[((size - 1) / 2).cast("int")]
    upper = values[(size / 2).cast("int")]
    return (lower.cast("double") + upper.cast("double")) / 2
