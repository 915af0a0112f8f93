"""Aggregates and vector arithmetic that safely handle constant or missing data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.parsing import is_finite


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    This check is exact, whereas rounding can make the variance of a constant slightly positive.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns.

    The result is null if either column is constant or the calculation overflows.
    """
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    is_defined = (
        has_multiple_values(x) & has_multiple_values(y) & is_finite(stddev_product)
    )
    return F.when(is_defined, F.try_divide(F.covar_pop(x, y), stddev_product))


def sum_where(value: Column, condition: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow Spark codegen."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
