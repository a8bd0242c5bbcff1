"""Ratios, rounding and range checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column

# Inclusive lower and upper bounds; ``None`` leaves that side unbounded.
Bounds = tuple[float | date | None, float | date | None]

# Relative differences within this tolerance are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-12


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(float(default)))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding.

    Floating-point noise is removed first, so a sum or mean at a halfway point rounds the same way
    regardless of summation order across tasks. Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale, guard_factor = 10.0**digits, 1e6
    return (
        F.rint(F.rint(as_column(value) * (scale * guard_factor)) / guard_factor) / scale
        + 0.0
    )


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Check whether the minimum and maximum differ by more than floating-point noise."""
    return max_value - min_value > FLOAT_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def is_below(value: ColumnOrName, bounds: Bounds) -> Column:
    """Check whether the value is below the lower bound; false for null."""
    return F.coalesce(as_column(value) < F.lit(bounds[0]), F.lit(False))


def is_above(value: ColumnOrName, bounds: Bounds) -> Column:
    """Check whether the value is above the upper bound; false for null."""
    return F.coalesce(as_column(value) > F.lit(bounds[1]), F.lit(False))


def is_outside(value: ColumnOrName, bounds: Bounds) -> Column:
    """Check whether the value is out of range; false for null."""
    return is_below(value, bounds) | is_above(value, bounds)


def null_if_outside(value: ColumnOrName, bounds: Bounds) -> Column:
    """Replace out-of-range values with null."""
    return F.when(~is_outside(value, bounds), as_column(value))


def null_if_placeholder(value: ColumnOrName, placeholder: float = 0) -> Column:
    """Replace the sentinel value for missing data with null."""
    value = as_column(value)
    return F.when(value != placeholder, value)
