"""Aggregate expressions with fixed-size state, so hot keys are pre-aggregated before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``; return 0 if there are no values to sum."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def percent_where(condition: Column) -> Column:
    """Return the percentage of rows that satisfy ``condition``, or null if there are no rows."""
    return F.try_divide(F.count_if(condition) * 100.0, F.count("*"))


def order_if_not_null(order_by: ColumnOrName, value: ColumnOrName) -> Column:
    """Return ``order_by`` where ``value`` is not null, and null otherwise.

    The min and max of the result locate the first and last non-null values.
    """
    return F.when(as_column(value).isNotNull(), as_column(order_by))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the earliest non-null value."""
    return F.min_by(value, order_if_not_null(order_by, value))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the latest non-null value; plain ``max_by`` does not skip null values."""
    return F.max_by(value, order_if_not_null(order_by, value))


def key_of_min(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the key of the minimum non-null value, breaking ties by the smallest key."""
    return F.min_by(key, order_if_not_null(F.struct(value, key), value))


def key_of_max(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the key of the maximum non-null numeric value, breaking ties by the smallest key."""
    return key_of_min(key, -as_column(value))
