"""Window expressions for ordered series. They are row-based and ignore calendar gaps.

Each series is sorted in a single task, so use them for series of bounded length, such as one row
per day or month. For event logs, pass these expressions to
:func:`tallyforge.operators.neighbours.with_bounded_window`, or see
:func:`tallyforge.operators.ordering.running_totals`.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec, offset: int = 1) -> WindowSpec:
    """Return the frame from the partition's start to ``offset`` rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -offset)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the frame that covers the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_difference(value: ColumnOrName, window: WindowSpec) -> Column:
    """Subtract the previous row's value from the current value."""
    return as_column(value) - F.lag(value).over(window)


def relative_change(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return ``current / previous - 1``, or null if either value is null or the divisor is zero."""
    return F.try_divide(value, F.lag(value).over(window)) - 1


def rolling_std(value: ColumnOrName, n_rows: int, window: WindowSpec) -> Column:
    """Return the rolling sample standard deviation; null unless all ``n_rows`` values exist."""
    frame = window.rowsBetween(1 - n_rows, Window.currentRow)
    return F.when(
        F.count(value).over(frame) == n_rows, F.stddev_samp(value).over(frame)
    )


def drawdown(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the fractional change from the running maximum; exactly 0 at a peak."""
    return F.try_divide(value, F.max(value).over(cumulative_window(window))) - 1


def is_stride_start(stride: int, window: WindowSpec) -> Column:
    """Flag the first row of each consecutive, non-overlapping block of ``stride`` rows."""
    return (F.row_number().over(window) - 1) % stride == 0
