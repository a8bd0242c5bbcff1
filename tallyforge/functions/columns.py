"""Helpers for referencing and combining columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine columns into a sortable struct with the fields ``k0``, ``k1`` and so on."""
    return F.struct(
        *(as_column(column).alias(f"k{index}") for index, column in enumerate(columns))
    )


def array_literal(values: list, depth: int = 1) -> Column:
    """Build an array literal of doubles, nested ``depth`` levels deep.

    Encoding the values as JSON adds them to the query plan in one call, regardless of their count.
    """
    return F.from_json(
        F.lit(json.dumps(values)), f"{'array<' * depth}double{'>' * depth}"
    )
