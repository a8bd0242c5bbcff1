"""Lags, leads and rolling windows over series that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column
from tallyforge.functions.series import whole
from tallyforge.operators.chunks import CHUNK, RangeChunker
from tallyforge.operators.joins import union_by_name

_IS_OVERLAP = "_is_guest"


def with_bounded_window(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    window_fn: Callable[[WindowSpec], Mapping[str, Column]],
    by: Sequence[str] = (),
    preceding: int = 0,
    following: int = 0,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that read at most ``preceding`` rows back and ``following`` rows ahead.

    ``window_fn`` receives the window spec, for use with ``lag``, ``lead``, bounded frames or the
    functions in :mod:`tallyforge.functions.series`. ``order_by`` must have no ties. See
    :func:`tallyforge.operators.ordering.running_totals` for the other arguments.

    A standard window would sort an entire series in one task. Instead, each series is split into
    chunks and boundary rows are replicated to neighbouring chunks. These overlap rows complete the
    window frames and are then dropped, so the result matches that of a standard window.
    """
    chunker = RangeChunker(df if guide is None else guide, [*by, *order_by])
    split_df = chunker.label(chunker.divided_groups(df, by))
    bounds = ((preceding, True), (following, False))
    overlaps = [
        _replicate_boundary_rows(split_df, order_by, by, n, forward)
        for n, forward in bounds
        if n
    ]
    base_df = chunker.label(df).withColumn(_IS_OVERLAP, F.lit(False))
    window = Window.partitionBy(*by, CHUNK).orderBy(*order_by)
    result = chunker.spread(union_by_name([base_df, *overlaps]), by).withColumns(
        dict(window_fn(window))
    )
    return result.filter(~F.col(_IS_OVERLAP)).drop(CHUNK, _IS_OVERLAP)


def _replicate_boundary_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    n_rows: int,
    forward: bool,
) -> DataFrame:
    """Copy rows within ``n_rows`` of a boundary to later chunks if ``forward``, else earlier ones.

    A chunk may have fewer than ``n_rows`` rows, so each row is copied to every chunk up to the one
    containing the row ``n_rows`` positions away. The boundary rows alone determine that chunk.
    """

    def sort_exprs(columns: Sequence[ColumnOrName], ascending: bool) -> list[Column]:
        return [
            column.asc() if ascending else column.desc()
            for column in map(as_column, columns)
        ]

    chunk_window = Window.partitionBy(*by, CHUNK).orderBy(
        *sort_exprs(order_by, not forward)
    )
    boundary_df = df.withColumn("_depth", F.row_number().over(chunk_window)).filter(
        f"_depth <= {n_rows}"
    )
    window = Window.partitionBy(*by).orderBy(*sort_exprs(order_by, forward))
    last_chunk = F.coalesce(
        F.lead(CHUNK, n_rows).over(window), F.last(CHUNK).over(whole(window))
    )
    return (
        boundary_df.withColumn("_furthest", last_chunk)
        .withColumn("_host", F.explode(F.sequence(CHUNK, "_furthest")))
        .filter(F.col("_host") != F.col(CHUNK))
        .withColumns({CHUNK: F.col("_host"), _IS_OVERLAP: F.lit(True)})
        .drop("_depth", "_furthest", "_host")
    )
