"""Running totals, ranking and deduplication without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column, sort_key
from tallyforge.functions.series import preceding_window, cumulative_window
from tallyforge.operators.chunks import CHUNK, RangeChunker
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each entry in ``totals``.

    Rows are sorted by ``order_by`` ascending, nulls first, within each ``by`` group or globally.
    Negate a numeric column to sort descending, and end ``order_by`` with a tie-breaker. Sum
    ``lit(1)`` to get row numbers. Null values count as 0.

    A standard window would sort an entire group in one task. Instead, rows are range-partitioned on
    ``(by, order_by)`` into similarly sized chunks, so a skewed group spans many. Each chunk is
    summed independently, then offset by its group's total from earlier chunks. At most one group
    crosses each boundary, so the offsets table has at most two rows per boundary and is broadcast.

    ``df`` is read several times and must be deterministic. If it is expensive to compute, either
    materialize it or pass a cheaper DataFrame with a similar key distribution as ``guide``, which
    only determines the chunk boundaries and does not affect the result.
    """
    chunker = RangeChunker(df if guide is None else guide, [*by, *order_by])
    sums = {name: F.sum(F.coalesce(value, F.lit(0))) for name, value in totals.items()}

    preceding_chunks = preceding_window(Window.partitionBy(*by).orderBy(CHUNK))
    offsets = (
        chunker.label(chunker.divided_groups(df, by))
        .groupBy(*by, CHUNK)
        .agg(
            *(
                F.sum(sums[name]).over(preceding_chunks).alias(f"_carry_{name}")
                for name in sums
            )
        )
    )
    chunk_window = cumulative_window(Window.partitionBy(*by, CHUNK).orderBy(*order_by))
    chunked = chunker.spread(chunker.label(df), by)
    partial_sums = chunked.withColumns(
        {name: sums[name].over(chunk_window) for name in sums}
    )
    result = lookup_join(partial_sums, F.broadcast(offsets), [*by, CHUNK]).withColumns(
        {name: F.col(name) + F.coalesce(f"_carry_{name}", F.lit(0)) for name in sums}
    )
    return result.drop(CHUNK, *(f"_carry_{name}" for name in sums))


def running_peaks(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    by: Sequence[str],
    guide: DataFrame | None = None,
) -> DataFrame:
    """Return each group's ``n_rows``, ``total`` of ``value`` and maximum running total (``peak``).

    See :func:`running_totals` for the arguments. Each chunk is reduced to its total and peak, which
    is enough to combine chunks, so this takes one pass where :func:`running_totals` takes two.
    """
    chunker = RangeChunker(df if guide is None else guide, [*by, *order_by])
    value_sum = F.sum(F.coalesce(value, F.lit(0)))
    chunk_window = cumulative_window(Window.partitionBy(*by, CHUNK).orderBy(*order_by))
    offset = F.sum(value_sum).over(
        preceding_window(Window.partitionBy(*by).orderBy(CHUNK))
    )
    chunk_stats = (
        chunker.spread(chunker.label(df), by)
        .withColumn("_running", value_sum.over(chunk_window))
        .groupBy(*by, CHUNK)
        .agg(
            F.count("*").alias("n_rows"),
            value_sum.alias("total"),
            (F.coalesce(offset, F.lit(0)) + F.max("_running")).alias("peak"),
        )
    )
    return chunk_stats.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )


def cumulative_counts(
    df: DataFrame,
    value: ColumnOrName,
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return cumulative counts per group and distinct non-null ``value``, for exact ranking.

    Each aggregate in ``counts`` produces three columns: ``<name>`` for rows with that value,
    ``<name>_through`` for rows up to and including it, and ``<name>_total`` for the whole group.
    ``df`` is read once, and the distinct values are passed to :func:`running_totals`.
    """
    value = as_column(value)
    counts_df = materialize(
        df.filter(value.isNotNull())
        .groupBy(*by, value.alias("value"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    cumulative = running_totals(
        counts_df, ["value"], {f"{name}_through": name for name in counts}, by
    )
    totals = counts_df.groupBy(*by).agg(
        *(F.sum(name).alias(f"{name}_total") for name in counts)
    )
    return lookup_join(cumulative, totals, by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` ascending, nulls last.

    Uses an aggregate instead of a window, so a hot key is pre-aggregated to one row per task.
    """
    nulls_last = [
        expr for column in order_by for expr in (as_column(column).isNull(), column)
    ]
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        F.min_by(payload, sort_key(nulls_last)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its own top k."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
