"""Skew-resistant join and union operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.columns import ColumnOrName
from tallyforge.sources.workspace import materialize_with_metrics

# Measured on JSON-serialized rows, which approximates their in-memory size.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Expected number of sampled rows for a key right at the hot-key threshold.
_HOT_KEY_SAMPLES = 100


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key, using null-safe equality.

    Without join keys, ``lookup_df`` must be a single row, such as global totals, and is attached as
    a scalar subquery. With keys, Spark broadcasts ``lookup_df`` if it is small enough. Otherwise
    the null-safe condition forces a new shuffle on both sides, even when one has just been
    aggregated by the join key, which lets adaptive query execution (AQE) split skewed partitions.
    """
    if not on:
        subquery = lookup_df.select(F.struct(*lookup_df.columns)).scalar()
        return (
            df.withColumn("_values", subquery).select("*", "_values.*").drop("_values")
        )
    aliases = {key: f"_lookup_{key}" for key in on}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def size_in_bytes() -> Column:
    """Return an aggregate of total row size, for comparison with ``BROADCAST_LIMIT_BYTES``."""
    return total(F.octet_length(F.to_json(F.struct("*"))))


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size is within ``limit_bytes``.

    AQE would also determine the size, but only after shuffling the large side of the join.
    No hint is added if the session has automatic broadcast joins disabled.
    """
    df, can_broadcast = _materialize_and_check_size(df, limit_bytes)
    return F.broadcast(df) if can_broadcast else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    guide: DataFrame | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run :func:`lookup_join` on a large fact table, handling skew regardless of session settings.

    ``lookup_df`` is broadcast if it is small enough. Otherwise :func:`find_hot_keys` identifies the
    hot keys and only their lookup rows are broadcast, so their fact rows are never shuffled, even
    if they are all duplicates. The remaining rows have no frequent keys and use a shuffle join.

    ``df`` is read twice if it has hot keys. If it is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as ``guide``; this does not affect the result.
    """
    lookup_df, can_broadcast = _materialize_and_check_size(lookup_df, limit_bytes)
    if can_broadcast:
        return lookup_join(df, F.broadcast(lookup_df), on)
    join_keys = [F.col(name).try_cast(df.schema[name].dataType) for name in on]
    hot_key_hashes = find_hot_keys(df if guide is None else guide, join_keys)
    if not hot_key_hashes:
        return lookup_join(df, lookup_df, on)
    is_hot_key = F.xxhash64(*join_keys).isin(hot_key_hashes)
    hot_df = lookup_join(
        df.filter(is_hot_key), F.broadcast(lookup_df.filter(is_hot_key)), on
    )
    return hot_df.unionByName(lookup_join(df.filter(~is_hot_key), lookup_df, on))


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[int]:
    """Return the ``xxhash64`` of each key that would fill at least half a shuffle partition.

    Keys are detected from a bounded sample, and at most four per partition are returned. A key
    near the threshold may be misclassified, but a much more frequent one will not be missed.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(2 * n_partitions * _HOT_KEY_SAMPLES / max(df.count(), 1), 1.0)
    counts = df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_keys = counts.filter(F.col("count") >= _HOT_KEY_SAMPLES).orderBy(
        F.desc("count"), "key"
    )
    return [row.key for row in hot_keys.take(4 * n_partitions)]


def attach_totals(
    entities: DataFrame, facts: DataFrame, key: str, **totals: Column
) -> DataFrame:
    """Join named aggregates of ``facts`` to each entity, defaulting to 0 if it has no facts.

    Facts are aggregated before the join, so it sees one row per key regardless of skew.
    """
    totals_df = facts.groupBy(key).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return entities.join(totals_df, key, "left").fillna(0, subset=list(totals))


def align_totals(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Combine DataFrames of totals into one row per key, filling missing measures with 0.

    Equivalent to a chain of full outer joins, but needs only one shuffle.
    """
    unioned = union_by_name(dfs)
    measures = [name for name in unioned.columns if name != key]
    return unioned.groupBy(key).agg(*(total(name).alias(name) for name in measures))


def _materialize_and_check_size(
    df: DataFrame, limit_bytes: int
) -> tuple[DataFrame, bool]:
    """Return ``(df, can_broadcast)``, materializing ``df`` unless auto-broadcast is disabled."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df, False
    df, (size_bytes,) = materialize_with_metrics(df, size_in_bytes())
    return df, (size_bytes or 0) <= limit_bytes
