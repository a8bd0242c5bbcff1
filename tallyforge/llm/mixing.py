"""Mixing sources to target weights by Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import carried, restore_columns, materialize
from tallyforge.llm.texts import text_or_empty
from tallyforge.operators.joins import broadcast_if_small, lookup_join

# Explode copies in chunks of this size to avoid building one array of all of a document's copies.
_POISSON_CHUNK_SIZE = 1024


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mix and mean repetition ``rate`` per ``source``.

    Size is measured in characters plus one separator per document, so null and empty texts count as
    1. The full mix is ``epochs`` times the corpus size. ``weights`` are normalized to sum to 1 over
    the sources present; an omitted source gets 0, and the key ``None`` matches the null source. The
    default weight is ``size ** (1 / temperature)``, which upsamples small sources and downsamples
    large ones. Long texts are not truncated, duplicate rows count each time, other columns are
    ignored, and empty input returns no rows.
    """
    if any(not 0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes_df = materialize(
        docs.select(
            F.col(source).alias("source"),
            (F.length(text_or_empty(text)) + 1).alias("size"),
        )
        .groupBy("source")
        .agg(F.sum("size").alias("size")),
        "source-sizes",
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        schema = sizes_df.select("source", F.lit(0.0).alias("weight")).schema
        weights_df = docs.sparkSession.createDataFrame(rows, schema)
        weighted_df = lookup_join(sizes_df, weights_df, ["source"])
    totals_df = weighted_df.agg(
        F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")
    )
    target_share = F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0))
    rate = target_share * epochs * F.col("all_size") / F.col("size")
    return lookup_join(weighted_df, totals_df).select(
        "source", "size", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies globally.

    ``rates`` has one row per ``source`` with its mean ``rate``; see :func:`compute_repetition_rates`.
    The result has the columns of ``docs`` plus ``copy`` (zero-based), ``n_copies`` and the
    ``shuffle_key`` it is sorted by. These replace existing columns of the same names.

    Counts and order derive from a hash of ``seed``, id and text, so they are stable across
    partitionings and task retries, and a large source is spread evenly. Rows with the same id and
    text get the same draw, so their copies share shuffle keys and are adjacent, in undefined order.
    Null ids, texts and sources are ordinary values, and sources missing from ``rates`` are dropped.
    Texts are never truncated, and empty input returns no rows.
    """
    hashed_df = docs.select(
        *carried(docs),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), id_col, text).alias("draw"),
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    sampled_df = (
        lookup_join(
            hashed_df, broadcast_if_small(rates.select("source", "rate")), ["source"]
        )
        .withColumn("n_copies", poisson_quantile(uniform, F.col("rate")))
        .filter("n_copies > 0")
    )
    last_copy = F.col("n_copies") - 1
    chunk_start = F.col("run")
    copies_df = (
        sampled_df.withColumn(
            "run",
            F.explode(F.sequence(F.lit(0), last_copy, F.lit(_POISSON_CHUNK_SIZE))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _POISSON_CHUNK_SIZE - 1, last_copy),
                )
            ),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    )
    added_columns = {name: F.col(name) for name in ("copy", "n_copies", "shuffle_key")}
    return copies_df.select(*restore_columns(docs, added_columns)).orderBy(
        "shuffle_key"
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF reaches ``uniform``, or 0 for a null or zero mean.

    Only counts within ten standard deviations of the mean are evaluated, since the remaining mass
    is below double precision. Probabilities are kept in log space, so any mean is supported.
    """
    margin = 10 * F.sqrt(mean) + 10
    lower = F.greatest(F.floor(mean - margin), F.lit(0))
    upper = F.ceil(mean + margin)
    lower = F.when(lower >= 100, lower).otherwise(0)
    # Stirling's series, which is exact to double precision from 100 up.
    log_factorial = (
        lower * (F.log(lower) - 1)
        + F.log(2 * math.pi * lower) / 2
        + 1 / (12.0 * lower)
        - 1 / (360 * F.pow(lower, 3))
    )
    log_mass = (
        F.when(lower > 0, lower * F.log(mean) - log_factorial).otherwise(0.0) - mean
    )

    def build_state(count: Column, cdf: Column, log_mass: Column) -> Column:
        return F.struct(
            count.alias("count"), cdf.alias("below"), log_mass.alias("log_mass")
        )

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_mass"])
        increment = (cdf < uniform).cast("long")
        return build_state(
            acc["count"] + increment, cdf, acc["log_mass"] + F.log(mean / (count + 1))
        )

    final_state = F.aggregate(
        F.sequence(lower, upper), build_state(lower, F.lit(0.0), log_mass), update_state
    )
    return F.when(mean > 0, final_state["count"]).otherwise(0)
