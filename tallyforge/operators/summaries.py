"""Medians, frequencies, histograms, concentration metrics and integer apportionment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import key_of_max, total
from tallyforge.functions.columns import ColumnOrName, as_column
from tallyforge.functions.numbers import percent
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import cumulative_counts, running_totals
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.sources.workspace import materialize

# Limits the quantile sketch's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    Averages the two middle values if the count is even.
    See :func:`tallyforge.operators.quantiles.exact_quantiles`.
    """
    return exact_quantiles(df, value, {"median": Fraction(1, 2)}, by).drop("n")


def approximate_median(
    df: DataFrame, value: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each group's ``median`` in a single pass using a fixed-size sketch."""
    return df.groupBy(*by).agg(
        F.percentile_approx(value, 0.5, SKETCH_ACCURACY).alias("median")
    )


def explode_dimensions(df: DataFrame, labels: Mapping[str, ColumnOrName]) -> DataFrame:
    """Explode each row into one row per named ``dimension`` with a non-null string ``label``.

    Grouping by those two columns then gives several breakdowns from one scan.
    """
    pairs = [
        F.struct(F.lit(name).alias("dimension"), as_column(label).alias("label"))
        for name, label in labels.items()
    ]
    return df.select("*", F.inline(F.array(*pairs))).filter(F.col("label").isNotNull())


def with_share(
    df: DataFrame, value: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: each row's ``value`` as a percentage of the overall or group total."""
    df = materialize(df)
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    return (
        lookup_join(df, totals, by)
        .withColumn(output_col, percent(value, "_total"))
        .drop("_total")
    )


def most_frequent(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the mode of ``value`` for each group, breaking ties by the smallest value.

    Also returns the mode's frequency (``top_count``), the group's row count (``n_rows``) and its
    distinct value count (``n_values``).
    """
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_n"))
    return counts.groupBy(*by).agg(
        key_of_max(value, "_n").alias(value),
        F.max("_n").alias("top_count"),
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_values"),
    )


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Count the non-null values in equal-width bins between their minimum and maximum.

    Returns ``bin``, ``bin_low``, ``bin_high`` and ``n``, including empty bins. Each bin includes
    its lower edge, and the last also includes its upper edge. If all values are equal, the range
    has width 1 and is centred on that value.
    """
    values = materialize(df.select(value).dropna())
    bounds = values.agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    return _count_bins(lookup_join(values, bounds), value, bins, by=())


def series_histograms(
    df: DataFrame, value: str, bins: int, by: Sequence[str]
) -> DataFrame:
    """Compute a :func:`histogram` for each bounded-length series in a single shuffle."""
    window = Window.partitionBy(*by)
    bounds = {"_min": F.min(value).over(window), "_max": F.max(value).over(window)}
    return _count_bins(df.dropna(subset=value).withColumns(bounds), value, bins, by)


def concentration_curve(df: DataFrame, key: str, value: str) -> DataFrame:
    """Build a Lorenz-style curve over entities, ordered by ``value`` descending, then ``key``.

    Adds ``position`` and ``cum_value``, plus their percentage equivalents ``cum_entity_pct`` and
    ``cum_value_pct``.
    """
    entities = materialize(df.select(key, value))
    ranked = running_totals(
        entities, [-F.col(value), key], {"position": F.lit(1), "cum_value": value}
    )
    totals = entities.agg(F.count("*").alias("_entities"), F.sum(value).alias("_total"))
    return lookup_join(ranked, totals).select(
        *ranked.columns,
        percent("position", "_entities").alias("cum_entity_pct"),
        percent("cum_value", "_total").alias("cum_value_pct"),
    )


def top_share(
    df: DataFrame, value: str, fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Compute the share of the total held by the top ``fraction`` of rows (count rounded down).

    Returns one row with ``n_rows``, ``top_rows``, ``top_total``, ``total`` and ``top_share_pct``.
    Only distinct values are sorted, since ties at the cutoff do not affect the result.
    """
    counts = cumulative_counts(df, value, {"n": F.count("*")})
    top_n = F.expr(f"n_total * {fraction.numerator} DIV {fraction.denominator}")
    n_larger = F.col("n_total") - F.col("n_through")
    n_selected = F.greatest(F.least("n", top_n - n_larger), F.lit(0))
    return counts.agg(
        total("n").alias("n_rows"),
        total(n_selected).alias("top_rows"),
        total(n_selected * F.col("value")).alias("top_total"),
        total(F.col("n") * F.col("value")).alias("total"),
    ).withColumn("top_share_pct", percent("top_total", "total"))


def apportion(
    df: DataFrame, units: int, weight: str, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: integer allocations proportional to ``weight`` that sum to ``units``.

    Uses the largest remainder (Hamilton) method: quotas are rounded down and the remaining units go
    to the largest remainders, with ties broken by larger weight, then smaller ``key``. Null and
    negative weights count as 0, and at least one weight must be positive. Materialize ``df`` first
    if it is expensive to compute.
    """
    max_weight = df.agg(F.max(weight)).first()[0]
    if max_weight is None or max_weight <= 0:
        raise ValueError(f"no row has a positive {weight}")
    scaled = F.greatest(F.col(weight), F.lit(0)) / max_weight
    # Sum as decimals so the total is order-independent and tie-breaking is deterministic.
    total_weight = float(df.agg(F.sum(scaled.cast("decimal(28,24)"))).first()[0])
    quota = scaled * units / total_weight
    remaining_units = units - df.agg(F.sum(F.floor(quota))).first()[0]
    ranked = running_totals(
        df, [F.floor(quota) - quota, -scaled, key], {"_place": F.lit(1)}
    )
    extra_unit = (F.col("_place") <= remaining_units).cast("long")
    return ranked.withColumn(output_col, F.floor(quota) + extra_unit).drop("_place")


def _count_bins(
    with_bounds: DataFrame, value: str, bins: int, by: Sequence[str]
) -> DataFrame:
    """Compute a histogram from rows that already have their group's ``_min`` and ``_max``."""
    low = F.col("_min").cast("double")
    span = F.col("_max").cast("double") - F.col("_min")
    # Multiply before dividing so integers fall on the correct side of fractional bin edges.
    bin_index = F.least(F.floor((F.col(value) - low) * bins / span), F.lit(bins - 1))
    bin_index = F.when(span == 0, bins // 2).otherwise(bin_index).cast("int")
    counts = with_bounds.groupBy(*by, "_min", "_max", bin_index.alias("bin")).count()
    per_group = counts.groupBy(*by).agg(
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_counts"),
    )

    def bin_edge(index: Column) -> Column:
        return F.when(span == 0, low - 0.5 + index / bins).otherwise(
            low + index * span / bins
        )

    return per_group.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        "bin",
        bin_edge(F.col("bin")).alias("bin_low"),
        bin_edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)).alias("n"),
    )
