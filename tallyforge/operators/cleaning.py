"""Data cleaning: deduplication, text normalization, time parsing, range checks and imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import Bounds, is_outside, null_if_outside
from tallyforge.functions.text import normalize_text
from tallyforge.functions.times import TimeFormat, parse_time
from tallyforge.operators.joins import skew_safe_join, union_by_name
from tallyforge.operators.partitions import estimate_load, reads_large_input, spread
from tallyforge.operators.summaries import approximate_median, exact_median


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for a single table.

    key: deduplication key, shared only by duplicate rows; if empty, entire rows are compared.
    names: string columns to normalize.
    times: string columns to parse as timestamps, with their formats; unparseable values become null.
    bounds: valid range per column; out-of-range values become null.
    fills: default value per column, used to replace nulls.
    """

    key: Sequence[str] = ()
    names: Sequence[str] = ()
    times: Mapping[str, Sequence[TimeFormat]] = field(default_factory=dict)
    bounds: Mapping[str, Bounds] = field(default_factory=dict)
    fills: Mapping[str, object] = field(default_factory=dict)

    def fix_values(self, raw_df: DataFrame) -> DataFrame:
        """Apply the value rules without deduplicating, so no shuffle is needed."""
        return raw_df.withColumns(
            {name: normalize_text(name) for name in self.names}
            | {name: parse_time(name, formats) for name, formats in self.times.items()}
            | {
                name: null_if_outside(name, bounds)
                for name, bounds in self.bounds.items()
            }
            | {
                name: F.coalesce(name, F.lit(value))
                for name, value in self.fills.items()
            }
        )

    def clean(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate and apply the value rules; see :func:`deduplicate` for ``columns``.

        Without a key, deduplication uses raw values, so rows that only match after cleaning are kept.
        """
        if self.key:
            return deduplicate(self.fix_values(raw_df), self.key, columns)
        return self.fix_values(raw_df.distinct()).select(*(columns or raw_df.columns))

    def count_changes(self, raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
        """Return one row with ``clean_rows`` and the number of values affected by each rule type.

        Only raw rows affected by a rule are shuffled for deduplication.
        """
        change_flags = {
            "names_changed": [
                normalize_text(name) != F.col(name) for name in self.names
            ],
            "values_nulled": [is_outside(*rule) for rule in self.bounds.items()],
            "values_filled": [F.isnull(name) for name in self.fills],
        }
        change_counts = F.struct(
            *(
                _count_true(flags).alias(metric)
                for metric, flags in change_flags.items()
            )
        )
        flagged = raw_df.select(
            *(self.key or raw_df.columns), F.inline(F.array(change_counts))
        )
        changed = (
            flagged.filter(F.greatest(*change_flags) > 0)
            .distinct()
            .select(*change_flags)
        )
        null_times = _count_true(map(F.isnull, self.times)).alias("null_times")
        metrics = [
            "clean_rows",
            "names_changed",
            "null_times",
            "values_nulled",
            "values_filled",
        ]
        combined = union_by_name(
            [changed, cleaned_df.select(F.lit(1).alias("clean_rows"), null_times)]
        )
        return combined.agg(*(total(name).alias(name) for name in metrics))


def deduplicate(
    df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are duplicates.

    The result contains the key and ``columns``, or all columns if ``columns`` is empty.

    Hash aggregation supports strings only as grouping keys; string values force a sort on both
    sides of the shuffle. String columns are therefore added to the key. Spark still prunes other
    unused columns, but unused string columns must be omitted from ``columns``.

    Duplicates are rare, so map-side aggregation would buffer a task's entire input. For large
    inputs, rows are repartitioned first, with the shuffle sized from the keys. Only hot keys are
    still deduplicated map-side.
    """
    projected = df.select(*key, *columns) if columns else df
    string_cols = [
        name
        for name, dtype in projected.dtypes
        if dtype == "string" and name not in key
    ]
    if reads_large_input(projected):
        n_rows, hot_key_hashes = estimate_load(projected, key)
        if hot_key_hashes:
            is_hot_key = F.xxhash64(*key).isin(hot_key_hashes)
            deduped_hot_rows = projected.filter(is_hot_key).dropDuplicates(
                [*key, *string_cols]
            )
            projected = union_by_name([projected.filter(~is_hot_key), deduped_hot_rows])
        projected = spread(projected, key, n_rows)
    return projected.dropDuplicates([*key, *string_cols])


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown of its expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot push one below a generator, so a single-element ``explode`` prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def parse_and_filter_timestamps(
    df: DataFrame, name: str, formats: Sequence[TimeFormat]
) -> DataFrame:
    """Parse a string column as timestamps and drop rows where it is null or unparseable."""
    return with_column_no_pushdown(df, name, parse_time(name, formats)).filter(
        F.col(name).isNotNull()
    )


def drop_out_of_range(df: DataFrame, name: str, bounds: Bounds) -> DataFrame:
    """Drop rows whose value is outside the inclusive bounds. Nulls are kept."""
    value, (low, high) = F.col(name), bounds
    if low is not None:
        df = df.filter(value.isNull() | (value >= low))
    if high is not None:
        df = df.filter(value.isNull() | (value <= high))
    return df


def fill_with_median(
    df: DataFrame,
    name: str,
    by: Sequence[str] = (),
    exact: bool = True,
    source: DataFrame | None = None,
) -> DataFrame:
    """Impute a column's nulls with its median, computed globally or per ``by`` group.

    Nulls remain in all-null groups and in rows with a null in ``by``. ``exact=False`` uses
    approximate medians. ``source`` is an optional narrower DataFrame of the same rows to compute
    the medians from.
    """
    medians = (exact_median if exact else approximate_median)(source or df, name, by)
    if not by:
        return df.withColumn(name, F.coalesce(name, F.lit(medians.first()["median"])))
    medians = medians.dropna(subset=list(by)).withColumnRenamed("median", "_median")
    with_medians = skew_safe_join(df, medians, by, guide=source)
    return with_medians.withColumn(name, F.coalesce(name, "_median")).drop("_median")


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
