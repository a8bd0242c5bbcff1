"""Cleaning rules for the field-sales tables, and a report of the rows they affect."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import Bounds, is_outside, null_if_outside
from tallyforge.functions.text import is_blank, strip_text, normalize_text
from tallyforge.functions.times import (
    ISO_DATE,
    NAMED_MONTH,
    US_DATE,
    month_start,
    parse_date,
    parse_date_strict,
)
from tallyforge.operators.cleaning import (
    with_column_no_pushdown,
    drop_out_of_range,
    fill_with_median,
    deduplicate,
)
from tallyforge.operators.joins import skew_safe_join, union_by_name
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.summaries import SKETCH_ACCURACY
from tallyforge.sources.tables import get_lookup_entries
from tallyforge.sources.workspace import materialize

CALL_DATE_FORMATS = (ISO_DATE, US_DATE, NAMED_MONTH)

# The sales period, and valid ranges for call durations, potential scores and monthly script counts.
PERIOD = (date(2024, 1, 1), date(2024, 12, 31))
CALL_MINUTES = (0, 120)
POTENTIAL_SCORES = (None, 100)
SCRIPT_COUNTS = (0, 150)


def clean_regions(ref_lists: DataFrame) -> DataFrame:
    """Build the region dimension with normalized names."""
    return get_lookup_entries(ref_lists, "region").select(
        F.col("entry_id").alias("region_id"),
        normalize_text("entry_name").alias("region"),
        "market_size",
    )


def clean_products(ref_lists: DataFrame) -> DataFrame:
    """Build the product dimension with normalized names."""
    return get_lookup_entries(ref_lists, "product").select(
        F.col("entry_id").alias("product_id"),
        normalize_text("entry_name").alias("product"),
        F.col("category").alias("therapy_area"),
        F.col("list_price_usd").alias("list_price"),
    )


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``region`` name for each row's ``region_id``, or null if there is no match."""
    return df.join(regions.select("region_id", "region"), "region_id", "left")


def calls_in_period(calls: DataFrame, period: Bounds = PERIOD) -> DataFrame:
    """Parse call dates and drop calls outside the period, keeping those with a null date."""
    parsed_calls = with_column_no_pushdown(
        calls, "call_date", parse_date("call_date", CALL_DATE_FORMATS)
    )
    return drop_out_of_range(parsed_calls, "call_date", period)


def clean_calls(
    calls: DataFrame, period: Bounds = PERIOD, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate in-period calls, add the month, trim the channel and null out invalid durations.

    If ``columns`` is given, only those columns and ``call_id`` are read and shuffled.
    """
    normalized_calls = calls_in_period(calls, period).select(
        "call_id",
        "rep_id",
        "hcp_id",
        "call_date",
        month_start("call_date").alias("call_month"),
        strip_text("call_type").alias("call_type"),
        null_if_outside("duration_min", CALL_MINUTES).alias("duration_min"),
    )
    return deduplicate(normalized_calls, ["call_id"], columns)


def calls_with_durations(
    calls: DataFrame,
    period: Bounds = PERIOD,
    columns: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Apply :func:`clean_calls` and impute missing durations with the channel median."""
    call_durations = clean_calls(calls, period, ["call_type", "duration_min"])
    median_source = materialize(call_durations.drop("call_id"))
    cleaned_calls = clean_calls(
        calls, period, [*columns, "call_type", "duration_min"] if columns else ()
    )
    return fill_with_median(
        cleaned_calls, "duration_min", ["call_type"], exact, source=median_source
    )


def duration_fill_values(calls: DataFrame) -> DataFrame:
    """Summarize cleaned durations per channel: non-null and null counts, and approximate median."""
    return (
        calls.dropna(subset="call_type")
        .groupBy("call_type")
        .agg(
            F.count("duration_min").alias("n_usable"),
            F.count_if(F.isnull("duration_min")).alias("n_to_fill"),
            F.percentile_approx("duration_min", 0.5, SKETCH_ACCURACY).alias(
                "fill_value"
            ),
        )
    )


def duration_quartiles(calls: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute exact quartiles of cleaned call durations per channel.

    ``n_outliers`` counts calls more than ``iqr_multiplier`` IQRs below Q1 or above Q3 (Tukey's
    fences). These pass the fixed range check but are still unusual for their channel.
    """
    durations = materialize(calls.select("call_type", "duration_min").dropna())
    probabilities = {
        name: Fraction(n, 4)
        for n, name in enumerate(("q1_min", "median_min", "q3_min"), 1)
    }
    quartiles = exact_quantiles(durations, "duration_min", probabilities, ["call_type"])
    q1, q3 = F.col("q1_min"), F.col("q3_min")
    is_inlier = F.col("duration_min").between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    return (
        skew_safe_join(durations, quartiles, ["call_type"])
        .groupBy("call_type", F.col("n").alias("n_calls"), *probabilities)
        .agg(F.count_if(~is_inlier).alias("n_outliers"))
    )


def fill_potentials(doctors: DataFrame) -> DataFrame:
    """Add ``potential_filled``, imputing missing or out-of-range scores with the median."""
    validated_doctors = doctors.withColumn(
        "potential_filled", null_if_outside("potential_score", POTENTIAL_SCORES)
    )
    return fill_with_median(validated_doctors, "potential_filled")


def clean_prescriptions(
    prescriptions: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with out-of-range counts and deduplicate. An unparseable month fails the job.

    If ``columns`` is given, only those columns and ``script_id`` are read and shuffled.
    """
    valid_scripts = drop_out_of_range(prescriptions, "script_count", SCRIPT_COUNTS)
    parsed_scripts = valid_scripts.withColumn(
        "script_month", parse_date_strict("script_month")
    )
    return deduplicate(parsed_scripts, ["script_id"], columns)


def cleaning_report(
    reps: DataFrame,
    doctors: DataFrame,
    calls: DataFrame,
    prescriptions: DataFrame,
    period: Bounds = PERIOD,
) -> DataFrame:
    """Count the raw rows each rule drops, nulls, fills or flags, excluding rows dropped earlier."""
    row_count = F.count("*").alias("copies")
    duplicate_count = total(F.col("copies") - 1)
    is_dropped = F.col("dropped")

    call_flags = calls.groupBy(
        "call_id",
        is_outside(parse_date("call_date", CALL_DATE_FORMATS), period).alias("dropped"),
        is_outside("duration_min", CALL_MINUTES).alias("nulled"),
    )
    script_flags = prescriptions.groupBy(
        "script_id", is_outside("script_count", SCRIPT_COUNTS).alias("dropped")
    )
    score_out_of_range = is_outside("potential_score", POTENTIAL_SCORES)
    return union_by_name(
        [
            _count_rows_per_rule(
                call_flags.agg(row_count),
                duplicate_calls=duplicate_count,
                calls_out_of_period=F.count_if(is_dropped),
                durations_nulled=F.count_if(~is_dropped & F.col("nulled")),
                calls_kept=F.count_if(~is_dropped),
            ),
            _count_rows_per_rule(
                script_flags.agg(row_count),
                duplicate_scripts=duplicate_count,
                scripts_out_of_range=F.count_if(is_dropped),
                scripts_kept=F.count_if(~is_dropped),
            ),
            _count_rows_per_rule(
                doctors,
                potentials_nulled=F.count_if(score_out_of_range),
                potentials_filled=F.count_if(
                    score_out_of_range | F.isnull("potential_score")
                ),
            ),
            _count_rows_per_rule(reps, emails_missing=F.count_if(is_blank("email"))),
        ]
    )


def _count_rows_per_rule(df: DataFrame, **counts: Column) -> DataFrame:
    wide_counts = df.agg(*(count.alias(rule) for rule, count in counts.items()))
    return wide_counts.unpivot([], list(counts), "rule", "n_rows")
