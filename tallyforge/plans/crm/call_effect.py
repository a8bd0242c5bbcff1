"""Measures of association between sales calls and prescriptions. These are not causal estimates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import null_if_outside, safe_divide
from tallyforge.operators.joins import attach_totals, lookup_join
from tallyforge.operators.regression import (
    fit_controlled,
    fit_line,
    line_points,
    evaluate_line,
)
from tallyforge.operators.summaries import exact_median
from tallyforge.plans.crm.cleaning import PERIOD, POTENTIAL_SCORES
from tallyforge.plans.crm.segments import potential_band
from tallyforge.sources.workspace import materialize


def call_effect(activity: DataFrame) -> DataFrame:
    """Regress scripts on calls across all doctors, with and without controlling for potential.

    Reps may favour high-potential doctors; the controlled slope adjusts for this confounding.
    """
    doctors = materialize(
        activity.select("total_scripts", "n_calls", "potential_filled")
    )
    unadjusted = fit_line(doctors, "total_scripts", "n_calls").select(
        F.col("n").alias("n_doctors"),
        "r",
        "intercept",
        "slope",
        "r_squared",
        "slope_se",
        "p_value",
    )
    controlled = fit_controlled(
        doctors, "total_scripts", "n_calls", ["potential_filled"]
    ).select(
        F.col("slope").alias("controlled_slope"),
        F.col("r_squared").alias("controlled_r_squared"),
    )
    return lookup_join(unadjusted, controlled)


def trend_line(activity: DataFrame, n_points: int = 100) -> DataFrame:
    """Return points on the unadjusted regression line over the observed range of call counts."""
    line = line_points(fit_line(activity, "total_scripts", "n_calls"), n_points)
    return line.withColumnsRenamed({"x": "calls", "y": "predicted_scripts"})


def region_trend_lines(activity: DataFrame) -> DataFrame:
    """Return the unadjusted regression line and its endpoints for each ``region``."""
    fits = fit_line(
        activity.dropna(subset="region"), "total_scripts", "n_calls", ["region"]
    )
    return fits.select(
        "region",
        F.col("n").alias("n_doctors"),
        "intercept",
        "slope",
        "r_squared",
        *(
            F.col(f"x_{bound}").cast("long").alias(f"{bound}_calls")
            for bound in ("min", "max")
        ),
        *(
            evaluate_line(f"x_{bound}").alias(f"scripts_at_{bound}")
            for bound in ("min", "max")
        ),
    )


def call_break_even(
    doctors: DataFrame, calls: DataFrame, prescriptions: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate marginal revenue per call at list price, by specialty and potential band.

    This is the break-even cost of a call, also reported per hour of call time. ``doctors`` must
    include ``potential_filled`` and ``calls`` must have imputed durations. Products without a price
    contribute no revenue.
    """
    minutes = F.sum("duration_min")
    with_calls = attach_totals(
        doctors, calls, "hcp_id", n_calls=F.count("*"), minutes=minutes
    )
    scripts = prescriptions.groupBy("hcp_id", "product_id").agg(
        F.sum("script_count").alias("n")
    )
    with_prices = lookup_join(
        scripts, products.select("product_id", "list_price"), ["product_id"]
    )
    revenue = F.sum(F.col("n") * F.col("list_price").cast("double"))
    with_revenue = attach_totals(with_calls, with_prices, "hcp_id", revenue=revenue)
    sum_cols = {
        "total_calls": "n_calls",
        "call_minutes": "minutes",
        "revenue_usd": "revenue",
    }
    fits = fit_line(
        with_revenue.withColumn("band", potential_band()),
        "revenue",
        "n_calls",
        ["specialty", "band"],
        **{name: F.sum(source) for name, source in sum_cols.items()},
    )
    calls_per_hour = safe_divide(60 * F.col("total_calls"), "call_minutes")
    return fits.select(
        "specialty",
        "band",
        F.col("n").alias("n_doctors"),
        *sum_cols,
        F.col("slope").alias("break_even_per_call"),
        (F.col("slope") * calls_per_hour).alias("break_even_per_hour"),
    )


def lag_effect(
    doctors: DataFrame,
    calls: DataFrame,
    prescriptions: DataFrame,
    lags: Sequence[int] = (0, 1),
    period: tuple[date, date] = PERIOD,
) -> DataFrame:
    """Regress doctors' monthly scripts on their lagged call counts, for each lag in months.

    Months without activity count as 0. Months are pivoted into columns with one row per doctor, so
    the doctor-by-month grid exists only within tasks and is never shuffled.
    """
    first, last = (12 * day.year + day.month - 1 for day in period)
    months = [
        date(ordinal // 12, ordinal % 12 + 1, 1) for ordinal in range(first, last + 1)
    ]

    def build_monthly_totals(
        prefix: str, value: Column, month_col: str
    ) -> dict[str, Column]:
        month_filters = (F.col(month_col) == month for month in months)
        return {
            f"{prefix}_{index}": total(value, cond)
            for index, cond in enumerate(month_filters)
        }

    monthly_calls = build_monthly_totals("calls", F.lit(1), "call_month")
    monthly_scripts = build_monthly_totals(
        "scripts", F.col("script_count"), "script_month"
    )
    pivoted = attach_totals(doctors.select("hcp_id"), calls, "hcp_id", **monthly_calls)
    pivoted = attach_totals(pivoted, prescriptions, "hcp_id", **monthly_scripts)
    pairs = [
        F.struct(
            F.lit(lag).alias("lag_months"),
            F.col(f"calls_{index}").alias("calls"),
            F.col(f"scripts_{index + lag}").alias("scripts"),
        )
        for lag in lags
        for index in range(len(months) - lag)
    ]
    fits = fit_line(
        pivoted.select(F.inline(F.array(*pairs))), "scripts", "calls", ["lag_months"]
    )
    all_lags = doctors.sparkSession.tvf.explode(F.lit(list(lags))).toDF("lag_months")
    return all_lags.join(fits, "lag_months", "left").select(
        "lag_months",
        F.coalesce("n", F.lit(0)).alias("n_pairs"),
        "r",
        "intercept",
        "slope",
    )


def matched_uplift(activity: DataFrame, band_width: float = 10) -> DataFrame:
    """Compare scripts between doctors with above-median call counts and matched controls.

    Doctors are matched on region, specialty and potential band. Each stratum is aggregated to
    counts and sums, which avoids pairwise matching.
    """
    band = F.floor(null_if_outside("potential_score", POTENTIAL_SCORES) / band_width)
    strata = ["region_id", "specialty", "band"]
    doctors = materialize(
        activity.withColumn("band", band).select(*strata, "n_calls", "total_scripts")
    )
    is_treated = F.col("n_calls") > F.col("median")
    stratum_stats = (
        lookup_join(doctors.dropna(subset=strata), exact_median(doctors, "n_calls"))
        .groupBy(*strata)
        .agg(
            F.count_if(is_treated).alias("treated"),
            F.count_if(~is_treated).alias("controls"),
            total("total_scripts", is_treated).alias("treated_scripts"),
            F.avg(F.when(~is_treated, F.col("total_scripts"))).alias("control_scripts"),
        )
    )
    expected_scripts = F.sum(F.col("treated") * F.col("control_scripts"))
    summary = stratum_stats.filter(
        (F.col("treated") > 0) & (F.col("controls") > 0)
    ).agg(
        F.count("*").alias("n_groups"),
        total("treated").alias("n_treated"),
        total("controls").alias("n_controls"),
        safe_divide(F.sum("treated_scripts"), F.sum("treated")).alias("treated_mean"),
        safe_divide(expected_scripts, F.sum("treated")).alias("control_mean"),
    )
    return summary.withColumn("uplift", F.col("treated_mean") - F.col("control_mean"))
