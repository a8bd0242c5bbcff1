"""Fact table, dimensions and KPIs for the market dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import last_non_null
from tallyforge.functions.times import decade_label
from tallyforge.operators.summaries import with_share
from tallyforge.plans.market.panel import with_risk_measures
from tallyforge.plans.star import round_columns
from tallyforge.sources.tables import get_lookup_entries

LEVELS = ("nominal_price", "real_price", "cape", "gauge", "gold_price", "rate_10y")
RATIOS = ("return_m", "real_return_m", "volatility_12m", "drawdown")

# Decimal places per column in the published monthly fact table.
FACT_DIGITS = dict.fromkeys(LEVELS, 2) | dict.fromkeys(RATIOS, 4)


def fact_market_monthly(panel: DataFrame) -> DataFrame:
    """Build the unrounded fact table: levels, returns, risk, year and decade per market month."""
    metrics = with_risk_measures(panel).withColumnRenamed("price", "nominal_price")
    year = F.year("month")
    return metrics.select(
        "market_id",
        "month",
        *LEVELS,
        *RATIOS,
        year.alias("year"),
        decade_label(year).alias("decade"),
    )


def dim_year(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by market and year.

    Values are first rounded to their published precision so both tables reconcile on a dashboard.
    """
    return (
        round_columns(fact, FACT_DIGITS)
        .groupBy("market_id", "year")
        .agg(
            F.avg("cape").alias("avg_cape"),
            F.avg("gauge").alias("avg_gauge"),
            last_non_null("real_price", "month").alias("year_end_real"),
            F.avg("volatility_12m").alias("avg_vol"),
        )
    )


def dim_sector(ref_lists: DataFrame) -> DataFrame:
    """Count index constituents per sector, weighting sectors by company count (not market cap)."""
    constituents = get_lookup_entries(ref_lists, "constituent").dropna(
        subset="category"
    )
    sectors = constituents.groupBy(F.col("category").alias("sector")).agg(
        F.count("*").alias("company_count")
    )
    return with_share(sectors, "company_count", "weight_pct")


def kpi_by_decade(monthly_df: DataFrame) -> DataFrame:
    """Compute each market's KPIs per decade, plus an ``all`` rollup.

    ``current_cape`` comes from the period's last month, so it is null until that month's CAPE is
    reported.
    """
    periods = F.array(decade_label(F.year("month")), F.lit("all"))
    return (
        with_risk_measures(monthly_df)
        .withColumn("decade", F.explode(periods))
        .groupBy("market_id", "decade")
        .agg(
            F.max("month").alias("last_month"),
            F.max_by("cape", "month").alias("current_cape"),
            (100 * F.min("drawdown")).alias("worst_drawdown_pct"),
            (100 * F.avg("volatility_12m")).alias("avg_volatility_pct"),
        )
    )
