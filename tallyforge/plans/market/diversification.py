"""Correlation of stock returns with gold, interest rates and the fear gauge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.series import lag_difference
from tallyforge.operators.regression import correlation_matrix, fit_line
from tallyforge.plans.market.panel import (
    market_month_window,
    with_gold_return,
    with_risk_measures,
)

ASSETS = {"stocks": "return_m", "gold": "gold_return_m", "rates": "rate_change"}


def cross_asset_correlation(
    panel: DataFrame, start_date: date = date(1990, 1, 1)
) -> DataFrame:
    """Compute per-market correlations of monthly stock returns, gold returns and rate changes.

    Changes are computed before filtering on ``start_date``, so the first month has a value.
    """
    changes = with_gold_return(with_risk_measures(panel)).withColumn(
        "rate_change", lag_difference("rate_10y", market_month_window())
    )
    matrix = correlation_matrix(
        changes.filter(F.col("month") >= start_date), ASSETS, ["market_id"]
    )
    return matrix.select(
        "market_id",
        F.col("a").alias("asset_a"),
        F.col("b").alias("asset_b"),
        F.col("n").alias("n_months"),
        F.col("r").alias("correlation"),
    )


def return_gauge_trend(panel: DataFrame) -> DataFrame:
    """Regress monthly return on the mean fear gauge per market; return the fit and correlation."""
    fits = fit_line(with_risk_measures(panel), "return_m", "gauge", ["market_id"])
    return fits.select(
        "market_id", F.col("n").alias("n_months"), "r", "intercept", "slope"
    )
