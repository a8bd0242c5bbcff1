"""Test whether a high valuation (CAPE) predicts low real returns over the following years.

Consecutive ten-year windows share 119 of their 120 months, so ordinary least squares on all months
greatly understates standard errors. The other methods here each account for that overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import safe_divide
from tallyforge.functions.series import is_stride_start, whole
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.regression import fit_line, line_points, evaluate_line
from tallyforge.operators.serial_regression import (
    block_bootstrap,
    newey_west,
    pooled_slope,
    walk_forward,
)
from tallyforge.plans.market.panel import MONTHS_PER_YEAR, market_month_window
from tallyforge.sources.workspace import materialize

HORIZON_MONTHS = 120
MIN_OBSERVATIONS = 3

_REGRESSION_ARGS = {
    "y": "forward_return",
    "x": "cape",
    "order": "month",
    "by": ["market_id"],
}


def with_forward_return(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Add the annualised real return over the next ``horizon`` rows, dropping months without one.

    Only rows with both a CAPE and a real price are counted, so gaps extend the effective horizon.
    """
    valid_df = monthly_df.filter(F.isnotnull("cape") & F.isnotnull("real_price"))
    price_ratio = F.col("future_real_price") / F.col("real_price")
    return (
        valid_df.withColumn(
            "future_real_price",
            F.lead("real_price", horizon).over(market_month_window()),
        )
        .dropna(subset="future_real_price")
        .withColumn("forward_return", F.pow(price_ratio, MONTHS_PER_YEAR / horizon) - 1)
    )


def valuation_regression(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Regress forward return on CAPE, for all months and for a non-overlapping sample."""
    methods = F.when(
        is_stride_start(horizon, market_month_window()),
        F.lit(["all_months", "non_overlapping"]),
    ).otherwise(F.lit(["all_months"]))
    observations_df = with_forward_return(monthly_df, horizon).withColumn(
        "methods", methods
    )
    fits_df = fit_line(
        observations_df.withColumn("method", F.explode("methods")),
        "forward_return",
        "cape",
        ["market_id", "method"],
        first_month=F.min("month"),
        last_month=F.max("month"),
    )
    stat_columns = ["intercept", "slope", "r_squared", "slope_se", "p_value"]
    return fits_df.select(
        "market_id",
        "method",
        "n",
        "first_month",
        "last_month",
        *(F.when(_is_fitted(), F.col(name)).alias(name) for name in stat_columns),
    )


def valuation_newey_west(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Estimate the slope with a Newey-West standard error, using ``horizon`` lags."""
    return newey_west(
        with_forward_return(monthly_df, horizon), lags=horizon, **_REGRESSION_ARGS
    )


def valuation_bootstrap(
    monthly_df: DataFrame,
    horizon: int = HORIZON_MONTHS,
    replicates: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the slope, using blocks of ``horizon`` rows.

    A sample of one horizon or less has only one independent outcome, so its interval is unbounded.
    """
    observations_df = with_forward_return(monthly_df, horizon)
    intervals_df = block_bootstrap(
        observations_df,
        block=horizon,
        replicates=replicates,
        seed=seed,
        **_REGRESSION_ARGS,
    )
    return intervals_df.withColumn(
        "excludes_zero", (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    )


def valuation_across_markets(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS, significance: float = 0.05
) -> DataFrame:
    """Estimate a pooled slope over markets with a valid fit and count their negative slopes."""
    fits_df = materialize(valuation_newey_west(monthly_df, horizon))
    has_negative_slope = F.col("slope") < 0
    market_counts_df = fits_df.agg(
        F.count_if(has_negative_slope).alias("negative_markets"),
        F.count_if(has_negative_slope & (F.col("p_value") < significance)).alias(
            "significant_markets"
        ),
    )
    observations_df = with_forward_return(monthly_df, horizon).join(
        fits_df, "market_id", "left_semi"
    )
    pooled_fit_df = pooled_slope(
        observations_df, "forward_return", "cape", ["market_id"]
    )
    return lookup_join(pooled_fit_df, market_counts_df).select(
        F.col("n_series").alias("n_markets"),
        F.col("n").alias("n_observations"),
        *market_counts_df.columns,
        F.col("slope").alias("pooled_slope"),
        F.col("r_squared").alias("within_r_squared"),
        "slope_se",
        "p_value",
    )


def valuation_backtest(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compare monthly walk-forward regression forecasts with a historical-mean baseline."""
    forecasts_df = walk_forward(
        with_forward_return(monthly_df, horizon),
        delay=horizon,
        min_history=horizon,
        **_REGRESSION_ARGS,
    )

    def compute_rmse(forecast_column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(forecast_column) - F.col("forward_return"), 2)))

    errors_df = forecasts_df.groupBy("market_id").agg(
        F.count("*").alias("n_forecasts"),
        compute_rmse("line_forecast").alias("model_rmse"),
        compute_rmse("mean_forecast").alias("baseline_rmse"),
    )
    return errors_df.withColumn(
        "oos_r_squared", 1 - F.pow(safe_divide("model_rmse", "baseline_rmse"), 2)
    )


def forward_estimate(monthly_df: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Predict the forward return from each market's latest CAPE and flag extrapolation."""
    full_window = whole(market_month_window())
    cape_df = monthly_df.filter(F.isnotnull("cape")).withColumns(
        {
            "latest_month": F.last("month").over(full_window),
            "latest_cape": F.last("cape").over(full_window),
        }
    )
    group_columns = ["market_id", "latest_month", "latest_cape"]
    fits_df = fit_line(
        with_forward_return(cape_df, horizon), "forward_return", "cape", group_columns
    )
    return fits_df.filter(_is_fitted()).select(
        *group_columns,
        evaluate_line("latest_cape").alias("predicted_return"),
        F.col("y_mean").alias("mean_return"),
        (~F.col("latest_cape").between(F.col("x_min"), F.col("x_max"))).alias(
            "out_of_range"
        ),
    )


def valuation_trend_line(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS, n_points: int = 100
) -> DataFrame:
    """Return points along each market's regression line, spanning its observed CAPE range."""
    fits_df = fit_line(
        with_forward_return(monthly_df, horizon),
        "forward_return",
        "cape",
        ["market_id"],
    )
    points_df = line_points(fits_df.filter(_is_fitted()), n_points, ["market_id"])
    return points_df.withColumnsRenamed({"x": "cape", "y": "predicted_return"})


def _is_fitted() -> Column:
    return (F.col("n") >= MIN_OBSERVATIONS) & F.isnotnull("slope")
