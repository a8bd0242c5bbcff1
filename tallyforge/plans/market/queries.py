"""Market queries, each run for all markets against a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.market import (
    diversification,
    marts,
    panel,
    performance,
    portfolio,
    valuation,
)
from tallyforge.plans.market.export import export_market_star
from tallyforge.plans.star import export_from_parquet
from tallyforge.sources.tables import RawTables


def _load_clean_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.clean_index(RawTables(spark, data_dir)["market_index"])


def _load_panel(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    raw_tables = RawTables(spark, data_dir)
    quotes_df = (
        panel.filter_quotes(raw_tables["market_quotes"], series)
        if series
        else raw_tables["market_quotes"]
    )
    return panel.build_monthly_panel(raw_tables["market_index"], quotes_df)


def market_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned monthly index data combined with the volatility index and gold price."""
    return _load_panel(spark, data_dir)


def market_gauge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily volatility index to monthly means, including months with no quotes."""
    return panel.aggregate_monthly_gauge(RawTables(spark, data_dir)["market_quotes"])


def market_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly nominal, real and gold returns, and rolling 12-month volatility."""
    metrics_df = panel.with_gold_return(
        panel.with_risk_measures(_load_panel(spark, data_dir, "gold"))
    )
    return metrics_df.select(
        "market_id",
        "month",
        "return_m",
        "real_return_m",
        "gold_return_m",
        "volatility_12m",
    )


def market_worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's maximum and latest real drawdown."""
    return performance.worst_drawdown(_load_clean_index(spark, data_dir))


def market_underwater_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every real-price drawdown period with its depth and duration in months."""
    return performance.find_drawdown_periods(_load_clean_index(spark, data_dir))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available real price, volatility and drawdown for each market."""
    return performance.snapshot(_load_clean_index(spark, data_dir))


def market_real_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate of inflation-adjusted prices."""
    return performance.real_growth(_load_clean_index(spark, data_dir))


def market_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly real total return index (dividends reinvested) and its drawdown."""
    return performance.total_return(_load_clean_index(spark, data_dir))


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's latest CAPE and volatility index as percentiles of its own history."""
    return performance.regime(_load_panel(spark, data_dir, "gauge"))


def market_annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-year returns since 1928 and flag each market's five best and five worst."""
    return performance.annual_returns(_load_clean_index(spark, data_dir))


def market_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of monthly returns per market to show tail risk."""
    return performance.return_histogram(_load_clean_index(spark, data_dir))


def market_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's CAPE with its annualised ten-year forward real return."""
    return valuation.with_forward_return(_load_clean_index(spark, data_dir)).select(
        "market_id",
        "month",
        "cape",
        "real_price",
        "future_real_price",
        "forward_return",
    )


def market_valuation_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress forward return on CAPE, for all months and for non-overlapping ten-year periods."""
    return valuation.valuation_regression(_load_clean_index(spark, data_dir))


def market_valuation_newey_west(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the CAPE regression on all months, with Newey-West errors to correct for overlap."""
    return valuation.valuation_newey_west(_load_clean_index(spark, data_dir))


def market_valuation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the CAPE slope with a 95% confidence interval from a ten-year block bootstrap."""
    return valuation.valuation_bootstrap(_load_clean_index(spark, data_dir))


def market_valuation_across_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled CAPE slope and count the markets with a negative slope."""
    return valuation.valuation_across_markets(_load_clean_index(spark, data_dir))


def market_valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate CAPE-based return forecasts out of sample, without look-ahead bias."""
    return valuation.valuation_backtest(_load_clean_index(spark, data_dir))


def market_valuation_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 points per market along the regression line of ten-year return on CAPE."""
    return valuation.valuation_trend_line(_load_clean_index(spark, data_dir))


def market_forward_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten-year real return from the latest CAPE, alongside the historical mean."""
    return valuation.forward_estimate(_load_clean_index(spark, data_dir))


def market_cross_asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between stocks, gold and interest rates since 1990."""
    return diversification.cross_asset_correlation(_load_panel(spark, data_dir, "gold"))


def market_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly contributions to stocks and gold, with and without yearly rebalancing."""
    return portfolio.portfolio_backtest(_load_panel(spark, data_dir, "gold"))


def market_return_gauge_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relationship between monthly returns and the volatility index."""
    return diversification.return_gauge_trend(_load_panel(spark, data_dir, "gauge"))


def market_fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly market fact table, including drawdowns, without the CSV round trip."""
    return marts.fact_market_monthly(_load_panel(spark, data_dir))


def market_dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension: mean CAPE, volatility index and volatility, and closing real price."""
    return marts.dim_year(
        marts.fact_market_monthly(_load_panel(spark, data_dir, "gauge"))
    )


def market_dim_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector dimension."""
    return marts.dim_sector(RawTables(spark, data_dir)["ref_lists"])


def market_kpi_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market dashboard KPIs per decade and overall."""
    return marts.kpi_by_decade(_load_clean_index(spark, data_dir))


def market_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full CSV-to-star-schema job and return the unrounded monthly fact table."""
    export = export_from_parquet(spark, data_dir, panel.INPUTS, export_market_star)
    return export.tables["fact_market_monthly"]
