"""Per-market performance metrics: growth, drawdowns, returns and latest values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import (
    first_non_null,
    key_of_min,
    last_non_null,
    percent_where,
    order_if_not_null,
)
from tallyforge.functions.numbers import safe_divide
from tallyforge.functions.series import drawdown, cumulative_window
from tallyforge.operators.sql import run_sql
from tallyforge.operators.summaries import series_histograms
from tallyforge.plans.market.panel import (
    MONTHS_PER_YEAR,
    market_month_window,
    with_risk_measures,
)

DAYS_PER_YEAR = 365.25

# Values within this tolerance are treated as equal, since monthly means have floating-point error.
_TIE_TOLERANCE = 1e-9

_RANKED_YEARS = """
WITH paired AS (
    SELECT market_id, year, year_close,
           lag(year_close) OVER (PARTITION BY market_id ORDER BY year) AS prev_close
    FROM yearly_closes
),
changes AS (
    SELECT *, 100 * (year_close / prev_close - 1) AS pct_return
    FROM paired
    WHERE year >= :since AND year_close IS NOT NULL AND prev_close <> 0
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY market_id ORDER BY pct_return DESC, year) AS position,
           count(*) OVER (PARTITION BY market_id) AS n_years
    FROM changes
)
SELECT * EXCEPT (n_years),
       position <= :extremes AS is_best,
       position > n_years - :extremes AS is_worst
FROM ranked
"""


def worst_drawdown(monthly_df: DataFrame) -> DataFrame:
    """Return each market's maximum real drawdown, its trough month and the latest drawdown."""
    drawdowns_df = with_risk_measures(monthly_df.filter(F.isnotnull("real_price")))
    return drawdowns_df.groupBy("market_id").agg(
        F.min("drawdown").alias("worst_drawdown"),
        key_of_min("month", "drawdown").alias("trough_month"),
        F.max_by("drawdown", "month").alias("latest_drawdown"),
        F.max("month").alias("latest_month"),
    )


def find_drawdown_periods(monthly_df: DataFrame) -> DataFrame:
    """Return each real-price drawdown period with its peak, trough and recovery months.

    A period ends when the price reaches or exceeds the previous peak. An ongoing drawdown has a
    null ``recovery_month``, and its duration is measured to the last available month.
    """
    depth, month = F.col("depth"), F.col("month")
    drawdowns_df = monthly_df.dropna(subset="real_price").withColumns(
        {
            "depth": drawdown("real_price", market_month_window()),
            "next_month": F.lead(month).over(market_month_window()),
        }
    )
    latest_peak_month = F.max(F.when(depth == 0, month)).over(
        cumulative_window(market_month_window())
    )
    recovery_month = F.max_by("next_month", month)
    duration = F.months_between(
        F.coalesce(recovery_month, F.max(month)), "peak_month"
    ).cast("int")
    return (
        drawdowns_df.withColumn("peak_month", latest_peak_month)
        .filter(depth != 0)
        .groupBy("market_id", "peak_month")
        .agg(
            key_of_min(month, "real_price").alias("trough_month"),
            recovery_month.alias("recovery_month"),
            F.min_by(depth, "real_price").alias("depth"),
            duration.alias("duration_months"),
        )
    )


def snapshot(monthly_df: DataFrame) -> DataFrame:
    """Return each metric's latest non-null value per market, since reporting lags differ."""
    return (
        with_risk_measures(monthly_df)
        .groupBy("market_id")
        .agg(
            F.max("month").alias("last_month"),
            last_non_null("real_price", "month").alias("real_price"),
            F.max(order_if_not_null("month", "real_price")).alias("real_price_month"),
            last_non_null("volatility_12m", "month").alias("volatility_12m"),
            last_non_null("drawdown", "month").alias("drawdown"),
        )
    )


def real_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute the compound annual growth rate (CAGR) from the first real price to the last.

    ``growth`` annualises over the market's full history, which understates the rate when recent
    real prices are missing. ``growth_valid_span`` uses only the time between the two prices.
    """
    first_price = first_non_null("real_price", "month")
    last_price = last_non_null("real_price", "month")

    def compute_cagr(month: Column) -> Column:
        days = F.datediff(F.max(month), F.min(month))
        return (
            F.pow(last_price / first_price, safe_divide(F.lit(DAYS_PER_YEAR), days)) - 1
        )

    return monthly_df.groupBy("market_id").agg(
        first_price.alias("first_real"),
        last_price.alias("last_real"),
        compute_cagr(F.col("month")).alias("growth"),
        compute_cagr(order_if_not_null("month", "real_price")).alias(
            "growth_valid_span"
        ),
    )


def total_return(monthly_df: DataFrame) -> DataFrame:
    """Compute the real total return index, starting at 1, and its drawdown.

    Each month's dividend is reinvested at that month's price; the index is shares times price.
    """
    price = F.col("real_price")
    running_window = cumulative_window(market_month_window())
    dividend = F.coalesce("real_dividend", F.lit(0.0)) / MONTHS_PER_YEAR
    dividend_yield = F.when(
        F.row_number().over(market_month_window()) > 1, dividend / price
    ).otherwise(0.0)
    return_index = (
        price
        / F.first(price).over(running_window)
        * F.product(1 + F.col("bought")).over(running_window)
    )
    return (
        monthly_df.filter(price.isNotNull())
        .withColumn("bought", dividend_yield)
        .select("market_id", "month", return_index.alias("total_return_index"))
        .withColumn("drawdown", drawdown("total_return_index", market_month_window()))
    )


def regime(panel_df: DataFrame) -> DataFrame:
    """Rank each market's latest CAPE and volatility index as percentiles of its own history."""
    measures_df = panel_df.unpivot(
        ["market_id", "month"], ["cape", "gauge"], "measure", "value"
    )
    measure_window = Window.partitionBy("market_id", "measure")
    percentiles_df = (
        measures_df.dropna(subset="value")
        .withColumn("latest", F.max_by("value", "month").over(measure_window))
        .groupBy("market_id", "measure")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("value").alias("mean_value"),
            F.max("month").alias("latest_month"),
            F.max("latest").alias("latest_value"),
            percent_where(F.col("value") < F.col("latest") - _TIE_TOLERANCE).alias(
                "percentile"
            ),
        )
    )
    regime_label = F.when(F.col("percentile") < 50, "calm").otherwise("elevated")
    return percentiles_df.withColumn(
        "regime", F.when(F.col("measure") == "gauge", regime_label)
    )


def annual_returns(
    monthly_df: DataFrame, start_year: int = 1928, top_n: int = 5
) -> DataFrame:
    """Rank calendar-year percentage returns per market and flag the ``top_n`` best and worst.

    Each year's close is its last reported price, even if the year is incomplete.
    """
    yearly_closes_df = monthly_df.groupBy(
        "market_id", F.year("month").alias("year")
    ).agg(last_non_null("price", "month").alias("year_close"))
    parameters = {"since": start_year, "extremes": top_n}
    return run_sql(
        monthly_df.sparkSession,
        _RANKED_YEARS,
        {"yearly_closes": yearly_closes_df},
        parameters,
    )


def return_histogram(monthly_df: DataFrame, bins: int = 60) -> DataFrame:
    """Build an equal-width histogram of monthly percentage returns for each market."""
    returns_df = with_risk_measures(monthly_df).withColumn(
        "return_pct", 100 * F.col("return_m")
    )
    histogram_df = series_histograms(returns_df, "return_pct", bins, ["market_id"])
    return histogram_df.withColumnRenamed("n", "n_months")
