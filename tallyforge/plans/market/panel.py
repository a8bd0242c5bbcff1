"""Monthly panel of cleaned index data, quotes and derived metrics for each market."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.numbers import null_if_placeholder
from tallyforge.functions.series import drawdown, relative_change, rolling_std
from tallyforge.functions.times import (
    ISO_DATE,
    ISO_MONTH,
    month_start,
    parse_date_strict,
)
from tallyforge.operators.cleaning import with_column_no_pushdown
from tallyforge.operators.joins import union_by_name

INPUTS = ("ref_lists", "market_index", "market_quotes")

MONTHS_PER_YEAR = 12

# Raw columns that use 0 as a "not reported" placeholder, mapped to their panel column names.
FUNDAMENTALS = {
    "dividend": "dividend",
    "earnings": "earnings",
    "cpi": "cpi",
    "long_rate": "rate_10y",
    "real_price": "real_price",
    "real_dividend": "real_dividend",
    "real_earnings": "real_earnings",
    "pe10": "cape",
}


def market_month_window() -> WindowSpec:
    """Return a window partitioned by market and ordered by month.

    Window expressions that use this spec share one shuffle and one sort.
    """
    return Window.partitionBy("market_id").orderBy("month")


def clean_index(index: DataFrame) -> DataFrame:
    """Parse ``month`` and replace placeholders with null. An invalid date fails the job."""
    return index.select(
        "market_id",
        parse_date_strict("index_date").alias("month"),
        "price",
        *(
            null_if_placeholder(raw_name).alias(name)
            for raw_name, name in FUNDAMENTALS.items()
        ),
    )


def quote_month() -> Column:
    """Return the month of a daily or monthly quote. An invalid date fails the job."""
    return month_start(parse_date_strict("quote_date", (ISO_DATE, ISO_MONTH)))


def aggregate_monthly_quotes(quotes: DataFrame) -> DataFrame:
    """Compute the fear gauge's ``n_days`` and mean, and the gold price, per market and month."""

    def get_close_value(series_name: str) -> Column:
        return F.when(F.col("series_name") == series_name, F.col("close_value"))

    parsed_quotes = with_column_no_pushdown(quotes, "month", quote_month())
    return parsed_quotes.groupBy("market_id", "month").agg(
        F.count(get_close_value("gauge")).alias("n_days"),
        F.avg(get_close_value("gauge")).alias("gauge"),
        F.max(get_close_value("gold")).alias("gold_price"),
    )


def filter_quotes(quotes: DataFrame, series_name: str) -> DataFrame:
    """Filter quotes to the ``gauge`` or ``gold`` series, for jobs that need only one."""
    return quotes.filter(F.col("series_name") == series_name)


def build_monthly_panel(index: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each month's ``gauge`` and ``gold_price`` to the cleaned index, without filling gaps.

    Uses a union and a window because a join would shuffle the index rows by month, forcing
    downstream windows to shuffle them again.
    """
    index_rows = clean_index(index).withColumn("is_index", F.lit(True))
    combined = union_by_name(
        [index_rows, aggregate_monthly_quotes(quotes).drop("n_days")]
    )
    same_month_window = market_month_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    quote_cols = {
        name: F.max(name).over(same_month_window) for name in ("gauge", "gold_price")
    }
    return combined.withColumns(quote_cols).filter("is_index").drop("is_index")


def aggregate_monthly_gauge(quotes: DataFrame) -> DataFrame:
    """Compute the monthly mean gauge; missing months within a market's range get a null row."""
    monthly_quotes = aggregate_monthly_quotes(filter_quotes(quotes, "gauge"))
    range_end = F.add_months(F.lead("month").over(market_month_window()), -1)
    month_ranges = monthly_quotes.withColumn("until", F.coalesce(range_end, "month"))
    month_offsets = F.sequence(F.lit(0), F.months_between("until", "month").cast("int"))
    has_quotes = F.col("step") == 0
    return month_ranges.withColumn("step", F.explode(month_offsets)).select(
        "market_id",
        F.add_months("month", "step").alias("month"),
        F.when(has_quotes, F.col("n_days")).otherwise(0).alias("n_days"),
        F.when(has_quotes, F.col("gauge")).alias("gauge"),
    )


def with_risk_measures(monthly_df: DataFrame) -> DataFrame:
    """Add nominal and real returns, annualised rolling 12-month volatility, and real drawdown."""
    returns = monthly_df.withColumns(
        {
            "return_m": relative_change("price", market_month_window()),
            "real_return_m": relative_change("real_price", market_month_window()),
            "drawdown": drawdown("real_price", market_month_window()),
        }
    )
    volatility = rolling_std(
        "return_m", MONTHS_PER_YEAR, market_month_window()
    ) * math.sqrt(MONTHS_PER_YEAR)
    return returns.withColumn("volatility_12m", volatility)


def with_gold_return(panel: DataFrame) -> DataFrame:
    """Add ``gold_return_m`` to the panel."""
    return panel.withColumn(
        "gold_return_m", relative_change("gold_price", market_month_window())
    )
