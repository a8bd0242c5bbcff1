"""Backtest fixed monthly contributions to a portfolio of stocks and gold, in real terms.

Portfolio value depends on the previous month, but can be computed without iteration. Within a
rebalancing period, units held are cumulative sums. Across periods, value follows a linear
recurrence that is solved with a cumulative product and a cumulative sum.

Strategies are stored as columns alongside the monthly prices and unpivoted only in the result.
Only the price rows are sorted, once for all strategies, and the derived columns are buffered for
one market at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.columns import column_named
from tallyforge.functions.series import preceding_window, cumulative_window

_DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class PortfolioStrategy:
    """A gold allocation and rebalancing rule. ``strategy["worth"]`` gets that measure's column."""

    gold_pct: int
    rebalancing: str

    @property
    def resets(self) -> bool:
        """Whether rebalancing can change the holdings."""
        return self.rebalancing == "yearly" and 1 <= self.gold_pct <= 99

    @property
    def shares(self) -> dict[str, float]:
        """The fraction of each contribution allocated to each asset."""
        return {"stocks": 1 - self.gold_pct / 100, "gold": self.gold_pct / 100}

    def name_of(self, measure: str) -> str:
        """Return this strategy's column name for a measure."""
        return f"{measure}_{self.gold_pct}_{self.rebalancing}"

    def __getitem__(self, measure: str) -> Column:
        return column_named(self.name_of(measure))


def portfolio_backtest(
    panel_df: DataFrame, gold_pcts: Sequence[int] = (0, 25, 50)
) -> DataFrame:
    """Backtest a monthly contribution of 1 per market, gold allocation and ``rebalancing`` rule.

    Return and drawdown are time-weighted, so they exclude the effect of contributions. Only months
    with a positive real price, CPI and gold price are used, and each market needs at least two.
    """
    strategies = [
        PortfolioStrategy(pct, rule)
        for pct, rule in product(gold_pcts, ("never", "yearly"))
    ]
    years = F.datediff(F.max("month"), F.min("month")) / _DAYS_PER_YEAR
    market_window = _market_window()

    def compute_log_index(strategy: PortfolioStrategy) -> Column:
        return F.zeroifnull(
            F.sum(F.log(strategy["next_worth"] / strategy["worth"])).over(
                preceding_window(market_window)
            )
        )

    def compute_log_drawdown(strategy: PortfolioStrategy) -> Column:
        return strategy["log_index"] - F.max(strategy["log_index"]).over(
            cumulative_window(market_window)
        )

    def build_summary(strategy: PortfolioStrategy) -> Column:
        final_log_index = F.max_by(strategy["log_index"], "month")
        return F.struct(
            F.lit(strategy.gold_pct).alias("gold_pct"),
            F.lit(strategy.rebalancing).alias("rebalancing"),
            F.count("*").alias("n_months"),
            F.max_by(strategy["worth"], "month").alias("final_value"),
            F.expm1(F.try_divide(final_log_index, years)).alias("annual_return"),
            F.expm1(F.min(strategy["fall"])).alias("worst_drawdown"),
        )

    log_index_df = _with_strategy_columns(
        compute_holdings(panel_df, strategies), strategies, log_index=compute_log_index
    )
    drawdowns_df = _with_strategy_columns(
        log_index_df, strategies, fall=compute_log_drawdown
    )
    summary_df = drawdowns_df.groupBy("market_id").agg(
        F.array(*map(build_summary, strategies)).alias("outcomes")
    )
    return summary_df.select("market_id", F.inline("outcomes")).filter("n_months > 1")


def compute_holdings(
    panel_df: DataFrame, strategies: Sequence[PortfolioStrategy]
) -> DataFrame:
    """Value each portfolio after a contribution (``worth``) and before the next (``next_worth``)."""
    prices_df = panel_df.filter(
        "real_price > 0 AND cpi > 0 AND gold_price > 0"
    ).selectExpr(
        "market_id",
        "year(month) AS year",
        "month",
        "real_price AS stocks",
        "gold_price / cpi AS gold",
    )
    market_window = _market_window()
    ytd_window = cumulative_window(
        Window.partitionBy("market_id", "year").orderBy("month")
    )
    rebalanced_strategies = [strategy for strategy in strategies if strategy.resets]

    base_columns = {
        f"next_{name}": F.lead(name).over(market_window)
        for name in ("year", "stocks", "gold")
    }
    for strategy in strategies:
        period_window = (
            ytd_window if strategy.resets else cumulative_window(market_window)
        )
        for asset, weight in strategy.shares.items():
            base_columns[strategy.name_of(f"carried_{asset}")] = weight / F.first(
                asset
            ).over(period_window)
            base_columns[strategy.name_of(f"bought_{asset}")] = F.sum(
                weight / F.col(asset)
            ).over(period_window)

    def value_units(
        strategy: PortfolioStrategy, units_prefix: str, price_prefix: str = ""
    ) -> Column:
        """Value the units ``bought`` this period, or those ``carried`` per unit of opening balance."""
        return sum(
            strategy[f"{units_prefix}_{asset}"] * F.col(f"{price_prefix}{asset}")
            for asset in strategy.shares
        )

    def compute_period_growth(strategy: PortfolioStrategy) -> Column:
        return F.when(
            F.col("next_year") != F.col("year"),
            value_units(strategy, "carried", "next_"),
        )

    def compute_cumulative_growth(strategy: PortfolioStrategy) -> Column:
        return F.coalesce(
            F.product(strategy["growth"]).over(preceding_window(market_window)),
            F.lit(1.0),
        )

    def compute_opening_balance(strategy: PortfolioStrategy) -> Column:
        discounted_value = value_units(strategy, "bought", "next_") / (
            strategy["grown"] * strategy["growth"]
        )
        return strategy["grown"] * F.zeroifnull(
            F.sum(discounted_value).over(preceding_window(market_window))
        )

    def value_portfolio(strategy: PortfolioStrategy, price_prefix: str = "") -> Column:
        carried_value = (
            strategy["opening"] * value_units(strategy, "carried", price_prefix)
            if strategy.resets
            else 0
        )
        return carried_value + value_units(strategy, "bought", price_prefix)

    holdings_df = _with_strategy_columns(
        prices_df.withColumns(base_columns),
        rebalanced_strategies,
        growth=compute_period_growth,
    )
    holdings_df = _with_strategy_columns(
        holdings_df, rebalanced_strategies, grown=compute_cumulative_growth
    )
    holdings_df = _with_strategy_columns(
        holdings_df, rebalanced_strategies, opening=compute_opening_balance
    )
    holdings_df = _with_strategy_columns(
        holdings_df,
        strategies,
        worth=value_portfolio,
        next_worth=lambda strategy: value_portfolio(strategy, "next_"),
    )
    value_columns = (
        strategy[name] for strategy in strategies for name in ("worth", "next_worth")
    )
    return holdings_df.select("market_id", "year", "month", *value_columns)


def _market_window() -> WindowSpec:
    """Return a chronological window per market. Including year lets yearly windows reuse the sort."""
    return Window.partitionBy("market_id").orderBy("year", "month")


def _with_strategy_columns(
    df: DataFrame,
    strategies: Sequence[PortfolioStrategy],
    **column_builders: Callable[[PortfolioStrategy], Column],
) -> DataFrame:
    return df.withColumns(
        {
            strategy.name_of(name): builder(strategy)
            for name, builder in column_builders.items()
            for strategy in strategies
        }
    )
