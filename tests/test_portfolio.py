"""Tests for the portfolio backtest: results against a monthly reference loop, and plan shape."""

import math
import re
from datetime import date

import pytest

from tallyforge.plans.market.portfolio import portfolio_backtest
from tests.helpers import get_executed_plan, table

PANEL_SCHEMA = (
    "market_id long, month date, real_price double, cpi double, gold_price double"
)
MONTHS = [
    (
        date(2000 + n // 12, n % 12 + 1, 1),
        50 + n + 20 * math.sin(n),
        2.0,
        80 + 30 * math.cos(n / 3),
    )
    for n in range(5, 70)
    if n % 7 != 5 and n // 12 != 3
]


@pytest.fixture
def panel(spark):
    return table(
        spark, PANEL_SCHEMA, [(1, *month) for month in MONTHS] + [(2, *MONTHS[0])]
    )


def reference_backtest(gold_pct, rebalancing):
    weights, units = (1 - gold_pct / 100, gold_pct / 100), (0, 0)
    balance = 0
    return_index = 1
    peak = 1
    max_drawdown = 0
    rebalance_year = None
    for month, stock_price, cpi, gold_price in MONTHS:
        prices = (stock_price, gold_price / cpi)
        value = sum(qty * price for qty, price in zip(units, prices))
        return_index *= value / balance if balance else 1
        peak = max(peak, return_index)
        balance, max_drawdown, cash = (
            value + 1,
            min(max_drawdown, return_index / peak - 1),
            1,
        )
        if rebalancing == "yearly" and month.year != rebalance_year:
            units, cash, rebalance_year = (0, 0), balance, month.year
        units = [
            qty + cash * weight / price
            for qty, weight, price in zip(units, weights, prices)
        ]
    days = (MONTHS[-1][0] - MONTHS[0][0]).days
    return len(MONTHS), balance, return_index ** (365.25 / days) - 1, max_drawdown


def test_every_strategy_matches_reference_backtest(panel):
    rows = portfolio_backtest(panel, (0, 10, 50, 100)).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 8
    for market_id, gold_pct, rebalancing, *metrics in rows:
        assert market_id == 1
        assert metrics == pytest.approx(
            reference_backtest(gold_pct, rebalancing), rel=1e-10
        )


def test_months_are_sorted_once_before_exploding_strategies(panel):
    operators = re.findall(
        r"\b(Generate|Sort) ", get_executed_plan(portfolio_backtest(panel))
    )
    assert operators == ["Generate", "Sort"]
