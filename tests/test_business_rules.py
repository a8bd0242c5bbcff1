"""Test business rule boundary conditions on small inputs that can be verified by hand."""

from datetime import date

import pytest
from tallyforge.plans.game import economy, items, marts, players, retention
from tallyforge.plans.game.tables import GameTables
from tallyforge.plans.market import panel, performance, valuation
from tallyforge.sources.schemas import RAW_SCHEMAS
from tests.helpers import raw_table, collect_sorted_rows


@pytest.fixture
def raw(spark):
    return lambda **rows: {
        name: raw_table(spark, name, rows.get(name, [])) for name in RAW_SCHEMAS
    }


@pytest.fixture
def market(spark):
    def make_index_df(*rows):
        """Build the cleaned index from ``(month, price, real price, real dividend, cape)`` rows."""
        raw_rows = [
            (
                1,
                f"{month}-01",
                price,
                None,
                None,
                None,
                None,
                real_price,
                dividend,
                None,
                cape,
            )
            for month, price, real_price, dividend, cape in rows
        ]
        return panel.clean_index(raw_table(spark, "market_index", raw_rows))

    return make_index_df


def matches(*item_stats):
    """Expand ``(item, wins, matches)`` tuples into one raw row per match."""
    outcomes = [
        (item, int(n < wins)) for item, wins, total in item_stats for n in range(total)
    ]
    return [
        (n, 1, "2026-01-07 12:00:00", *outcome) for n, outcome in enumerate(outcomes)
    ]


def test_peak_balance_orders_by_time_then_id_and_excludes_initial_zero(raw):
    noon = "2026-01-01 12:00:00"
    morning = "2026-01-01 09:00:00"
    ledger_rows = [
        (1, 7, noon, None, "source", 30),
        (2, 7, noon, None, "sink", -25),
        (3, 7, morning, None, "sink", -50),
        (4, 7, "never", None, "source", 999),
    ]
    ledger_df = GameTables(raw(game_ledger=ledger_rows)).ledger_log
    balances_df = economy.running_balance(ledger_df).select("txn_id", "wallet_balance")
    assert collect_sorted_rows(balances_df) == [(1, -20), (2, -45), (3, -50)]
    assert collect_sorted_rows(economy.top_wallets(ledger_df)) == [(1, 7, 3, -20, -45)]


def test_revenue_only_day_carries_surplus_forward_with_null_recovery(raw):
    game = GameTables(
        raw(
            game_ledger=[
                (1, 1, "2026-01-01 10:00:00", None, "source", 200),
                (2, 1, "2026-01-01 10:00:00", None, "sink", -50),
            ],
            game_purchases=[(1, 1, "2026-01-03 10:00:00", None, None, 3.5)],
        )
    )
    fact_df = marts.fact_daily_economy(
        game.ledger, game.sessions, game.matches, game.purchases
    )
    assert collect_sorted_rows(fact_df) == [
        (date(2026, 1, 1), 200, -50, 0, 0, 0.0, 150, 150, 25.0),
        (date(2026, 1, 3), 0, 0, 0, 0, 3.5, 0, 150, None),
    ]


def test_rate_exactly_on_control_limit_is_in_control(raw):
    match_rows = matches(("A", 65, 100), ("B", 66, 100), ("C", 0, 9), ("D", 0, 10))
    chart_df = items.control_chart(GameTables(raw(game_matches=match_rows)).matches)
    assert [row[-1] for row in collect_sorted_rows(chart_df)] == [
        "in control",
        "high",
        "in control",
        "low",
    ]


@pytest.mark.parametrize(
    ("wins", "verdict"), [(53, "roughly fair"), (54, "PAY-TO-WIN risk")]
)
def test_pay_to_win_requires_gap_above_three_percentage_points(raw, wins, verdict):
    item_rows = [
        (name, "item", name, *[None] * 5, name == "Paid") for name in ("Paid", "Free")
    ]
    match_rows = matches(("paid", wins, 100), ("FREE", 1, 2))
    game = GameTables(raw(ref_lists=item_rows, game_matches=match_rows))
    assert items.premium_gap(game.matches, game.items).first().verdict == verdict


def test_early_matches_have_exclusive_96_hour_cutoff_and_no_lower_bound(raw):
    match_times = [
        "2026-03-10 11:59:59",
        "2026-03-10 12:00:00",
        "2020-01-01 00:00:00",
        None,
    ]
    game = GameTables(
        raw(
            game_players=[(1, "2026-03-06 12:00:00")],
            game_matches=[(n, 1, time, None, 1) for n, time in enumerate(match_times)],
        )
    )
    early_matches_df = players.early_matches(game.players, game.matches)
    assert collect_sorted_rows(early_matches_df.select("match_id")) == [(0,), (2,)]


def test_players_churn_on_fifteenth_inactive_day(raw):
    last_seen = [(1, 2, "05"), (2, 2, "06"), (3, 4, "01"), (4, 9, "20")]
    sessions = [
        (n, day, None, f"2026-01-{day_of_month} 23:00:00")
        for n, day, day_of_month in last_seen
    ]
    survival_df = retention.churn_survival(
        GameTables(raw(game_sessions=sessions)).sessions
    )
    assert collect_sorted_rows(survival_df) == [
        (2, 4, 1, 1, 0.75),
        (4, 2, 1, 0, 0.375),
        (9, 1, 0, 1, 0.375),
    ]


def test_total_return_reinvests_dividends_from_second_month(market):
    monthly_df = market(
        ("2000-01", None, 100.0, 600.0, None),
        ("2000-02", None, 0.0, 600.0, None),
        ("2000-03", None, 50.0, 300.0, None),
        ("2000-04", None, 100.0, None, None),
    )
    total_return_df = performance.total_return(monthly_df)
    assert [row[2:] for row in collect_sorted_rows(total_return_df)] == [
        (1.0, 0.0),
        (0.75, -0.25),
        (1.5, 0.0),
    ]


def test_annual_return_uses_prior_close_across_missing_years_and_cutoff(market):
    prices = {"1925-12": 50.0, "1928-03": 75.0, "1928-12": None}
    monthly_df = market(
        *((month, price, None, None, None) for month, price in prices.items())
    )
    annual_df = performance.annual_returns(monthly_df)
    assert collect_sorted_rows(annual_df) == [
        (1, 1928, 75.0, 50.0, 50.0, 1, True, True)
    ]


def test_forward_return_horizon_counts_only_valid_rows(market):
    observations = {
        "2000-01": (10.0, 5.0),
        "2000-02": (99.0, 0.0),
        "2000-06": (20.0, 6.0),
    }
    monthly_df = market(
        *(
            (month, None, real_price, None, cape)
            for month, (real_price, cape) in observations.items()
        )
    )
    returns_df = valuation.with_forward_return(monthly_df, horizon=1)
    assert collect_sorted_rows(returns_df.select("month", "forward_return")) == [
        (date(2000, 1, 1), 2.0**12 - 1)
    ]
