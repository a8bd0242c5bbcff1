"""Fact table, dimensions and measures for the game dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import percent_where, total
from tallyforge.functions.numbers import round_half_even
from tallyforge.functions.times import date_parts
from tallyforge.operators.cleaning import with_column_no_pushdown
from tallyforge.operators.joins import align_totals, lookup_join, union_by_name
from tallyforge.plans.game.audience import daily_active
from tallyforge.plans.game.economy import cumulative_net, daily_coins, sink_recovery_pct
from tallyforge.plans.game.items import classify_balance, item_results
from tallyforge.plans.game.players import (
    with_early_matches,
    with_session_summary,
    with_spend,
)


def fact_daily_economy(
    ledger: DataFrame, sessions: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate coins, active players, matches and revenue for each date with activity."""
    daily_aggregates = [
        daily_coins(ledger),
        daily_active(sessions),
        _aggregate_by_date(matches, "match_time", F.count("*").alias("matches")),
        _daily_revenue(purchases),
    ]
    return align_totals(daily_aggregates, "date").select(
        "date",
        "faucet_coins",
        "sink_coins",
        "dau",
        "matches",
        "revenue_usd",
        "net_coins",
        cumulative_net().alias("cum_net_coins"),
        sink_recovery_pct().alias("sink_recovery_pct"),
    )


def event_dates(
    ledger: DataFrame, sessions: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return :func:`fact_daily_economy` dates without building it; inputs may have duplicates."""
    event_times = union_by_name(
        [
            ledger.select(F.col("txn_time").alias("time")),
            sessions.select(F.col("session_time").alias("time")),
            matches.select(F.col("match_time").alias("time")),
            purchases.dropna(subset="usd_amount").select(
                F.col("purchase_time").alias("time")
            ),
        ]
    )
    return (
        with_column_no_pushdown(event_times, "date", F.to_date("time"))
        .select("date")
        .dropna()
        .distinct()
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """Build the date dimension from a table with one row per ``date``."""
    return dates.select("date").withColumns(date_parts("date"))


def dim_player(
    players: DataFrame, sessions: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return player attributes, early behaviour, spend rounded to cents and last active day."""
    with_activity = with_session_summary(with_early_matches(players, matches), sessions)
    return with_spend(with_activity, purchases).select(
        "player_id",
        "install_date",
        "platform",
        "country",
        "acquisition_channel",
        "is_payer",
        "early_sessions",
        "early_matches",
        "early_playmin",
        round_half_even("lifetime_usd", 2).alias("lifetime_usd"),
        "last_active_day",
    )


def player_measures(retention_days: Sequence[int] = (1, 7)) -> list[Column]:
    """Return aggregates for payer rate and rolling retention (active on or after each given day)."""
    return [
        percent_where(F.col("is_payer") == 1).alias("payer_rate_pct"),
        *(
            percent_where(F.col("last_active_day") >= day).alias(f"d{day}_pct")
            for day in retention_days
        ),
    ]


def kpi_cards(
    players: DataFrame, ledger: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the headline KPIs in one row; ``players`` needs ``is_payer`` and ``last_active_day``.

    To match the dashboard, sink recovery is the mean of the daily percentages rather than the
    ratio of the totals.
    """
    is_overpowered = F.isnotnull("item_name") & (classify_balance() == "OVERPOWERED")
    kpis = players.agg(*player_measures())
    for kpi in (
        daily_coins(ledger).agg(F.avg(sink_recovery_pct()).alias("sink_recovery_pct")),
        _daily_revenue(purchases).agg(total("revenue_usd").alias("total_revenue")),
        item_results(matches).agg(
            F.count_if(is_overpowered).alias("overpowered_items")
        ),
    ):
        kpis = lookup_join(kpis, kpi)
    return kpis


def kpi_slices(players: DataFrame) -> DataFrame:
    """Aggregate player measures by platform, by acquisition channel, by both, and overall."""
    slice_by = F.get(
        F.lit(["both", "platform", "channel", "all"]), F.grouping_id().cast("int")
    )
    cube = players.cube("platform", "acquisition_channel").agg(
        slice_by.alias("slice_by"), F.count("*").alias("players"), *player_measures()
    )
    is_valid_slice = F.isnotnull("platform") | F.col("slice_by").isin("channel", "all")
    return cube.filter(is_valid_slice).select(
        "slice_by", *cube.drop("slice_by").columns
    )


def _aggregate_by_date(events: DataFrame, time_col: str, measure: Column) -> DataFrame:
    return (
        events.dropna(subset=time_col)
        .groupBy(F.to_date(time_col).alias("date"))
        .agg(measure)
    )


def _daily_revenue(purchases: DataFrame) -> DataFrame:
    valid_purchases = purchases.dropna(subset="usd_amount")
    return _aggregate_by_date(
        valid_purchases, "purchase_time", F.sum("usd_amount").alias("revenue_usd")
    )
