"""Coin inflation drivers and amount trends by transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import percent
from tallyforge.functions.times import elapsed_days
from tallyforge.operators.joins import skew_safe_join, lookup_join
from tallyforge.operators.regression import integer_regression_slopes
from tallyforge.sources.workspace import materialize


def inflation_drivers(
    ledger: DataFrame, players: DataFrame, skew_reference: DataFrame | None = None
) -> DataFrame:
    """Summarize the contribution of each ``flow`` and ``txn_type`` to inflation.

    Each row has the group's coin total and the percentage change in that group alone that would
    balance the economy. A single regression separates the trend in amounts by account age
    (``age_creep``, per day since install) from the game-wide trend (``calendar_creep``, per
    calendar day).

    Each transaction is joined to its player's install time, and bots can heavily skew that join.
    The raw ledger can be passed as ``skew_reference`` to detect the hot keys cheaply.
    """
    dated_txns = ledger.dropna(subset="txn_time")
    with_install_date = skew_safe_join(
        dated_txns,
        players.select("player_id", "install_date"),
        ["player_id"],
        skew_reference,
    )
    age = elapsed_days("install_date", "txn_time")
    day = F.unix_date(F.to_date("txn_time"))
    daily_totals = with_install_date.groupBy(
        "flow", "txn_type", age.alias("age"), day.alias("day")
    ).agg(
        F.count("*").alias("n"),
        F.sum("amount").alias("net"),
        F.sum(F.abs("amount")).alias("moved"),
    )
    age_slope, calendar_slope = integer_regression_slopes(
        "moved", "age", "day", rows="n"
    )
    type_stats = materialize(
        daily_totals.groupBy("flow", "txn_type").agg(
            F.sum("n").alias("n_txns"),
            F.sum("net").alias("coins"),
            age_slope.alias("age_creep"),
            calendar_slope.alias("calendar_creep"),
        )
    )
    flow_totals = type_stats.groupBy("flow").agg(F.sum("coins").alias("flow_coins"))
    grand_total = type_stats.agg(F.sum("coins").alias("net_coins"))
    return lookup_join(
        lookup_join(type_stats, flow_totals, ["flow"]), grand_total
    ).select(
        "flow",
        "txn_type",
        "n_txns",
        "coins",
        percent("coins", "flow_coins").alias("share_pct"),
        percent(-F.col("net_coins"), "coins").alias("change_to_balance_pct"),
        "age_creep",
        "calendar_creep",
    )
