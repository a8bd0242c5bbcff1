"""Coin sources and sinks, for the whole economy and per wallet.

A ``ledger`` is already cleaned; a ``typed_ledger`` is parsed but may still contain duplicates. Rows
with a null ``txn_time`` are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import percent_where, total
from tallyforge.functions.numbers import percent
from tallyforge.functions.series import rolling_std, cumulative_window
from tallyforge.operators.cleaning import deduplicate
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.neighbours import with_bounded_window
from tallyforge.operators.ordering import running_peaks, running_totals, top_rows
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.sql import run_sql
from tallyforge.operators.summaries import SKETCH_ACCURACY, exact_median
from tallyforge.sources.workspace import materialize

# Transactions in the same session share a timestamp, so txn_id is the tiebreaker.
_LEDGER_ORDER = ("txn_time", "txn_id")

_TOP_BALANCES_SQL = """
SELECT player_id
FROM ledger
GROUP BY player_id
ORDER BY sum(amount) DESC, player_id
LIMIT :players
"""


def coin_flows() -> list[Column]:
    """Return aggregate expressions for faucet coins, sink coins (negative) and net coins.

    Source amounts are never negative and sink amounts are never positive, so the sign identifies
    the flow. This avoids reading or shuffling the ``flow`` string column.
    """
    amount = F.col("amount")
    return [
        total(amount, amount > 0).alias("faucet_coins"),
        total(amount, amount < 0).alias("sink_coins"),
        total(amount).alias("net_coins"),
    ]


def sink_recovery_pct() -> Column:
    """Return the percentage of minted coins removed by sinks; null if none were minted."""
    return percent(-F.col("sink_coins"), "faucet_coins")


def cumulative_net() -> Column:
    """Return the running total of ``net_coins``. Expects one row per ``date``."""
    return F.sum("net_coins").over(cumulative_window(Window.orderBy("date")))


def flow_balance(ledger: DataFrame) -> DataFrame:
    """Compute total coin flows and classify the result as inflation or deflation."""
    verdict = F.when(F.col("net_coins") > 0, "INFLATION").otherwise("DEFLATION")
    totals = _drop_null_txn_times(ledger).agg(*coin_flows())
    return totals.withColumns(
        {"sink_recovery_pct": sink_recovery_pct(), "verdict": verdict}
    )


def daily_coins(ledger: DataFrame) -> DataFrame:
    """Aggregate transaction counts and coin flows per ``date``. Supports streaming input."""
    by_date = _drop_null_txn_times(ledger).groupBy(F.to_date("txn_time").alias("date"))
    return by_date.agg(F.count("*").alias("n_txns"), *coin_flows())


def daily_flow(ledger: DataFrame) -> DataFrame:
    """Return daily sources and sinks with cumulative net coins (the inflation curve)."""
    curve = daily_coins(ledger).select(
        "date",
        F.col("faucet_coins").alias("source_coins"),
        "sink_coins",
        "net_coins",
        cumulative_net().alias("cum_net_coins"),
    )
    direction = F.when(F.col("cum_net_coins") > 0, "Inflation").otherwise("Deflation")
    return curve.withColumn("direction", direction)


def wallets(ledger: DataFrame) -> DataFrame:
    """Return each player's transaction count, balance and last transaction. Supports streaming."""
    latest_txn = F.max(F.struct(*_LEDGER_ORDER))
    return (
        _drop_null_txn_times(ledger)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_txns"),
            F.sum("amount").alias("wallet_balance"),
            latest_txn["txn_time"].alias("last_txn_time"),
            latest_txn["txn_id"].alias("last_txn_id"),
        )
    )


def wallet_balance_summary(ledger: DataFrame) -> DataFrame:
    """Compute the exact median balance and the percentage of wallets with a positive balance."""
    balances = materialize(wallets(ledger).select("wallet_balance"))
    summary = balances.agg(
        F.count("*").alias("n_players"),
        percent_where(F.col("wallet_balance") > 0).alias("positive_pct"),
    )
    return lookup_join(summary, exact_median(balances, "wallet_balance")).select(
        "n_players", F.col("median").alias("median_net"), "positive_pct"
    )


def wallet_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate balance percentiles from a single fixed-size sketch."""
    probabilities = [value / 100 for value in percentiles]
    quantiles = wallets(ledger).agg(
        F.count("*").alias("n_players"),
        F.percentile_approx("wallet_balance", probabilities, SKETCH_ACCURACY).alias(
            "balances"
        ),
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    )
    return exploded.select(
        "percent", "n_players", F.get("balances", "index").alias("net_coins")
    )


def wallet_percentiles(
    ledger: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact, interpolated balance percentiles; null if there are no players."""
    balances = materialize(wallets(ledger).select("wallet_balance"))
    probabilities = {f"p{value}": Fraction(value, 100) for value in percentiles}
    quantiles = exact_quantiles(balances, "wallet_balance", probabilities)
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    )
    balance = F.get(F.array(*probabilities), "index")
    return exploded.select(
        "percent", F.col("n").alias("n_players"), balance.alias("net_coins")
    )


def transaction_cadence(typed_ledger: DataFrame, window_size: int = 20) -> DataFrame:
    """Add per-player cadence metrics to each transaction to help detect farming bots.

    ``amount_std`` is the standard deviation of the last ``window_size`` amounts, and
    ``seconds_for_next`` is the time taken by the next ``window_size`` transactions. Each is null if
    its window is incomplete. Skewed players, such as bots, are split across tasks.
    """

    def build_cadence_columns(window: WindowSpec) -> dict[str, Column]:
        end_time = F.lead("txn_time", window_size).over(window)
        return {
            "amount_std": rolling_std("amount", window_size, window),
            "seconds_for_next": (end_time - F.col("txn_time")).cast("long"),
        }

    ledger = materialize(_deduplicate_ledger(typed_ledger))
    return with_bounded_window(
        ledger,
        _LEDGER_ORDER,
        build_cadence_columns,
        ["player_id"],
        window_size - 1,
        window_size,
    )


def running_balance(typed_ledger: DataFrame) -> DataFrame:
    """Add the player's balance after each transaction, ordered by time and then ``txn_id``.

    Skewed players, such as bots, are split across tasks. Partition boundaries are derived from
    ``typed_ledger`` before deduplication, which avoids a shuffle.
    """
    sum_columns = {"wallet_balance": "amount"}
    return running_totals(
        _deduplicate_ledger(typed_ledger),
        _LEDGER_ORDER,
        sum_columns,
        ["player_id"],
        guide=typed_ledger,
    )


def top_wallets(typed_ledger: DataFrame, k: int = 8) -> DataFrame:
    """Return the top k players by final balance, with each player's peak balance.

    The final balance is a simple sum, so only those k players' rows need sorting. The input is
    scanned twice: once to find the players and once to materialize their rows.
    """
    top_players = run_sql(
        typed_ledger.sparkSession,
        _TOP_BALANCES_SQL,
        {"ledger": _deduplicate_ledger(typed_ledger)},
        {"players": k},
    )
    top_player_txns = typed_ledger.filter(
        F.col("player_id").isin([row.player_id for row in top_players.collect()])
    )
    peaks = running_peaks(
        materialize(_deduplicate_ledger(top_player_txns)),
        _LEDGER_ORDER,
        "amount",
        ["player_id"],
    )
    return top_rows(peaks, [F.desc("total"), F.asc("player_id")], k).select(
        "position",
        "player_id",
        F.col("n_rows").alias("n_txns"),
        F.col("peak").alias("peak_wallet"),
        F.col("total").alias("final_wallet"),
    )


def _deduplicate_ledger(typed_ledger: DataFrame) -> DataFrame:
    return _drop_null_txn_times(
        deduplicate(typed_ledger, ["txn_id"], ["player_id", "txn_time", "amount"])
    )


def _drop_null_txn_times(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.isnotnull("txn_time"))
