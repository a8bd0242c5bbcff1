"""Live game tables. They share their logic with the batch jobs and produce the same results.

No watermarks are used: late rows always count toward their event date, and duplicates are dropped
no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import safe_divide
from tallyforge.operators.cleaning import parse_and_filter_timestamps
from tallyforge.plans.game.economy import daily_coins, sink_recovery_pct, wallets
from tallyforge.plans.game.items import classify_balance, with_item_attributes
from tallyforge.plans.game.tables import CLEANING_RULES, SESSION_FORMATS, GameTables
from tallyforge.streaming.jobs import LiveTable


def clean_ledger() -> LiveTable:
    """Define a table of deduplicated transactions with a parsed timestamp and date."""

    def transform(stream_df: DataFrame) -> DataFrame:
        txn_date = F.to_date("txn_time").alias("txn_date")
        ledger_df = _clean("game_ledger", stream_df, "*")
        return ledger_df.select(
            "txn_id", "player_id", "txn_time", txn_date, "txn_type", "flow", "amount"
        )

    return LiveTable("game_ledger", transform)


def daily_economy() -> LiveTable:
    """Define a table of daily coin sources and sinks. Late rows update past dates."""
    return LiveTable(
        "game_ledger",
        lambda stream_df: daily_coins(_clean_transactions(stream_df)),
        key=["date"],
        finish=lambda daily_df: daily_df.withColumn(
            "sink_recovery_pct", sink_recovery_pct()
        ),
    )


def wallet_balances() -> LiveTable:
    """Define a table of each player's balance and latest transaction."""
    return LiveTable(
        "game_ledger",
        lambda stream_df: wallets(_clean_transactions(stream_df)),
        key=["player_id"],
    )


def daily_active_players() -> LiveTable:
    """Count distinct players per date. State is one small row per player and date, not daily sets."""

    def transform(stream_df: DataFrame) -> DataFrame:
        sessions_df = parse_and_filter_timestamps(
            stream_df, "session_time", SESSION_FORMATS
        )
        activity_df = sessions_df.select(
            F.to_date("session_time").alias("date"), "player_id"
        )
        return (
            activity_df.dropDuplicates().groupBy("date").agg(F.count("*").alias("dau"))
        )

    return LiveTable("game_sessions", transform, key=["date"])


def item_verdicts(game_tables: GameTables) -> LiveTable:
    """Define a table of item win rates and balance verdicts. Only ``game_tables.items`` is used."""

    def transform(stream_df: DataFrame) -> DataFrame:
        equipped_df = stream_df.dropna(subset="item_equipped")
        matches_df = _clean(
            "game_matches", equipped_df, "match_id", "item_equipped", "won"
        )
        return matches_df.groupBy(F.col("item_equipped").alias("item_name")).agg(
            F.count("*").alias("matches"), F.sum("won").alias("wins")
        )

    def with_verdicts(item_stats_df: DataFrame) -> DataFrame:
        return with_item_attributes(item_stats_df, game_tables.items).select(
            "item_name",
            "is_premium",
            "matches",
            "wins",
            safe_divide("wins", "matches").alias("win_rate"),
            classify_balance().alias("verdict"),
        )

    return LiveTable("game_matches", transform, key=["item_name"], finish=with_verdicts)


def _clean(table_name: str, stream_df: DataFrame, *columns: str) -> DataFrame:
    rules = CLEANING_RULES[table_name]
    return rules.fix_values(stream_df).select(*columns).dropDuplicates(list(rules.key))


def _clean_transactions(stream_df: DataFrame) -> DataFrame:
    return _clean("game_ledger", stream_df, "txn_id", "player_id", "txn_time", "amount")
