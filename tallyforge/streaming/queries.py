"""Build the live tables by replaying raw Parquet tables through their streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.game.tables import GameTables
from tallyforge.sources.files import join_path
from tallyforge.sources.tables import RawTables
from tallyforge.sources.workspace import make_unique_path, scratch_folder
from tallyforge.streaming import game
from tallyforge.streaming.jobs import LiveTable, replay_as_stream


def _replay_and_read(spark: SparkSession, data_dir: str, live: LiveTable) -> DataFrame:
    source_df = RawTables(spark, data_dir)[live.source]
    job_dir = make_unique_path(spark, "stream")
    with scratch_folder(spark) as scratch_dir:
        stream_df = replay_as_stream(
            source_df, live.source, join_path(scratch_dir, "arrivals")
        )
        live.start(stream_df, job_dir).awaitTermination()
    return live.read(spark, job_dir)


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return the cleaned transactions."""
    return _replay_and_read(spark, data_dir, game.clean_ledger())


def stream_daily_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return the daily coin flows."""
    return _replay_and_read(spark, data_dir, game.daily_economy())


def stream_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return the wallet balances."""
    return _replay_and_read(spark, data_dir, game.wallet_balances())


def stream_daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sessions and return the daily active player counts."""
    return _replay_and_read(spark, data_dir, game.daily_active_players())


def stream_item_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all matches and return the item balance verdicts."""
    return _replay_and_read(
        spark, data_dir, game.item_verdicts(GameTables(RawTables(spark, data_dir)))
    )
