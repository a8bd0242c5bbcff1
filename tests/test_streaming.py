"""Test streaming tables with out-of-order data, late duplicates, restarts and batch replay."""

import os
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyforge.catalog import LIVE_TABLES
from tallyforge.sources.tables import RawTables
from tallyforge.streaming import expected_sql, game
from tallyforge.streaming.jobs import (
    STATE_SETTINGS,
    merge_copies,
    read_file_stream,
    replay_as_stream,
)
from tests.awkward_tables import arrow_table, make_edge_case_rows
from tests.comparison import assert_matches_sql
from tests.helpers import settings

OLD_TIMESTAMP = 1_000_000_000

EXPECTED = {
    "ledger": expected_sql.LEDGER_INGEST,
    "daily-economy": expected_sql.DAILY_ECONOMY,
    "wallets": expected_sql.WALLET_BALANCES,
    "active-players": expected_sql.DAILY_ACTIVE_PLAYERS,
    "item-verdicts": expected_sql.ITEM_VERDICTS,
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    live_table = LIVE_TABLES[name](RawTables(spark, awkward_dir))
    rows = make_edge_case_rows()[live_table.source]
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    random.Random(name).shuffle(rows)
    landing_dir.mkdir()

    def write_and_process_batch(batch_id, batch_rows):
        pq.write_table(
            arrow_table(live_table.source, batch_rows),
            landing_dir / f"{batch_id}.parquet",
        )
        if batch_id == 2:
            os.utime(landing_dir / "2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP))
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            live_table.start(
                read_file_stream(spark, landing_dir, live_table.source), job_dir
            ).awaitTermination()

    write_and_process_batch(0, rows[:300])
    write_and_process_batch(1, rows[300:700])
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_and_process_batch(2, rows[700:] + rows[:50])

    assert_matches_sql(live_table.read(spark, job_dir), EXPECTED[name], awkward_dir)


def test_running_stream_updates_balances_as_files_arrive(spark, tmp_path):
    live_table = game.wallet_balances()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_txn = (2, 7, "2026-01-02 10:00:00", None, "source", 50)
    late_txn = (3, 7, "2020-01-01 10:00:00", None, "sink", -80)
    stream_df = read_file_stream(spark, landing_dir, live_table.source)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = live_table.start(stream_df, tmp_path / "job", every="100 milliseconds")
    try:
        for txn_count, rows, expected_balance in [
            (1, [first_txn], 50),
            (2, [first_txn, late_txn], -30),
        ]:
            # Files must appear atomically, so write to a staging path and then rename.
            pq.write_table(arrow_table(live_table.source, rows), tmp_path / "next")
            (tmp_path / "next").rename(landing_dir / f"{txn_count}.parquet")
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            wallet_rows = live_table.read(spark, tmp_path / "job").collect()
            assert wallet_rows == [
                (7, txn_count, expected_balance, datetime(2026, 1, 2, 10), 2)
            ]
    finally:
        query.stop()


def test_replay_runs_multiple_batches_and_restores_session_config(
    spark, awkward_dir, tmp_path
):
    ledger_df = RawTables(spark, awkward_dir)["game_ledger"]
    stream_df = replay_as_stream(ledger_df, "game_ledger", str(tmp_path / "landing"))
    query = game.clean_ledger().start(stream_df, tmp_path / "job")
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == ledger_df.count()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_batches_respect_row_limit_and_run_in_jvm(spark, awkward_dir, tmp_path, capsys):
    ledger_df = RawTables(spark, awkward_dir)["game_ledger"]
    row_limit = ledger_df.count() // 5
    stream_df = replay_as_stream(
        ledger_df, "game_ledger", str(tmp_path / "landing"), max_batch_rows=row_limit
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = game.clean_ledger().start(stream_df, tmp_path / "job")
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert max(batch_sizes) <= row_limit and sum(batch_sizes) == ledger_df.count()
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    duplicates_df = spark.range(0, 9000, 1, 3).selectExpr("id % 2 AS txn_id")
    assert sorted(merge_copies(duplicates_df).collect()) == [(0,)] * 3 + [(1,)] * 3
