"""Tests for sketch-based approximate counts and quantiles against exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.plans.crm import queries as crm
from tallyforge.plans.crm.tables import SalesTables
from tallyforge.plans.game import queries as game
from tallyforge.plans.game.audience import estimate_active
from tallyforge.plans.game.expected_sql import CLEAN_SESSIONS
from tallyforge.sources.tables import RawTables
from tallyforge.streaming.expected_sql import WALLET_BALANCES
from tests.comparison import run_duckdb
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_players_is_within_tolerance_for_every_period(spark, folder):
    sessions = run_duckdb(CLEAN_SESSIONS, folder).to_pandas()
    expected = {
        (grain, period.start_time.date()): players.nunique()
        for grain, freq in {"day": "D", "week": "W", "month": "M"}.items()
        for period, players in sessions.player_id.groupby(
            sessions.session_time.dt.to_period(freq)
        )
    }
    actual = {
        row[:2]: row[2] for row in game.approx_active_players(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_active_player_estimate_is_within_tolerance_at_high_cardinality(spark):
    timestamp = F.lit("2026-01-05 10:00:00").cast("timestamp_ntz").alias("session_time")
    sessions = spark.range(10**10, 10**10 + 10**6).select(
        F.col("id").alias("player_id"), timestamp
    )
    estimates = [row.active_players for row in estimate_active(sessions).collect()]
    assert estimates == pytest.approx([10**6] * 3, rel=0.03)


def test_wallet_quantiles_are_observed_balances_within_rank_error(spark, folder):
    balances = np.sort(run_duckdb(WALLET_BALANCES, folder)["wallet_balance"])
    actual = collect_sorted_rows(game.approx_wallet_quantiles(spark, folder))
    assert [row[0] for row in actual] == [1, 10, 25, 50, 75, 90, 99]
    for percentile, n_players, balance in actual:
        ranks = 1 + np.flatnonzero(balances == balance)
        assert n_players == balances.size
        assert abs(ranks - n_players * percentile / 100).min() <= 0.001 * n_players + 1


def test_wallet_quantiles_are_null_for_empty_input(spark, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_rows(game.approx_wallet_quantiles(spark, empty_dir))
    ] == [(0, None)] * 7


def test_imputed_values_approximate_channel_medians(spark, folder):
    calls = SalesTables(RawTables(spark, folder)).calls.toArrow().to_pandas()
    actual = {
        row.call_type: row
        for row in crm.approx_median_imputation(spark, folder).collect()
    }
    assert set(actual) == set(calls.call_type.dropna())
    for channel, minutes in calls.groupby("call_type").duration_min:
        row = actual[channel]
        assert (row.n_usable, row.n_to_fill) == (minutes.count(), minutes.isna().sum())
        if row.n_usable:
            max_tail_count = max(
                (minutes < row.fill_value).sum(), (minutes > row.fill_value).sum()
            )
            assert max_tail_count <= 0.501 * row.n_usable + 1
        else:
            assert row.fill_value is None
