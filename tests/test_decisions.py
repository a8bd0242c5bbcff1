"""Test call planning, offer targeting and play style clustering against Python references."""

import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tallyforge.cli import main
from tallyforge.operators.summaries import apportion
from tallyforge.plans.crm import queries as crm
from tallyforge.plans.crm.call_plan import call_plan
from tallyforge.plans.crm.segments import CHAMPIONS, MID_TIER
from tallyforge.plans.game import queries as game
from tallyforge.plans.game.expected_sql import GAME_CTES
from tallyforge.plans.game.offers import (
    TRAINING_CUTOFF,
    select_first_offers,
    train_offer_model,
)
from tallyforge.plans.game.payer_models import CATEGORIES
from tallyforge.plans.game.players import EARLY_FEATURES
from tallyforge.plans.game.styles import BEHAVIOUR_FEATURES
from tests.comparison import run_duckdb
from tests.helpers import collect_sorted_rows, table
from tests.test_payer_models import (
    collect_sorted_by_player,
    fit_reference_logistic,
    sigmoid,
)
from tests.test_segments import best_labels, compute_inertia, compute_centroids, nearest

DOCTORS_SCHEMA = (
    "hcp_id string, segment_name string, potential_score double, hcp_total_calls long, "
    "region string"
)
CANDIDATES_SCHEMA = (
    "player_id long, offer_time timestamp_ntz, first_purchase timestamp_ntz, platform string, "
    "acquisition_channel string, early_sessions long, early_playmin double, early_matches long"
)


def reference_allocation(units, weights):
    weights = {key: Fraction(max(weight or 0, 0)) for key, weight in weights.items()}
    quotas = {
        key: units * weight / sum(weights.values()) for key, weight in weights.items()
    }
    ranked_keys = sorted(
        quotas, key=lambda key: (-(quotas[key] % 1), -weights[key], key)
    )
    round_up_keys = ranked_keys[: units - sum(map(math.floor, quotas.values()))]
    return {
        key: math.floor(quota) + (key in round_up_keys) for key, quota in quotas.items()
    }


def test_apportion_uses_largest_remainder_and_breaks_ties_by_key(spark):
    weights = {
        "d": 1.0,
        "c": 1.0,
        "b": 1.0,
        "e": 2.9,
        "a": None,
        "f": -5.0,
        "g": 1e-300,
    }
    weights_df = table(spark, "key string, weight double", list(weights.items()))
    shares_df = apportion(weights_df, 8, "weight", "key", "share").select(
        "key", "share"
    )
    assert dict(shares_df.collect()) == {
        "a": 0,
        "b": 2,
        "c": 1,
        "d": 1,
        "e": 4,
        "f": 0,
        "g": 0,
    }
    with pytest.raises(ValueError, match="positive"):
        apportion(weights_df.where("key IN ('a', 'f')"), 8, "weight", "key", "share")


def test_call_plan_preserves_champion_calls_and_reallocates_others_by_potential(
    spark, sample_dir
):
    doctors = {
        row.hcp_id: row for row in crm.crm_doctor_segments(spark, sample_dir).collect()
    }
    non_champions = [row for row in doctors.values() if row.segment_name != CHAMPIONS]
    call_budget = sum(row.hcp_total_calls for row in non_champions)
    allocation = reference_allocation(
        call_budget, {row.hcp_id: row.potential_score for row in non_champions}
    )
    assert 0 < len(non_champions) < len(doctors)
    assert collect_sorted_rows(crm.crm_call_plan(spark, sample_dir)) == [
        (
            hcp_id,
            row.region,
            row.segment_name,
            row.potential_score,
            current,
            planned,
            planned - current,
        )
        for hcp_id, row in sorted(doctors.items())
        for current in [row.hcp_total_calls]
        for planned in [allocation.get(hcp_id, current)]
    ]


def test_calls_are_not_reallocated_without_positive_potential(spark):
    rows = [
        ("a", CHAMPIONS, 90.0, 5),
        ("b", MID_TIER, -1.0, 3),
        ("c", MID_TIER, None, 0),
    ]
    plan_df = call_plan(table(spark, DOCTORS_SCHEMA, rows)).select(
        "planned_calls", "call_change"
    )
    assert collect_sorted_rows(plan_df) == [(0, 0), (3, 0), (5, 0)]
    assert call_plan(table(spark, DOCTORS_SCHEMA, [])).collect() == []


def test_offers_match_reference_model_trained_on_data_before_cutoff(
    spark, sample_dir, tmp_path
):
    sql = f"""{GAME_CTES}
        SELECT *, install_date + INTERVAL 96 HOUR AS offer_time,
               (SELECT min(purchase_time) FROM purchases b WHERE b.player_id = p.player_id) AS paid
        FROM profiles p WHERE install_date IS NOT NULL ORDER BY player_id"""
    players = run_duckdb(sql, sample_dir).to_pandas()
    train = players[players.offer_time < TRAINING_CUTOFF]
    eligible = players[
        (players.offer_time >= TRAINING_CUTOFF) & ~(players.paid < players.offer_time)
    ]
    train_features = pd.get_dummies(
        train[[*EARLY_FEATURES, *CATEGORIES]], drop_first=True
    ).assign(one=1)
    beta = fit_reference_logistic(
        train_features.to_numpy(float), (train.paid < TRAINING_CUTOFF).to_numpy(int)
    )
    scoring_features = pd.get_dummies(eligible[[*EARLY_FEATURES, *CATEGORIES]]).assign(
        one=1
    )
    probabilities = sigmoid(
        scoring_features.reindex(columns=train_features.columns, fill_value=0).to_numpy(
            float
        )
        @ beta
    )

    actual = collect_sorted_by_player(game.game_first_offer_targets(spark, sample_dir))
    assert list(zip(actual.player_id, actual.offer_time)) == list(
        zip(eligible.player_id, eligible.offer_time)
    )
    np.testing.assert_allclose(actual.probability, probabilities, atol=1e-5)
    assert (
        list(actual.send_offer) == list(probabilities > 0.5)
        and 0 < actual.send_offer.mean() < 1
    )

    main(["train-offers", sample_dir, f"{tmp_path}/model"])
    main(
        [
            "pick-offers",
            sample_dir,
            f"{tmp_path}/model",
            "--parquet",
            f"{tmp_path}/offers",
        ]
    )
    pd.testing.assert_frame_equal(
        collect_sorted_by_player(spark.read.parquet(f"{tmp_path}/offers")), actual
    )


@pytest.mark.parametrize("paid", [datetime(2025, 12, 31), TRAINING_CUTOFF])
def test_training_cutoff_is_exclusive_and_unseen_category_uses_baseline(
    spark, tmp_path, paid
):
    pre_cutoff = datetime(2025, 12, 1)
    post_cutoff = datetime(2026, 2, 1)
    rows = [
        (1, pre_cutoff, None, "A"),
        (2, pre_cutoff, paid, "B"),
        (3, TRAINING_CUTOFF, None, "A"),
    ]
    rows += [
        (4, post_cutoff, post_cutoff, "new"),
        (5, post_cutoff, None, None),
        (6, post_cutoff, TRAINING_CUTOFF, "B"),
    ]
    candidates_df = table(
        spark, CANDIDATES_SCHEMA, [(*row, "ad", 1, 1.0, 1) for row in rows]
    )
    train_offer_model(candidates_df, tmp_path / "model")
    offers = sorted(select_first_offers(candidates_df, tmp_path / "model").collect())
    assert [(row.player_id, row.send_offer) for row in offers] == [
        (n, False) for n in (3, 4, 5)
    ]
    (probability,) = {row.probability for row in offers}
    assert (probability is None) == (paid == TRAINING_CUTOFF)


def test_play_styles_match_reference_clustering_quality_on_all_features(
    spark, sample_dir, empty_dir
):
    actual = collect_sorted_by_player(game.game_play_styles(spark, sample_dir))
    sql = f"""{GAME_CTES}
        SELECT player_id, last_active_day AS last_day, lifetime_usd AS usd,
               (SELECT count(*) FROM sessions s WHERE s.player_id = p.player_id) AS sessions,
               (SELECT count(*) FROM played m WHERE m.player_id = p.player_id AND won = 1) AS wins
        FROM profiles p ORDER BY player_id"""
    expected = run_duckdb(sql, sample_dir).to_pandas()
    pd.testing.assert_frame_equal(actual[expected.columns], expected)

    log_features = np.log1p(actual[list(BEHAVIOUR_FEATURES)].clip(lower=0).to_numpy())
    labels = actual["style"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert (np.diff(compute_centroids(points, labels)[:, 0]) < 0).all() and len(
        set(labels)
    ) == 5
    assert (nearest(points, compute_centroids(points, labels)) == labels).mean() >= 0.99
    assert compute_inertia(points, labels) <= 1.05 * compute_inertia(
        points, best_labels(points, 5)
    )
    assert game.game_play_styles(spark, empty_dir).collect() == []
