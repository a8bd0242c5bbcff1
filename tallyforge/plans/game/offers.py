"""First-offer targeting for new players using the payer model.

An offer is sent at the end of a player's early activity window. The model is trained on data
available at a cutoff and saved, so later installs can be scored without the training data or a
refit.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.models import load_model, save_model
from tallyforge.plans.game.payer_models import (
    CATEGORIES,
    PAYER_THRESHOLD,
    fit_payer_model,
    with_payer_probability,
)
from tallyforge.plans.game.players import (
    EARLY_FEATURES,
    LAST_EARLY_DAY,
    with_early_matches,
    with_early_sessions,
)
from tallyforge.plans.game.tables import GameTables
from tallyforge.sources.workspace import materialize

TRAINING_CUTOFF = datetime(2026, 1, 1)


def offer_candidates(game: GameTables) -> DataFrame:
    """Return features, ``offer_time`` and ``first_purchase`` for players with an install time."""
    players = game.players.dropna(subset="install_date")
    with_activity = with_early_sessions(
        with_early_matches(players, game.match_log), game.sessions
    )
    first_purchase = F.min("purchase_time").alias("first_purchase")
    first_purchases = game.purchase_log.groupBy("player_id").agg(first_purchase)
    offer_time = F.col("install_date") + F.expr(
        f"INTERVAL {24 * (LAST_EARLY_DAY + 1)} HOURS"
    )
    candidates = with_activity.select(
        "player_id", offer_time.alias("offer_time"), *EARLY_FEATURES, *CATEGORIES
    )
    return materialize(candidates.join(first_purchases, "player_id", "left"))


def train_offer_model(
    candidates: DataFrame, model_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> None:
    """Fit the payer model on data from before ``cutoff`` and save it to a new directory."""
    is_payer = _purchased_before(_timestamp_literal(cutoff)).cast("int")
    train = candidates.filter(F.col("offer_time") < _timestamp_literal(cutoff))
    model = fit_payer_model(train.withColumn("is_payer", is_payer))
    save_model(candidates.sparkSession, model, model_dir)


def select_first_offers(
    candidates: DataFrame, model_dir: str, since: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Apply the saved model to players due an offer on or after ``since`` with no prior purchase."""
    is_eligible = (
        F.col("offer_time") >= _timestamp_literal(since)
    ) & ~_purchased_before(F.col("offer_time"))
    model = load_model(candidates.sparkSession, model_dir)
    scored = with_payer_probability(candidates.filter(is_eligible), model)
    send_offer = (F.col("probability") > PAYER_THRESHOLD).eqNullSafe(True)
    return scored.select(
        "player_id", "offer_time", "probability", send_offer.alias("send_offer")
    )


def _purchased_before(timestamp: Column) -> Column:
    return (F.col("first_purchase") < timestamp).eqNullSafe(True)


def _timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a string to avoid session time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
