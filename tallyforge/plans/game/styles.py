"""Player segmentation by play, earning and spending behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import round_half_even
from tallyforge.operators.clustering import kmeans, nearest_centre
from tallyforge.operators.features import standardize
from tallyforge.operators.joins import attach_totals
from tallyforge.sources.workspace import materialize

BEHAVIOUR_FEATURES = (
    "sessions",
    "minutes",
    "last_day",
    "matches",
    "wins",
    "coins_earned",
    "coins_spent",
    "purchases",
    "usd",
)


def player_behaviour_features(
    players: DataFrame,
    sessions: DataFrame,
    matches: DataFrame,
    ledger: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Compute lifetime ``BEHAVIOUR_FEATURES`` for each player in ``players``.

    Inputs must be deduplicated. Features default to 0 for players without events.
    """
    amount, count = F.col("amount"), F.count("*")
    last_day = F.max("day_since_install")
    earned = total(amount, amount > 0)
    spent = -total(amount, amount < 0)
    features = players.select("player_id")
    for events, aggregates in (
        (
            sessions,
            {"sessions": count, "minutes": F.sum("duration_min"), "last_day": last_day},
        ),
        (matches, {"matches": count, "wins": F.sum("won")}),
        (ledger, {"coins_earned": earned, "coins_spent": spent}),
        (purchases, {"purchases": count, "usd": F.sum("usd_amount")}),
    ):
        features = attach_totals(features, events, "player_id", **aggregates)
    return features.withColumns(
        {name: round_half_even(name, 2) for name in ("minutes", "usd")}
    )


def cluster_play_styles(
    features: DataFrame, k: int = 5, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Add a k-means cluster label, ``style``, numbered from 0 in descending order of sessions.

    Features are log-transformed and standardized; otherwise a few outliers (bots and big
    spenders) would take up all but one of the clusters.
    """
    materialized = materialize(features)
    log_features = {
        f"z_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in BEHAVIOUR_FEATURES
    }
    feature_cols = list(log_features)
    scaled = standardize(
        materialized.withColumns(log_features), dict(zip(feature_cols, feature_cols))
    )
    centres = kmeans(scaled, feature_cols, [k], n_init, seed)[k].centres
    sorted_centres = centres[
        (-centres[:, BEHAVIOUR_FEATURES.index("sessions")]).argsort(kind="stable")
    ]
    return scaled.select(
        *features.columns, nearest_centre(feature_cols, sorted_centres).alias("style")
    )
