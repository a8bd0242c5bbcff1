"""Models that predict payer conversion and lifetime value from early player behaviour.

All functions work from the player features. Only early behaviour, platform and acquisition
channel are used as predictors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.features import dummy_levels, one_hot_encode, stratified_split
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.models import (
    LinearModel,
    evaluate_scores,
    fit_least_squares,
    fit_logistic,
    odds_ratios,
)
from tallyforge.plans.game.players import EARLY_FEATURES
from tallyforge.sources.workspace import materialize

CATEGORIES = ("platform", "acquisition_channel")

# A player is predicted to pay above this probability.
PAYER_THRESHOLD = 0.5


def one_hot_features(players: DataFrame) -> DataFrame:
    """Return one-hot encoded features in long format, with one row per player and feature."""
    return one_hot_encode(players.select("player_id", *CATEGORIES), CATEGORIES).drop(
        *CATEGORIES
    )


def split_players(players: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``split``, holding out 30% of players as ``test``, stratified by ``is_payer``."""
    return stratified_split(players, "is_payer", "player_id", seed=seed)


def fit_payer_model(
    train: DataFrame, levels_source: DataFrame | None = None
) -> LinearModel | None:
    """Fit a logistic model of ``is_payer`` with dummy levels from ``levels_source`` or ``train``."""
    levels = dummy_levels(levels_source or train, CATEGORIES)
    return fit_logistic(train, "is_payer", _early_feature_columns(), levels)


def with_payer_probability(players: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add each player's ``probability`` of paying, or null if there is no model."""
    if model:
        return model.with_probability(players)
    return players.withColumn("probability", F.lit(None).cast("double"))


def payer_scores(features: DataFrame, seed: int = 42) -> DataFrame:
    """Predict every player's probability of paying with a model fitted on the training split only.

    Scores are null if the training split contains no payers or only payers.
    """
    players = _materialize_model_input(features, split_seed=seed)
    scored = with_payer_probability(
        players, fit_payer_model(_filter_train_split(players), players)
    )
    scored = scored.select("player_id", "is_payer", "split", "probability")
    return scored.withColumn(
        "predicted", (F.col("probability") > PAYER_THRESHOLD).cast("int")
    )


def payer_model_report(scores: DataFrame) -> DataFrame:
    """Evaluate :func:`payer_scores` on the test split and report the overall payer rate.

    If no model could be fitted, all players are treated as predicted non-payers.
    """
    test_scores = scores.filter(F.col("split") == "test").fillna(
        0, ["probability", "predicted"]
    )
    metrics = evaluate_scores(
        test_scores, "is_payer", "probability", F.col("predicted") == 1
    )
    overall_stats = scores.agg(
        F.count("*").alias("n_players"), F.avg("is_payer").alias("base_rate")
    )
    return lookup_join(overall_stats, metrics.drop("n_rows", "base_rate"))


def payer_odds_ratios(features: DataFrame, top_n: int = 6) -> DataFrame:
    """Return each feature's odds ratio per unit from a payer model fitted on all players."""
    model = fit_payer_model(_materialize_model_input(features))
    return odds_ratios(features.sparkSession, model).withColumn(
        "is_top", F.col("position") <= top_n
    )


def session_rule_evaluation(players: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Evaluate a baseline classifier that predicts payers from early session count alone."""
    predicted = F.col("early_sessions") >= min_sessions
    metrics = evaluate_scores(players, "is_payer", "early_sessions", predicted)
    return metrics.withColumnRenamed("n_rows", "n_players")


def lifetime_values(features: DataFrame, seed: int = 42) -> DataFrame:
    """Return actual and predicted spend per player from a least-squares fit on the training split.

    Log-transformed copies of the early features keep a single outlier, such as a bot, from
    dominating the fit. Predictions are clipped to the range of spend in the training split.
    """
    players = _materialize_model_input(features, "lifetime_usd", split_seed=seed)
    train = _filter_train_split(players)
    min_spend, max_spend = train.agg(
        F.min("lifetime_usd"), F.max("lifetime_usd")
    ).first()
    predicted = F.lit(min_spend or 0.0)
    if min_spend != max_spend:
        log_features = {f"log_{name}": F.log1p(name) for name in EARLY_FEATURES}
        levels = dummy_levels(players, CATEGORIES)
        model = fit_least_squares(
            train, "lifetime_usd", _early_feature_columns() | log_features, levels
        )
        players = model.with_margin(players)
        predicted = F.least(F.greatest("margin", F.lit(min_spend)), F.lit(max_spend))
    return players.select(
        "player_id", "lifetime_usd", "split", predicted.alias("predicted_usd")
    )


def _materialize_model_input(
    features: DataFrame, *label_cols: str, split_seed: int | None = None
) -> DataFrame:
    """Materialize the columns needed for training and scoring so they are computed only once."""
    players = features.select(
        "player_id", "is_payer", *label_cols, *EARLY_FEATURES, *CATEGORIES
    )
    return materialize(
        players if split_seed is None else split_players(players, split_seed)
    )


def _filter_train_split(players: DataFrame) -> DataFrame:
    return players.filter(F.col("split") == "train")


def _early_feature_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in EARLY_FEATURES}
