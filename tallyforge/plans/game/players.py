"""Player-level features (early behaviour, spend, last activity) and monetization metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import percent, safe_divide
from tallyforge.functions.times import elapsed_days
from tallyforge.operators.cleaning import with_column_no_pushdown
from tallyforge.operators.joins import attach_totals, skew_safe_join

# Last day (inclusive) of the early activity window; the install day is day 0.
LAST_EARLY_DAY = 3
EARLY_FEATURES = ("early_sessions", "early_playmin", "early_matches")


def with_payer_flag(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``is_payer``: 1 if the player has any purchase, even with a null amount, otherwise 0."""
    return attach_totals(players, purchases, "player_id", is_payer=F.max(F.lit(1)))


def with_spend(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``is_payer`` and ``lifetime_usd``; ``purchases`` must already be deduplicated."""
    return attach_totals(
        players,
        purchases,
        "player_id",
        is_payer=F.max(F.lit(1)),
        lifetime_usd=F.sum("usd_amount"),
    )


def with_last_active_day(players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``last_active_day``, the player's maximum ``day_since_install``, defaulting to 0."""
    return attach_totals(
        players, sessions, "player_id", last_active_day=F.max("day_since_install")
    )


def with_early_sessions(
    players: DataFrame, sessions: DataFrame, last_day: int = LAST_EARLY_DAY
) -> DataFrame:
    """Add each player's session count and total minutes played through ``last_day``."""
    return attach_totals(
        players,
        sessions.filter(F.col("day_since_install") <= last_day),
        "player_id",
        early_sessions=F.count("*"),
        early_playmin=F.sum("duration_min"),
    )


def with_session_summary(
    players: DataFrame, sessions: DataFrame, last_day: int = LAST_EARLY_DAY
) -> DataFrame:
    """Add the :func:`with_early_sessions` and :func:`with_last_active_day` columns in one scan."""
    is_early = F.col("day_since_install") <= last_day
    return attach_totals(
        players,
        sessions,
        "player_id",
        early_sessions=F.count_if(is_early),
        early_playmin=total("duration_min", is_early),
        last_active_day=F.max("day_since_install"),
    )


def early_matches(
    players: DataFrame, matches: DataFrame, last_day: int = LAST_EARLY_DAY
) -> DataFrame:
    """Return matches played through ``last_day``, measured in 24-hour periods since install."""
    with_install_date = skew_safe_join(
        matches, players.select("player_id", "install_date"), ["player_id"]
    )
    # A plain filter would be partially pushed below the join, evaluating each timestamp twice.
    with_elapsed_days = with_column_no_pushdown(
        with_install_date,
        "day_since_install",
        elapsed_days("install_date", "match_time"),
    )
    return with_elapsed_days.filter(F.col("day_since_install") <= last_day)


def with_early_matches(
    players: DataFrame, matches: DataFrame, last_day: int = LAST_EARLY_DAY
) -> DataFrame:
    """Add each player's :func:`early_matches` count, deduplicating only after filtering."""
    filtered_matches = early_matches(players, matches, last_day)
    return attach_totals(
        players,
        filtered_matches,
        "player_id",
        early_matches=F.count_distinct("match_id"),
    )


def player_features(
    players: DataFrame,
    sessions: DataFrame,
    matches: DataFrame,
    purchases: DataFrame,
    last_day: int = LAST_EARLY_DAY,
) -> DataFrame:
    """Add early behaviour and spend to the cleaned players; ``matches`` may contain duplicates."""
    with_activity = with_early_sessions(
        with_early_matches(players, matches, last_day), sessions, last_day
    )
    return with_spend(with_activity, purchases)


def spender_comparison(features: DataFrame) -> DataFrame:
    """Compare the mean early behaviour features of payers and non-payers."""
    player_group = F.when(F.col("is_payer") == 1, "spender").otherwise("non-spender")
    means = [F.avg(name).alias(f"avg_{name}") for name in EARLY_FEATURES]
    return features.groupBy(player_group.alias("player_group")).agg(
        F.count("*").alias("players"), *means
    )


def monetization(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute payer rate, revenue per install (ARPU) and revenue per payer (ARPPU).

    Payers missing from ``players`` are included in the payer count and revenue, but excluded from
    the payer rate.
    """
    known_players = players.select("player_id", F.lit(True).alias("listed"))
    payers = purchases.groupBy("player_id").agg(total("usd_amount").alias("spent"))
    n_installs = F.count("listed")
    n_payers = F.count("spent")
    revenue = total("spent")
    n_known_payers = F.count_if(F.col("listed") & F.isnotnull("spent"))
    return known_players.join(payers, "player_id", "full").agg(
        n_installs.alias("installs"),
        n_payers.alias("payers"),
        percent(n_known_payers, n_installs).alias("payer_rate_pct"),
        revenue.alias("revenue_usd"),
        safe_divide(revenue, n_installs).alias("arpu"),
        safe_divide(revenue, n_payers).alias("arppu"),
    )
