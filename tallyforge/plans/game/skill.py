"""Item win rates adjusted for player skill, to separate item strength from selection bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import safe_divide
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import running_totals
from tallyforge.plans.game.items import item_results
from tallyforge.sources.workspace import materialize


def with_skill_stratum(matches: DataFrame, n_strata: int = 5) -> DataFrame:
    """Add a zero-based ``stratum`` from the player's prior win rate; drop matches with no time.

    Win rates are smoothed with one extra win and one extra loss, so new players start in the
    middle stratum. Sorting for skewed keys, such as bots, is distributed across tasks.
    """
    timestamped_matches = materialize(matches.dropna(subset="match_time"))
    total_exprs = {"_played": F.lit(1), "_wins": "won"}
    cumulative = running_totals(
        timestamped_matches, ["match_time", "match_id"], total_exprs, ["player_id"]
    )
    stratum = F.expr(f"{n_strata} * (_wins - won + 1) DIV (_played + 1)")
    return cumulative.withColumn("stratum", stratum).drop(*total_exprs)


def item_skill_effect(matches: DataFrame, n_strata: int = 5) -> DataFrame:
    """Compare each item's win rate with the rate expected from its users' skill.

    ``odds_ratio`` is the Mantel-Haenszel (1959) odds ratio of the item against all other items,
    pooled across strata. Matches without an item contribute only to the skill estimate.
    """
    stratified = with_skill_stratum(matches, n_strata).dropna(subset="item_equipped")
    item_stats = materialize(item_results(stratified, "stratum"))
    stratum_totals = (
        item_stats.groupBy("stratum")
        .sum("matches", "wins")
        .toDF("stratum", "size", "won")
    )

    n_matches = F.col("matches")
    wins = F.col("wins")
    size = F.col("size")
    other_wins = F.col("won") - wins
    other_losses = size - n_matches - other_wins
    win_rate = F.sum(wins) / F.sum(n_matches)
    expected_win_rate = F.sum(n_matches / size * F.col("won")) / F.sum(n_matches)
    odds_ratio = safe_divide(
        F.sum(wins / size * other_losses), F.sum((n_matches - wins) / size * other_wins)
    )
    return (
        lookup_join(item_stats, F.broadcast(stratum_totals), ["stratum"])
        .groupBy("item_name")
        .agg(
            F.sum(n_matches).alias("matches"),
            win_rate.alias("win_rate"),
            expected_win_rate.alias("expected_win_rate"),
            (win_rate - expected_win_rate).alias("skill_adjusted_edge"),
            odds_ratio.alias("odds_ratio"),
        )
    )
