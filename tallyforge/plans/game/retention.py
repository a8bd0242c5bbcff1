"""Player retention metrics.

Days since install are device-reported. Duplicate sessions do not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import percent, safe_divide
from tallyforge.functions.times import week_start
from tallyforge.operators.bitmaps import MEMBERS, count_members, build_id_bitmaps
from tallyforge.operators.joins import attach_totals, lookup_join, union_by_name
from tallyforge.operators.ordering import running_totals
from tallyforge.plans.game.audience import count_installs
from tallyforge.sources.workspace import materialize

CHECKPOINT_DAYS = (1, 7, 30)

# The funnel's stages, in order.
FUNNEL_STAGES = ("Installed", "Played a match", "Returned D1", "Ever paid")


def retention_curve(
    players: DataFrame, sessions: DataFrame, last_day: int = 30
) -> DataFrame:
    """Return the share of all installs active on exactly day N, for N from 0 to ``last_day``."""
    day = F.col("day_since_install")
    sessions_in_range = sessions.filter(day.between(0, last_day))
    daily_bitmaps = build_id_bitmaps(
        sessions_in_range, "player_id", [day.cast("int").alias("day")]
    )
    days = players.sparkSession.tvf.explode(F.sequence(F.lit(0), F.lit(last_day))).toDF(
        "day"
    )
    active_counts = attach_totals(
        days, daily_bitmaps, "day", active_players=count_members()
    )
    return lookup_join(active_counts, count_installs(players)).withColumn(
        "retention", safe_divide("active_players", "installs")
    )


def retention_checkpoints(
    curve: DataFrame, days: Sequence[int] = CHECKPOINT_DAYS
) -> DataFrame:
    """Return one row with the retention on each of ``days`` and the day-1 drop-off rate."""

    def retention_on(day: int) -> Column:
        return F.max(F.when(F.col("day") == day, F.col("retention")))

    return curve.agg(
        F.max("installs").alias("installs"),
        *(retention_on(day).alias(f"d{day}_retention") for day in days),
        (1 - retention_on(1)).alias("d1_drop"),
    )


def cohort_retention(
    players: DataFrame, sessions: DataFrame, days: Sequence[int] = CHECKPOINT_DAYS
) -> DataFrame:
    """Return the share of each weekly install cohort active on exactly day N, for N in ``days``."""
    day = F.col("day_since_install")
    retention_flags = {f"d{n}_retention": F.max((day == n).cast("int")) for n in days}
    cohort_players = players.dropna(subset="install_date")
    return (
        attach_totals(
            cohort_players,
            sessions.filter(day.isin(*days)),
            "player_id",
            **retention_flags,
        )
        .groupBy(week_start("install_date").alias("cohort_week"))
        .agg(
            F.count("*").alias("installs"),
            *(F.avg(name).alias(name) for name in retention_flags),
        )
    )


def active_day_sets(
    sessions: DataFrame, days: Sequence[int] = CHECKPOINT_DAYS
) -> DataFrame:
    """Return each player's sorted active days, with an activity flag for each of ``days``.

    The collected set grows with a player's distinct active days, not their session count.
    """
    player_days = (
        sessions.filter(F.isnotnull("day_since_install"))
        .groupBy("player_id")
        .agg(F.sort_array(F.collect_set("day_since_install")).alias("active_days"))
    )
    return player_days.withColumns(
        {"n_active_days": F.size("active_days")}
        | {f"active_d{day}": F.array_contains("active_days", day) for day in days}
    )


def funnel(
    players: DataFrame, sessions: DataFrame, matches: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count distinct players per stage. Stages are independent, so counts need not decrease."""
    stage_dfs = [
        players,
        matches,
        sessions.filter(F.col("day_since_install") == 1),
        purchases,
    ]
    player_stages = union_by_name(
        df.select("player_id", F.lit(index).alias("stage"))
        for index, df in enumerate(stage_dfs)
    )
    stage_bitmaps = (
        F.when(F.col("stage") == index, F.col(MEMBERS))
        for index in range(len(stage_dfs))
    )
    sizes = F.array(*map(count_members, stage_bitmaps))
    stage_counts = build_id_bitmaps(player_stages, "player_id", ["stage"]).agg(
        sizes.alias("sizes")
    )
    return stage_counts.select(
        "sizes", F.posexplode("sizes").alias("index", "players")
    ).select(
        (F.col("index") + 1).alias("stage_order"),
        F.get(F.lit(list(FUNNEL_STAGES)), "index").alias("stage"),
        "players",
        percent("players", F.get("sizes", 0)).alias("pct_of_installs"),
    )


def churn_survival(sessions: DataFrame, inactivity_days: int = 14) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of player lifetime (last active day since install).

    A player has churned if their last session is more than ``inactivity_days`` before the end of
    the data; all other players are censored. Only the table of distinct lifetimes is sorted.
    """
    lifetimes = materialize(
        sessions.filter((F.col("day_since_install") >= 0) & F.isnotnull("session_time"))
        .groupBy("player_id")
        .agg(
            F.max("day_since_install").alias("day"),
            F.max("session_time").alias("last_seen"),
        )
        .groupBy("day", F.to_date("last_seen").alias("last_seen"))
        .count()
    )
    is_churned = F.datediff("data_end", "last_seen") > inactivity_days
    daily_exits = materialize(
        lookup_join(lifetimes, lifetimes.agg(F.max("last_seen").alias("data_end")))
        .groupBy("day")
        .agg(
            total("count", is_churned).alias("churned"),
            total("count", ~is_churned).alias("censored"),
        )
    )
    n_exits = F.col("churned") + F.col("censored")
    risk_table = materialize(
        running_totals(daily_exits, [-F.col("day")], {"at_risk": n_exits})
    )
    # Compute the cumulative product as a running sum of logs. The survival rate can be zero
    # (all at-risk players churn) only on the last day.
    survival_rate = 1 - safe_divide("churned", "at_risk")
    cumulative = running_totals(
        risk_table, ["day"], {"log_survival": F.log(survival_rate)}
    )
    survival = F.when(survival_rate > 0, F.exp("log_survival")).otherwise(0.0)
    return cumulative.select(
        "day", "at_risk", "churned", "censored", survival.alias("survival")
    )
