"""Player breakdowns and active-player metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numbers import percent
from tallyforge.functions.series import preceding_window, whole
from tallyforge.functions.times import month_start, week_start
from tallyforge.operators.bitmaps import (
    WORD,
    count_members,
    build_id_bitmaps,
    bitmap_union_where,
    union_bitmaps,
    without,
)
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.summaries import explode_dimensions
from tallyforge.sources.workspace import materialize_with_metrics

# 2^15 registers give a HyperLogLog sketch a standard error of about 0.6%.
SKETCH_LG_K = 15


def player_mix(players: DataFrame) -> DataFrame:
    """Return install counts and date ranges: overall, by platform and by acquisition channel."""
    dimensions = {
        "all": F.lit("all"),
        "platform": "platform",
        "channel": "acquisition_channel",
    }
    breakdown = (
        explode_dimensions(players, dimensions)
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("players"),
            F.to_date(F.min("install_date")).alias("first_install"),
            F.to_date(F.max("install_date")).alias("last_install"),
        )
    )
    return lookup_join(breakdown, count_installs(players)).select(
        "dimension",
        "label",
        "players",
        percent("players", "installs").alias("share_pct"),
        "first_install",
        "last_install",
    )


def count_installs(players: DataFrame) -> DataFrame:
    """Count the cleaned players, returning a single row with ``installs``."""
    return players.agg(F.count("*").alias("installs"))


def daily_player_sets(sessions: DataFrame) -> DataFrame:
    """Build bitmaps of active player ids per ``date``, which can be unioned over longer periods."""
    valid_sessions = sessions.filter(F.isnotnull("session_time"))
    return build_id_bitmaps(
        valid_sessions, "player_id", [F.to_date("session_time").alias("date")]
    )


def daily_active(sessions: DataFrame) -> DataFrame:
    """Return the exact distinct player count per ``date`` as ``dau``."""
    return daily_player_sets(sessions).groupBy("date").agg(count_members().alias("dau"))


def active_by_period(daily_bitmaps: DataFrame) -> DataFrame:
    """Count distinct players exactly per day, week and month from :func:`daily_player_sets`."""
    with_periods = daily_bitmaps.withColumns(
        {"week": week_start("date"), "month": month_start("date")}
    )
    bitmap_columns = daily_bitmaps.drop("date").columns
    period_keys = ["grain", "period_start"]
    unpivoted = with_periods.unpivot(
        bitmap_columns, [F.col("date").alias("day"), "week", "month"], *period_keys
    )
    return (
        union_bitmaps(unpivoted, period_keys)
        .groupBy(*period_keys)
        .agg(count_members().alias("active_players"))
    )


def stickiness(
    daily_bitmaps: DataFrame, wau_days: int = 7, mau_days: int = 28
) -> DataFrame:
    """Compute DAU, rolling WAU and MAU, and stickiness for each date in :func:`daily_player_sets`.

    ``wau`` and ``mau`` are exact distinct counts over the trailing ``wau_days`` and ``mau_days``
    days, including the current date. ``stickiness_pct`` is DAU as a percentage of MAU.
    """
    days_ago = F.col("ago")
    exploded = daily_bitmaps.withColumn(
        "ago", F.explode(F.sequence(F.lit(0), F.lit(mau_days - 1)))
    )
    window_days = {"dau": 1, "wau": wau_days, "mau": mau_days}
    return (
        exploded.groupBy(F.date_add("date", days_ago).alias("date"), WORD)
        .agg(
            *(
                bitmap_union_where(days_ago < length).alias(name)
                for name, length in window_days.items()
            )
        )
        .groupBy("date")
        .agg(*(count_members(name).alias(name) for name in window_days))
        .filter("dau > 0")
        .withColumn("stickiness_pct", percent("dau", "mau"))
    )


def weekly_flows(daily_bitmaps: DataFrame) -> DataFrame:
    """Compute weekly growth accounting from :func:`daily_player_sets`.

    Active players are ``new`` (never seen before), ``retained`` from the previous week or
    ``returned`` after a longer gap. ``lapsed`` players were active in the previous week but not the
    current one. Includes every week with players in any category, up to the last with a session.
    """
    weekly_bitmaps = union_bitmaps(daily_bitmaps, [week_start("date").alias("week")])
    weekly_bitmaps, (max_week,) = materialize_with_metrics(
        weekly_bitmaps, F.max("week")
    )
    exploded = weekly_bitmaps.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(7))))
    current, previous = F.col("now"), F.col("earlier")
    week_pairs = exploded.groupBy(F.date_add("week", "ago").alias("week"), WORD).agg(
        bitmap_union_where(F.col("ago") == 0).alias("now"),
        bitmap_union_where(F.col("ago") == 7).alias("earlier"),
    )
    seen_before = F.zeroifnull(
        F.bit_or(current).over(
            preceding_window(Window.partitionBy(WORD).orderBy("week"))
        )
    )
    categories = {
        "active": current,
        "new": without(current, F.col("ever")),
        "retained": current.bitwiseAND(previous),
        "returned": without(current.bitwiseAND(F.col("ever")), previous),
        "lapsed": without(previous, current),
    }
    return (
        week_pairs.filter(F.col("week") <= F.lit(max_week))
        .withColumn("ever", seen_before)
        .groupBy("week")
        .agg(
            *(
                count_members(bitmap).alias(f"{name}_players")
                for name, bitmap in categories.items()
            )
        )
    )


def daily_active_summary(sessions: DataFrame) -> DataFrame:
    """Return :func:`daily_active` with a peak-day flag and the mean DAU over days with sessions."""
    rank_window = Window.orderBy(F.desc("dau"), "date")
    return daily_active(sessions).withColumns(
        {
            "is_peak": F.row_number().over(rank_window) == 1,
            "mean_dau": F.avg("dau").over(whole(rank_window)),
        }
    )


def estimate_active(sessions: DataFrame) -> DataFrame:
    """Estimate distinct players per day, week and month with HyperLogLog.

    Only one small sketch per task and day is shuffled; weeks and months merge the daily sketches.
    """
    daily_sketches = (
        sessions.filter(F.isnotnull("session_time"))
        .groupBy(F.to_date("session_time").alias("day"))
        .agg(F.hll_sketch_agg("player_id", SKETCH_LG_K).alias("players"))
    )
    return (
        daily_sketches.withColumns(
            {"week": week_start("day"), "month": month_start("day")}
        )
        .unpivot("players", ["day", "week", "month"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("active_players"))
    )
