"""Item balance analysis against a fair win rate of 50%."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import percent, safe_divide
from tallyforge.functions.significance import proportion_p_value, wilson_interval
from tallyforge.functions.text import normalize_text
from tallyforge.functions.times import week_start
from tallyforge.operators.ordering import cumulative_counts, first_per_key
from tallyforge.operators.sql import run_sql
from tallyforge.operators.summaries import with_share
from tallyforge.sources.workspace import materialize

# The fair win rate, and the thresholds at which a statistically significant gap affects gameplay.
FAIR_WIN_RATE = 0.5
OVERPOWERED_THRESHOLD = 0.55
UNDERPOWERED_THRESHOLD = 0.45

# Flag pay-to-win risk when the premium item win rate exceeds the free one by more than this.
PAY_TO_WIN_GAP = 0.03

_WIN_RATE_RANK_SQL = """
SELECT item, n, win_pct, CAST(items_total - items_through + 1 AS INT) AS power_rank
FROM win_rates JOIN per_rate ON win_pct = value
"""


def item_results(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Count matches and wins by normalized ``item_name`` (including null) and ``group_cols``.

    Pre-aggregating by raw item name means normalization runs once per group, not once per row.
    """
    raw_name_counts = matches.groupBy("item_equipped", *group_cols).agg(
        F.count("*").alias("matches"), F.sum("won").alias("wins")
    )
    return raw_name_counts.groupBy(
        normalize_text("item_equipped").alias("item_name"), *group_cols
    ).agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))


def with_item_attributes(results: DataFrame, items: DataFrame) -> DataFrame:
    """Left join item attributes, deduplicating items by name and keeping the lowest ``item_id``."""
    return results.join(
        first_per_key(items, ["item_name"], ["item_id"]), "item_name", "left"
    )


def classify_balance() -> Column:
    """Classify item balance from the ``wins`` and ``matches`` columns.

    With enough matches even a 51% win rate is significant, so an item is labelled overpowered or
    underpowered only if its 95% confidence interval excludes the fair rate and the effect size
    is also large.
    """
    ci_low, ci_high = wilson_interval("wins", "matches")
    win_rate = safe_divide("wins", "matches")
    return (
        F.when(F.lit(FAIR_WIN_RATE).between(ci_low, ci_high), "balanced")
        .when(win_rate >= OVERPOWERED_THRESHOLD, "OVERPOWERED")
        .when(win_rate <= UNDERPOWERED_THRESHOLD, "UNDERPOWERED")
        .otherwise("skewed (sig., small)")
    )


def item_balance(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Build the item dimension: attributes, pick rate, win rate with CI and p-value, and verdict."""
    with_pick_rate = with_share(item_results(matches), "matches", "pick_rate_pct")
    ci_low, ci_high = wilson_interval("wins", "matches")
    return with_item_attributes(
        with_pick_rate.dropna(subset="item_name"), items
    ).select(
        "item_name",
        "slot",
        "is_premium",
        "base_price_soft",
        "design_power",
        "matches",
        "pick_rate_pct",
        percent("wins", "matches").alias("win_rate_pct"),
        (100 * ci_low).alias("ci_low_pct"),
        (100 * ci_high).alias("ci_high_pct"),
        proportion_p_value("wins", "matches", FAIR_WIN_RATE).alias("p_value"),
        classify_balance().alias("verdict"),
    )


def premium_gap(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Compare the mean win rates of premium and free items, weighting each item equally."""
    is_premium = F.col("is_premium")
    win_rate = safe_divide("wins", "matches")
    mean_win_rates = with_item_attributes(item_results(matches), items).agg(
        F.count_if(is_premium).alias("premium_items"),
        F.count_if(~is_premium).alias("free_items"),
        F.avg(F.when(is_premium, win_rate)).alias("premium_win_rate"),
        F.avg(F.when(~is_premium, win_rate)).alias("free_win_rate"),
    )
    gap = F.col("premium_win_rate") - F.col("free_win_rate")
    # Round so floating-point error cannot change the verdict: 0.53 - 0.5 is slightly above 0.03.
    exceeds_threshold = F.round(gap, 12) > PAY_TO_WIN_GAP
    verdict = F.when(exceeds_threshold, "PAY-TO-WIN risk").otherwise("roughly fair")
    return mean_win_rates.withColumns({"gap": gap, "verdict": verdict})


def item_rank(matches: DataFrame) -> DataFrame:
    """Rank items by win rate; ties share a rank and leave a gap, as with SQL ``RANK``.

    Item names are free text and may have high cardinality, so ranks are derived from cumulative
    counts per distinct win rate.
    """
    results = item_results(matches).select(
        "item_name", "matches", percent("wins", "matches")
    )
    win_rates = materialize(results.toDF("item", "n", "win_pct"))
    rate_counts = cumulative_counts(win_rates, "win_pct", {"items": F.count("*")})
    tables = {"win_rates": win_rates, "per_rate": rate_counts}
    return run_sql(matches.sparkSession, _WIN_RATE_RANK_SQL, tables)


def control_chart(matches: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return weekly item win rates with control limits ``sigmas`` standard errors from 50%."""
    valid_matches = matches.dropna(subset=["item_equipped", "match_time"])
    weekly_results = item_results(
        valid_matches.withColumn("week_start", week_start("match_time")), "week_start"
    )
    margin = sigmas / 2 / F.sqrt("matches")
    # Compare integer net wins so floating-point error does not flag a rate exactly on a limit.
    net_wins = 2 * F.col("wins") - F.col("matches")
    limit = sigmas * F.sqrt("matches")
    signal = (
        F.when(net_wins > limit, "high")
        .when(net_wins < -limit, "low")
        .otherwise("in control")
    )
    return weekly_results.select(
        "item_name",
        "week_start",
        "matches",
        safe_divide("wins", "matches").alias("win_rate"),
        (FAIR_WIN_RATE - margin).alias("lower_limit"),
        (FAIR_WIN_RATE + margin).alias("upper_limit"),
        signal.alias("signal"),
    )
