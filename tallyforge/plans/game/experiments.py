"""Sample size estimation for A/B tests of coin sinks or onboarding."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import safe_divide
from tallyforge.operators.joins import attach_totals
from tallyforge.plans.game.players import with_spend

# A test aims to move the target metrics without degrading the guardrail metrics.
METRIC_ROLES = {
    "net_coins": "target",
    "d1_retained": "target",
    "d7_retained": "guardrail",
    "is_payer": "guardrail",
    "revenue_usd": "guardrail",
}


def player_metrics(
    players: DataFrame, sessions: DataFrame, ledger: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Add the ``METRIC_ROLES`` metrics to ``players``, defaulting to 0 if there is no activity."""
    day = F.col("day_since_install")
    retention_days = (1, 7)
    retention_aggs = {
        f"d{n}_retained": F.max((day == n).cast("int")) for n in retention_days
    }
    with_retention = attach_totals(
        players,
        sessions.filter(day.isin(*retention_days)),
        "player_id",
        **retention_aggs,
    )
    dated_txns = ledger.dropna(subset="txn_time")
    with_net_coins = attach_totals(
        with_retention, dated_txns, "player_id", net_coins=F.sum("amount")
    )
    return with_spend(with_net_coins, purchases).withColumnRenamed(
        "lifetime_usd", "revenue_usd"
    )


def estimate_sample_sizes(
    metrics: DataFrame,
    relative_effect: float = 0.05,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate the baseline and required sample size for each metric in :func:`player_metrics`.

    ``players_per_arm`` is the sample size a two-sided test with equal arms needs to detect
    ``relative_effect`` against the baseline. ``detectable_change`` is the absolute minimum
    detectable effect at the current player count. Values are null where they are undefined
    because there are too few players or the baseline is 0.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)

    def summarize_metric(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            F.lit(METRIC_ROLES[name]).alias("role"),
            F.count("*").alias("n_players"),
            F.avg(name).alias("baseline"),
            F.stddev_samp(name).alias("std_dev"),
        )

    summaries = metrics.agg(F.array(*map(summarize_metric, METRIC_ROLES)).alias("all"))
    scaled_std_dev = z * F.col("std_dev")
    return summaries.select(F.inline("all")).withColumns(
        {
            "players_per_arm": 2
            * F.pow(
                safe_divide(scaled_std_dev, relative_effect * F.col("baseline")), 2
            ),
            "detectable_change": safe_divide(2 * scaled_std_dev, F.sqrt("n_players")),
        }
    )
