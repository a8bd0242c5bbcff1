"""Reallocate next period's calls by doctor potential, keeping the total call count unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.operators.joins import union_by_name
from tallyforge.operators.summaries import apportion
from tallyforge.plans.crm.segments import CHAMPIONS
from tallyforge.sources.workspace import materialize_with_metrics


def call_plan(doctors: DataFrame) -> DataFrame:
    """Return ``current_calls`` and ``planned_calls`` for each doctor in the doctor dimension.

    Champions keep their calls. The other doctors' calls are pooled and reallocated among them in
    proportion to potential. If none of them has a positive potential, the allocation is unchanged.
    """
    current_calls = F.col("hcp_total_calls").alias("current_calls")
    selected = doctors.select(
        "hcp_id", "region", "segment_name", "potential_score", current_calls
    )
    is_pooled = F.col("segment_name") != CHAMPIONS
    materialized, (n_pooled_calls, n_eligible) = materialize_with_metrics(
        selected,
        total("current_calls", is_pooled),
        F.count_if(is_pooled & (F.col("potential_score") > 0)),
    )
    plan = materialized.withColumn("planned_calls", F.col("current_calls"))
    if n_eligible:
        pooled = materialized.filter(is_pooled)
        allocated = apportion(
            pooled, n_pooled_calls, "potential_score", "hcp_id", "planned_calls"
        )
        plan = union_by_name([plan.filter(~is_pooled), allocated])
    return plan.withColumn(
        "call_change", F.col("planned_calls") - F.col("current_calls")
    )
