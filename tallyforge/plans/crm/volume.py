"""Prescription and call volumes by product, region, channel and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.summaries import explode_dimensions, with_share
from tallyforge.plans.crm.cleaning import with_region


def with_doctor_region(totals: DataFrame, doctors: DataFrame) -> DataFrame:
    """Add ``region_id`` to per-doctor totals; null for rows with no match in ``doctors``."""
    return totals.join(doctors.select("hcp_id", "region_id"), "hcp_id", "left")


def script_totals(
    prescriptions: DataFrame,
    doctors: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    *by: str,
) -> DataFrame:
    """Sum ``scripts`` per region id, product id and ``by``, aggregating before each join."""
    per_doctor = prescriptions.groupBy("hcp_id", "product_id", *by).agg(
        F.sum("script_count").alias("scripts")
    )
    with_region_id = with_doctor_region(per_doctor, doctors)
    totals = with_region_id.groupBy(*by, "region_id", "product_id").agg(
        F.sum("scripts").alias("scripts")
    )
    product_names = products.select("product_id", "product")
    return with_region(totals, regions).join(product_names, "product_id", "left")


def volume_leaders(
    prescriptions: DataFrame,
    doctors: DataFrame,
    regions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Rank known products and regions separately by scripts, merging entries that share a name."""
    totals = script_totals(prescriptions, doctors, regions, products)
    rank_window = Window.partitionBy("dimension").orderBy(F.desc("scripts"), "label")
    return (
        explode_dimensions(totals, {"product": "product", "region": "region"})
        .groupBy("dimension", "label")
        .agg(F.sum("scripts").alias("scripts"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def call_activity(calls: DataFrame) -> DataFrame:
    """Count calls by channel and by month, with each row's percentage share of its dimension."""
    channel_month_counts = calls.groupBy("call_type", "call_month").count()
    month = F.col("call_month").cast("string").substr(1, len("yyyy-MM"))
    counts = (
        explode_dimensions(
            channel_month_counts, {"channel": "call_type", "month": month}
        )
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("n_calls"))
    )
    return with_share(counts, "n_calls", "share_pct", by=["dimension"])
