"""Fact tables, dimensions and measures for the sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import safe_divide
from tallyforge.functions.text import is_blank
from tallyforge.operators.joins import skew_safe_join, lookup_join, union_by_name
from tallyforge.operators.summaries import explode_dimensions
from tallyforge.plans.crm.cleaning import with_region
from tallyforge.plans.crm.doctors import doctor_activity
from tallyforge.plans.crm.reps import primary_reps
from tallyforge.plans.crm.volume import script_totals
from tallyforge.sources.workspace import materialize


def dim_rep(reps: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the rep dimension with the region name and a missing-email flag."""
    return with_region(reps, regions).select(
        "rep_id",
        "rep_name",
        "region_id",
        "region",
        "tenure_years",
        is_blank("email").alias("email_missing"),
    )


def dim_hcp(segmented_doctors: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the doctor dimension with imputed potential, segment, and script and call totals."""
    return with_region(segmented_doctors, regions).select(
        "hcp_id",
        "specialty",
        "region",
        F.col("potential_filled").alias("potential_score"),
        "decile",
        "segment",
        "segment_name",
        F.col("total_scripts").alias("hcp_total_scripts"),
        F.col("n_calls").alias("hcp_total_calls"),
    )


def fact_scripts(
    prescriptions: DataFrame,
    doctors: DataFrame,
    calls: DataFrame,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Build the prescription fact with each doctor's region and primary rep (null if unmatched).

    Both keys are resolved per doctor first, so the large fact table is joined only once.
    Pass the raw prescriptions as ``hot_key_source`` to detect skewed ``hcp_id`` keys more cheaply.
    """
    doctor_keys = doctors.select("hcp_id", "region_id").join(
        primary_reps(calls).select("hcp_id", "rep_id"), "hcp_id", "full"
    )
    return skew_safe_join(
        prescriptions, doctor_keys, ["hcp_id"], hot_key_source
    ).select(
        "script_id",
        "script_month",
        "hcp_id",
        "rep_id",
        "product_id",
        "region_id",
        "script_count",
    )


def fact_monthly(
    prescriptions: DataFrame,
    doctors: DataFrame,
    regions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate scripts by month, the doctor's region name and product name."""
    return (
        script_totals(prescriptions, doctors, regions, products, "script_month")
        .dropna(subset=["region", "product"])
        .groupBy("script_month", "region", "product")
        .agg(F.sum("scripts").alias("scripts"))
    )


def kpi_slices(
    doctors: DataFrame, calls: DataFrame, prescriptions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute KPIs overall and sliced separately by doctor ``region``, specialty and product.

    Filters propagate only from a dimension to the fact table. A product filter therefore affects
    only the script total, which includes doctors missing from the dimension unless a doctor filter
    applies. Scripts per call is a ratio of sums, not a mean of per-doctor ratios.
    """
    # Materialize this aggregate because both the doctor and product totals use it.
    script_sum = F.sum("script_count").alias("script_count")
    doctor_product_totals = materialize(
        prescriptions.groupBy("hcp_id", "product_id").agg(script_sum)
    )
    region_specialty_totals = (
        doctor_activity(doctors, calls, doctor_product_totals)
        .groupBy("region", "specialty")
        .agg(
            F.count("*").alias("doctors"),
            F.sum("n_calls").alias("calls"),
            F.sum("total_scripts").alias("doctor_scripts"),
        )
    )
    product_totals = (
        doctor_product_totals.groupBy("product_id")
        .agg(F.sum("script_count").alias("fact_scripts"))
        .join(products.select("product_id", "product"), "product_id", "left")
    )
    subtotals = materialize(union_by_name([region_specialty_totals, product_totals]))
    measures = [
        total("doctors").alias("hcp_count"),
        total("calls").alias("total_calls"),
        safe_divide(F.sum("doctor_scripts"), F.sum("calls")).alias("scripts_per_call"),
    ]

    def group_by_slice(*dimensions: str) -> GroupedData:
        exploded = explode_dimensions(subtotals, {name: name for name in dimensions})
        return exploded.groupBy(F.col("dimension").alias("slice_by"), "label")

    fact_total = total("fact_scripts").alias("total_scripts")
    overall = subtotals.agg(
        F.lit("all").alias("slice_by"), F.lit("all").alias("label"), fact_total
    )
    by_product = lookup_join(
        union_by_name([overall, group_by_slice("product").agg(fact_total)]),
        subtotals.agg(*measures),
    )
    doctor_total = total("doctor_scripts").alias("total_scripts")
    return union_by_name(
        [by_product, group_by_slice("region", "specialty").agg(doctor_total, *measures)]
    )
