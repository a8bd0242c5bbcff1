"""Field-sales queries, each run against a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.summaries import concentration_curve, histogram, top_share
from tallyforge.plans.crm import call_effect, cleaning, marts, segments, volume
from tallyforge.plans.crm.call_plan import call_plan
from tallyforge.plans.crm.doctors import with_total_scripts
from tallyforge.plans.crm.export import export_sales_star
from tallyforge.plans.crm.tables import INPUTS, SalesTables
from tallyforge.plans.star import export_from_parquet
from tallyforge.sources.tables import RawTables


def _load_sales_tables(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables(RawTables(spark, data_dir))


def _load_doctor_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _load_sales_tables(spark, data_dir)
    return with_total_scripts(sales.doctors, sales.scripts_with())


def crm_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate in-period calls and impute null or invalid durations with the channel median."""
    return cleaning.calls_with_durations(RawTables(spark, data_dir)["crm_calls"])


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing durations per channel and estimate the median fill value in a single pass."""
    durations = _load_sales_tables(spark, data_dir).calls_with(
        "call_type", "duration_min"
    )
    return cleaning.duration_fill_values(durations)


def crm_duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact call duration quartiles and outlier counts per channel."""
    durations = _load_sales_tables(spark, data_dir).calls_with(
        "call_type", "duration_min"
    )
    return cleaning.duration_quartiles(durations)


def crm_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each cleaning rule, so that no data is changed silently."""
    raw = RawTables(spark, data_dir)
    return cleaning.cleaning_report(
        raw["crm_reps"], raw["crm_hcps"], raw["crm_calls"], raw["crm_prescriptions"]
    )


def crm_doctor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed potential, call count and script total for each doctor in ``crm_hcps``."""
    sales = _load_sales_tables(spark, data_dir)
    return cleaning.with_region(sales.activity_with_potential, sales.regions).select(
        "hcp_id",
        "specialty",
        "region",
        "decile",
        "potential_filled",
        "n_calls",
        "total_scripts",
        "scripts_per_call",
    )


def crm_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products and prescriber regions by script volume."""
    sales = _load_sales_tables(spark, data_dir)
    scripts = sales.scripts_with("product_id")
    return volume.volume_leaders(scripts, sales.doctors, sales.regions, sales.products)


def crm_call_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and shares by channel and by month."""
    return volume.call_activity(
        _load_sales_tables(spark, data_dir).calls_with("call_type", "call_month")
    )


def crm_script_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of total scripts per doctor with 40 equal-width bins."""
    bins = histogram(_load_doctor_scripts(spark, data_dir), "total_scripts", bins=40)
    return bins.withColumnRenamed("n", "n_doctors")


def crm_script_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative script share against cumulative doctor share, top prescribers first."""
    curve = concentration_curve(
        _load_doctor_scripts(spark, data_dir), "hcp_id", "total_scripts"
    )
    return curve.withColumnsRenamed(
        {
            "cum_value": "cum_scripts",
            "cum_entity_pct": "cum_doctor_pct",
            "cum_value_pct": "cum_script_pct",
        }
    )


def crm_top_doctor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all scripts written by the top 20% of doctors."""
    return top_share(
        _load_doctor_scripts(spark, data_dir), "total_scripts"
    ).withColumnsRenamed(
        {
            "n_rows": "n_doctors",
            "top_rows": "top_doctors",
            "top_total": "top_scripts",
            "total": "all_scripts",
        }
    )


def crm_call_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress doctors' scripts on their calls, with and without controlling for potential."""
    return call_effect.call_effect(
        _load_sales_tables(spark, data_dir).activity_with_potential
    )


def crm_call_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 points for plotting the regression line of scripts on calls."""
    return call_effect.trend_line(_load_sales_tables(spark, data_dir).activity)


def crm_region_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression line of scripts on calls for each region."""
    sales = _load_sales_tables(spark, data_dir)
    return call_effect.region_trend_lines(
        cleaning.with_region(sales.activity, sales.regions)
    )


def crm_call_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the break-even cost of an additional call by specialty and potential band."""
    sales = _load_sales_tables(spark, data_dir)
    doctors = cleaning.fill_potentials(sales.doctors)
    scripts = sales.scripts_with("product_id")
    calls = cleaning.calls_with_durations(sales.raw["crm_calls"], columns=["hcp_id"])
    return call_effect.call_break_even(doctors, calls, scripts, sales.products)


def crm_call_lag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect of calls on same-month and next-month scripts."""
    sales = _load_sales_tables(spark, data_dir)
    calls = sales.calls_with("hcp_id", "call_month")
    scripts = sales.scripts_with("script_month")
    return call_effect.lag_effect(sales.doctors, calls, scripts)


def crm_matched_call_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate script uplift of often-called doctors over matched controls with fewer calls."""
    return call_effect.matched_uplift(_load_sales_tables(spark, data_dir).activity)


def crm_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's scripts, potential and scripts per call as z-scores."""
    activity = _load_sales_tables(spark, data_dir).activity_with_potential
    return segments.standardized_features(activity).select("hcp_id", *segments.FEATURES)


def crm_doctor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the doctor dimension, assigning each doctor to one of four named targeting segments."""
    sales = _load_sales_tables(spark, data_dir)
    return marts.dim_hcp(
        segments.segment_doctors(sales.activity_with_potential), sales.regions
    )


def crm_segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's silhouette score and nearest other segment."""
    return segments.segment_silhouettes(
        _load_sales_tables(spark, data_dir).activity_with_potential
    )


def crm_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the existing call budget by potential, protecting the champion segment's calls."""
    return call_plan(crm_doctor_segments(spark, data_dir))


def crm_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typical doctor in each targeting segment."""
    activity = _load_sales_tables(spark, data_dir).activity_with_potential
    return segments.segment_profiles(segments.segment_doctors(activity))


def crm_segment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, scripts and scripts per call for each named segment, overall and by region."""
    sales = _load_sales_tables(spark, data_dir)
    segmented_doctors = segments.segment_doctors(sales.activity_with_potential)
    return segments.segment_dashboard(
        cleaning.with_region(segmented_doctors, sales.regions)
    )


def crm_select_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clustering quality for 2 to 6 doctor segments."""
    return segments.compare_segment_counts(
        _load_sales_tables(spark, data_dir).activity_with_potential
    )


def crm_grouping_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for doctors grouped into four potential bands."""
    return segments.potential_band_silhouette(
        _load_sales_tables(spark, data_dir).activity_with_potential
    )


def crm_dim_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rep dimension."""
    sales = _load_sales_tables(spark, data_dir)
    return marts.dim_rep(sales.reps, sales.regions)


def crm_fact_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prescription fact table with rep and region keys, without the CSV round trip."""
    sales = _load_sales_tables(spark, data_dir)
    hot_key_source = sales.raw["crm_prescriptions"]
    return marts.fact_scripts(
        sales.prescriptions, sales.doctors, sales.contacts, hot_key_source
    )


def crm_fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scripts by month, region and product for dashboards that need no doctor detail."""
    sales = _load_sales_tables(spark, data_dir)
    return marts.fact_monthly(
        sales.prescriptions, sales.doctors, sales.regions, sales.products
    )


def crm_kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales dashboard KPIs for each individual region, specialty or product filter."""
    sales = _load_sales_tables(spark, data_dir)
    doctors = cleaning.with_region(sales.doctors, sales.regions)
    calls = sales.calls_with("hcp_id")
    scripts = sales.scripts_with("product_id")
    return marts.kpi_slices(doctors, calls, scripts, sales.products)


def crm_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full CSV-to-star-schema job and read back the exported prescription fact table."""
    return export_from_parquet(spark, data_dir, INPUTS, export_sales_star).exported[
        "fact_scripts"
    ]
