"""Field-sales ETL job that builds a six-table star schema from raw CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import Bounds
from tallyforge.functions.times import parse_date_strict
from tallyforge.operators import audit
from tallyforge.plans.crm import cleaning, marts
from tallyforge.plans.crm.doctors import doctor_activity
from tallyforge.plans.crm.segments import segment_doctors
from tallyforge.plans.crm.tables import INPUTS, SalesTables
from tallyforge.plans.quality.checklist import get_measure_bounds
from tallyforge.plans.star import StarExport, load_csv_inputs, publish
from tallyforge.sources.tables import table_path
from tallyforge.sources.workspace import (
    make_unique_path,
    scratch_folder,
    write_and_read_parquet,
)

ROUNDING = {"dim_hcp": {"potential_score": 1}}


def export_sales_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    period: Bounds = cleaning.PERIOD,
    single_line: Collection[str] = (),
) -> StarExport:
    """Audit and clean ``<input_dir>/<table>.csv``, segment doctors, and publish the star schema.

    An unparseable ``script_month`` fails the job before any existing output is overwritten.
    """
    with scratch_folder(spark) as scratch_dir:
        raw = load_csv_inputs(spark, input_dir, INPUTS, scratch_dir, single_line)
        raw["crm_prescriptions"].agg(F.max(parse_date_strict("script_month"))).first()

        sales = SalesTables(raw, period)
        reps = sales.reps
        doctors = sales.doctors
        regions = sales.regions
        products = sales.products
        calls = write_and_read_parquet(
            sales.contacts.drop("call_id"), table_path(scratch_dir, "calls")
        )
        fact_scripts = marts.fact_scripts(sales.prescriptions, doctors, calls)
        fact_scripts = write_and_read_parquet(
            fact_scripts, make_unique_path(spark, "fact-scripts")
        )
        # The fact table has every cleaned prescription, so reuse it rather than materialize a copy.
        scripts = fact_scripts.select(*sales.prescriptions.columns)

        def build_dim_hcp() -> DataFrame:
            activity = doctor_activity(
                cleaning.fill_potentials(doctors), calls, scripts
            )
            return marts.dim_hcp(segment_doctors(activity), regions)

        tables = {
            "dim_hcp": build_dim_hcp,
            "dim_rep": lambda: marts.dim_rep(reps, regions),
            "dim_region": lambda: regions,
            "dim_product": lambda: products,
            "fact_scripts": fact_scripts,
            "fact_region_product_monthly": lambda: marts.fact_monthly(
                scripts, doctors, regions, products
            ),
        }
        reports = {
            "sizes": lambda: audit.profile_tables(raw),
            "nulls": lambda: audit.audit_nulls(raw),
            "ranges": lambda: audit.audit_ranges(raw, get_measure_bounds(raw)),
            "cleaning": lambda: cleaning.cleaning_report(
                reps, doctors, raw["crm_calls"], raw["crm_prescriptions"], period
            ),
        }
        return publish(spark, output_dir, tables, reports, ROUNDING)
