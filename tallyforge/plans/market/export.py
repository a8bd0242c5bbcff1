"""Market ETL job that builds three dashboard tables from raw CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import audit
from tallyforge.operators.joins import union_by_name
from tallyforge.plans.market import marts
from tallyforge.plans.market.panel import (
    INPUTS,
    clean_index,
    build_monthly_panel,
    quote_month,
)
from tallyforge.plans.star import StarExport, load_csv_inputs, publish
from tallyforge.sources.workspace import materialize, scratch_folder

ROUNDING_DIGITS = {
    "fact_market_monthly": marts.FACT_DIGITS,
    "dim_year": {"avg_cape": 2, "avg_gauge": 2, "year_end_real": 2, "avg_vol": 2},
    "dim_sector": {"weight_pct": 1},
}


def export_market_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    single_line: Collection[str] = (),
) -> StarExport:
    """Build and publish the star schema for all markets in ``<input_dir>/<table>.csv``.

    An unparseable date fails the job before any existing output is overwritten.
    """
    with scratch_folder(spark) as scratch_dir:
        raw = load_csv_inputs(spark, input_dir, INPUTS, scratch_dir, single_line)
        index = raw["market_index"]
        quotes = raw["market_quotes"]
        date_ranges = materialize(_summarize_date_ranges(index, quotes))
        fact = materialize(
            marts.fact_market_monthly(build_monthly_panel(index, quotes))
        )

        tables = {
            "fact_market_monthly": lambda: fact,
            "dim_year": lambda: marts.dim_year(fact),
            "dim_sector": lambda: marts.dim_sector(raw["ref_lists"]),
        }
        reports = {
            "spans": lambda: date_ranges,
            "nulls": lambda: audit.audit_nulls({**raw, "fact_market_monthly": fact}),
        }
        return publish(spark, output_dir, tables, reports, ROUNDING_DIGITS)


def _summarize_date_ranges(index: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each input's row count and month range. Evaluating the result parses every date."""
    parsed_tables = {
        "market_index": clean_index(index),
        "market_quotes": quotes.withColumn("month", quote_month()),
    }
    return union_by_name(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
        for name, table in parsed_tables.items()
    )
