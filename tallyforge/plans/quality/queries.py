"""Data quality queries, each run against a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.concurrency import run_concurrently
from tallyforge.operators import audit
from tallyforge.operators.joins import union_by_name
from tallyforge.plans.quality import checklist
from tallyforge.plans.star import land_as_csv
from tallyforge.sources.csv import read_csv_inferred, find_unsplittable_lines, write_csv
from tallyforge.sources.schemas import RAW_SCHEMAS
from tallyforge.sources.tables import RawTables, Tables, get_lookup_entries, table_path
from tallyforge.sources.workspace import materialize, make_unique_path, scratch_folder


def _read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read all raw tables using their file schemas, including undeclared columns."""
    return run_concurrently(
        spark, RAW_SCHEMAS, lambda name: spark.read.parquet(table_path(data_dir, name))
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns and duplicate count of every raw table."""
    return audit.profile_tables(_read_stored_tables(spark, data_dir))


def raw_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every raw table."""
    return audit.audit_nulls(_read_stored_tables(spark, data_dir))


def raw_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw channel, platform and item values with their normalised forms."""
    return audit.count_text_variants(
        RawTables(spark, data_dir), checklist.CATEGORY_COLUMNS
    )


def raw_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report min, max and out-of-range counts for durations, potential scores and script counts."""
    return audit.audit_ranges(RawTables(spark, data_dir), checklist.MEASURE_BOUNDS)


def raw_time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats in each time column, their time ranges and the unparseable row count."""
    raw_tables = RawTables(spark, data_dir)
    formats_df = audit.audit_time_formats(
        raw_tables, checklist.TIME_COLUMNS, checklist.TIME_FORMATS
    )
    return formats_df.drop("table_name")


def raw_orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose rep, HCP, product or player key is missing from the parent table."""
    raw_tables = RawTables(spark, data_dir)
    hcp_ids_df = raw_tables["crm_hcps"].select("hcp_id")
    player_ids_df = raw_tables["game_players"].select("player_id")
    product_ids_df = get_lookup_entries(raw_tables["ref_lists"], "product").select(
        "entry_id"
    )
    parent_keys = {
        ("crm_calls", "rep_id"): raw_tables["crm_reps"].select("rep_id"),
        ("crm_calls", "hcp_id"): hcp_ids_df,
        ("crm_prescriptions", "hcp_id"): hcp_ids_df,
        ("crm_prescriptions", "product_id"): product_ids_df,
        ("game_sessions", "player_id"): player_ids_df,
        ("game_matches", "player_id"): player_ids_df,
        ("game_ledger", "player_id"): player_ids_df,
        ("game_purchases", "player_id"): player_ids_df,
    }
    return audit.audit_orphan_keys(raw_tables, parent_keys)


def csv_export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the HCP table through CSV; its names contain quotes and line breaks."""
    csv_dir = make_unique_path(spark, "csv")
    land_as_csv(spark, data_dir, ["crm_hcps"], csv_dir)
    return RawTables(spark, csv_dir, "csv")["crm_hcps"]


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables have no multiline CSV records, making their files splittable."""
    with scratch_folder(spark) as csv_dir:

        def check_splittable(name: str) -> DataFrame:
            unsplittable_df = find_unsplittable_lines(
                spark, table_path(csv_dir, name, "csv")
            )
            return unsplittable_df.agg(F.lit(name), F.count("*") == 0).toDF(
                "table_name", "single_line"
            )

        land_as_csv(spark, data_dir, list(RAW_SCHEMAS), csv_dir)
        return materialize(union_by_name(map(check_splittable, RAW_SCHEMAS)))


def csv_split_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market quotes to CSV with no file size limit and read them back in splits."""
    name = "market_quotes"
    csv_dir = make_unique_path(spark, "csv")
    write_csv(
        RawTables(spark, data_dir)[name],
        table_path(csv_dir, name, "csv"),
        rows_per_file=0,
    )
    return RawTables(spark, csv_dir, "csv", single_line=[name])[name]


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred column types and null counts of three tables exported as CSV."""
    table_names = ["ref_lists", "game_sessions", "game_purchases"]
    csv_dir = make_unique_path(spark, "csv")
    land_as_csv(spark, data_dir, table_names, csv_dir)
    inferred_tables = run_concurrently(
        spark,
        table_names,
        lambda name: read_csv_inferred(spark, table_path(csv_dir, name, "csv")),
    )
    data_type = F.col("data_type")
    type_category = (
        F.when(data_type == "string", "text")
        .when(data_type == "boolean", "boolean")
        .when(data_type == "double", "float")
        .otherwise("integer")
    )
    return audit.profile_columns(inferred_tables).select(
        "table_name",
        "column_name",
        "position",
        type_category.alias("inferred_kind"),
        F.col("n_null").alias("n_missing"),
    )
