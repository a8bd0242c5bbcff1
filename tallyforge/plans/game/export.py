"""ETL job that builds a four-table star schema from the raw game CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyforge.operators import audit
from tallyforge.plans.game import marts
from tallyforge.plans.game.items import item_balance
from tallyforge.plans.game.tables import INPUTS, cleaning_report, deliver_clean_tables
from tallyforge.plans.quality.checklist import CATEGORY_COLUMNS, get_measure_bounds
from tallyforge.plans.star import (
    SCRATCH_COMPRESSION,
    StarExport,
    load_csv_inputs,
    publish,
)
from tallyforge.sources.files import join_path
from tallyforge.sources.workspace import materialize, scratch_folder

ROUNDING = {
    "fact_daily_economy": {"revenue_usd": 2, "sink_recovery_pct": 1},
    "dim_item": {
        "pick_rate_pct": 2,
        "win_rate_pct": 2,
        "ci_low_pct": 2,
        "ci_high_pct": 2,
    },
}


def export_game_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    single_line: Collection[str] = (),
) -> StarExport:
    """Audit and clean ``<input_dir>/<table>.csv``, test item balance and publish the star schema."""
    with scratch_folder(spark) as scratch_dir:
        raw = load_csv_inputs(spark, input_dir, INPUTS, scratch_dir, single_line)
        clean = deliver_clean_tables(
            raw, join_path(scratch_dir, "clean"), SCRATCH_COMPRESSION
        )
        sessions = clean["game_sessions"]
        matches = clean["game_matches"]
        event_tables = sessions, matches, clean["game_purchases"]
        fact = materialize(
            marts.fact_daily_economy(clean["game_ledger"], *event_tables)
        )

        table_builders = {
            "fact_daily_economy": lambda: fact,
            "dim_date": lambda: marts.dim_date(fact),
            "dim_item": lambda: item_balance(matches, clean["items"]),
            "dim_player": lambda: marts.dim_player(
                clean["game_players"], *event_tables
            ),
        }
        category_columns = [
            column_ref for column_ref in CATEGORY_COLUMNS if column_ref[0] in raw
        ]
        duplicate_count = F.col("raw_rows") - F.col("clean_rows")
        report_builders = {
            "nulls": lambda: audit.audit_nulls(raw),
            "spellings": lambda: audit.count_text_variants(raw, category_columns),
            "ranges": lambda: audit.audit_ranges(raw, get_measure_bounds(raw)),
            "cleaning": lambda: cleaning_report(raw, clean).withColumn(
                "duplicate_rows", duplicate_count
            ),
        }
        return publish(spark, output_dir, table_builders, report_builders, ROUNDING)
