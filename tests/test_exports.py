"""End-to-end tests for the CSV-to-star-schema export jobs on edge-case data."""

import csv
import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyforge.catalog import EXPORTS
from tallyforge.plans import star
from tallyforge.plans.crm import expected_sql as crm_sql
from tallyforge.plans.game import expected_sql as game_sql
from tallyforge.plans.game import export as game_export
from tallyforge.plans.market import expected_sql as market_sql
from tallyforge.sources.csv import write_csv
from tallyforge.sources.schemas import RAW_SCHEMAS
from tallyforge.sources.tables import RawTables
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.comparison import assert_matches_sql
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("csv"))
    star.land_as_csv(spark, awkward_dir, list(RAW_SCHEMAS), landing_dir)
    return landing_dir


def records(table_dir):
    """Read an exported table's part files with the standard library CSV reader."""
    rows = []
    for part_file in sorted(table_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_rounded(table_dir, decimals_by_column):
    for column, decimals in decimals_by_column.items():
        values = [
            float(record[column]) for record in records(table_dir) if record[column]
        ]
        assert values and all(value == round(value, decimals) for value in values)


def test_crm_star_schema_export(spark, inputs, awkward_dir, tmp_path):
    export = EXPORTS["crm"](spark, inputs, tmp_path)
    tables = export.exported
    assert len(tables) == len(list(tmp_path.glob("*.csv"))) == 6
    assert set(export.reports) == {"sizes", "nulls", "ranges", "cleaning"}
    assert_matches_sql(tables["dim_rep"], crm_sql.DIM_REP, awkward_dir)
    assert_matches_sql(
        tables["fact_region_product_monthly"], crm_sql.FACT_MONTHLY, awkward_dir
    )
    assert_matches_sql(export.reports["cleaning"], crm_sql.CLEANING_REPORT, awkward_dir)
    assert collect_sorted_rows(tables["dim_region"]) == [
        ("R1", "North-East", 10),
        ("R2", "North-East", 20),
        ("R3", "Côte D'Or", None),
        ("R9", "Unused", None),
    ]
    assert collect_sorted_rows(tables["dim_product"])[0] == (
        "P1",
        "Alpha 2In1",
        "Eyes, ears",
        5,
    )
    assert {record["segment"] for record in records(tmp_path / "dim_hcp.csv")} == set(
        "0123"
    )
    assert_rounded(tmp_path / "dim_hcp.csv", {"potential_score": 1})


def test_game_star_schema_export(spark, inputs, awkward_dir, tmp_path):
    export = EXPORTS["game"](spark, inputs, tmp_path)
    assert len(export.exported) == len(list(tmp_path.glob("*.csv"))) == 4
    assert_matches_sql(export.exported["dim_player"], game_sql.DIM_PLAYER, awkward_dir)
    assert_matches_sql(export.exported["dim_date"], game_sql.DIM_DATE, awkward_dir)
    assert_matches_sql(export.tables["dim_item"], game_sql.ITEM_BALANCE, awkward_dir)
    cleaning_report_df = export.reports["cleaning"].drop("duplicate_rows")
    assert_matches_sql(cleaning_report_df, game_sql.CLEAN_TABLES, awkward_dir)
    assert_rounded(
        tmp_path / "fact_daily_economy.csv", {"revenue_usd": 2, "sink_recovery_pct": 1}
    )
    assert_rounded(tmp_path / "dim_item.csv", {"win_rate_pct": 2, "ci_low_pct": 2})


def test_parquet_inputs_land_as_gzipped_csv_with_header_and_same_rows(
    spark, inputs, awkward_dir
):
    table_names = ["crm_hcps", "game_ledger"]
    expected_tables = RawTables(spark, inputs, "csv")

    def collect_landed_rows(spark, landing_dir, output_dir):
        landed_tables = RawTables(spark, landing_dir, "csv")
        for name in table_names:
            for uri in landed_tables[name].inputFiles():
                with gzip.open(urlparse(uri).path, "rt", encoding="utf-8") as csv_file:
                    assert next(csv.reader(csv_file)) == expected_tables[name].columns
        return [collect_sorted_rows(landed_tables[name]) for name in table_names]

    actual = star.export_from_parquet(
        spark, awkward_dir, table_names, collect_landed_rows
    )
    assert all(actual) and actual == [
        collect_sorted_rows(expected_tables[name]) for name in table_names
    ]


def test_game_export_stages_intermediate_tables_as_zstd_parquet(
    spark, inputs, tmp_path, monkeypatch
):
    original_deliver = game_export.deliver_clean_tables
    files = []

    def deliver_spy(raw_tables, *args):
        clean_tables = original_deliver(raw_tables, *args)
        files.extend(
            file
            for df in (*raw_tables.values(), *clean_tables.values())
            for file in df.inputFiles()
        )
        return clean_tables

    monkeypatch.setattr(game_export, "deliver_clean_tables", deliver_spy)
    monkeypatch.setattr(game_export, "publish", lambda *args: None)
    game_export.export_game_star(spark, inputs, tmp_path)
    assert {"".join(Path(file).suffixes[-2:]) for file in files} == {".zstd.parquet"}


def test_market_export_overwrites_previous_and_partial_output(
    spark, inputs, awkward_dir, tmp_path
):
    fact_dir = tmp_path / "fact_market_monthly.csv"
    EXPORTS["market"](spark, inputs, tmp_path)
    first_run_rows = records(fact_dir)
    (fact_dir / "_temporary").mkdir()
    (fact_dir / "part-99999-unfinished.csv").write_text("market_id\n1\n")

    export = EXPORTS["market"](spark, inputs, tmp_path)
    assert sorted(records(fact_dir), key=str) == sorted(first_run_rows, key=str)
    assert_matches_sql(export.tables["dim_year"], market_sql.DIM_YEAR, awkward_dir)
    assert collect_sorted_rows(export.exported["dim_sector"]) == [
        ("Energy", 2, 66.7),
        ("energy", 1, 33.3),
    ]
    assert_rounded(fact_dir, {"gauge": 2, "return_m": 4, "volatility_12m": 4})
    assert_rounded(tmp_path / "dim_year.csv", {"avg_cape": 2, "avg_vol": 2})


@pytest.mark.parametrize(
    ("domain", "name", "row"),
    [
        ("crm", "crm_prescriptions", ("X999", "H01", "P1", "last May", 9999)),
        ("market", "market_index", (1, "2001-02-30")),
        ("market", "market_quotes", (12345, "gold", "2001-13")),
    ],
)
def test_unparseable_date_fails_export_before_writing(
    spark, tmp_path, domain, name, row
):
    rows = make_edge_case_rows()
    rows[name].append(row)
    landing_dir = tmp_path / "csv"
    output_dir = tmp_path / "star"
    star.land_as_csv(
        spark, write_tables(tmp_path, rows), list(RAW_SCHEMAS), landing_dir
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="unreadable"):
        EXPORTS[domain](spark, landing_dir, output_dir)
    assert not output_dir.exists()


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(2), lambda df: df.toDF("other")]
)
def test_export_raises_on_round_trip_mismatch(spark, tmp_path, monkeypatch, damage):
    monkeypatch.setattr(star, "write_csv", lambda df, path: write_csv(damage(df), path))
    with pytest.raises(star.ExportMismatchError):
        star.export_and_validate(spark.range(3), tmp_path)
