"""End-to-end tests for each CLI command."""

import json
import re
from datetime import date

import pytest

from tallyforge.catalog import CLEAN_TABLES, QUERIES
from tallyforge.cli import main
from tallyforge.plans.crm.deliveries import PrescriptionTotals
from tallyforge.plans.crm.expected_sql import DIM_REP, FACT_SCRIPTS
from tallyforge.plans.star import land_as_csv
from tallyforge.sources.csv import read_csv_text
from tallyforge.sources.schemas import RAW_SCHEMAS
from tallyforge.sources.tables import RawTables
from tallyforge.streaming.expected_sql import DAILY_ECONOMY
from tests.comparison import assert_matches_sql, run_duckdb
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def csv_dir(spark, awkward_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("csv")
    land_as_csv(spark, awkward_dir, list(RAW_SCHEMAS), landing_dir)
    return landing_dir


def test_list_prints_one_line_description_per_query(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_writes_its_result(spark, awkward_dir, tmp_path, capsys):
    run("query", "game_flow_balance", awkward_dir)
    assert "INFLATION" in capsys.readouterr().out
    run("query", "crm_dim_rep", awkward_dir, "--parquet", tmp_path / "reps")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "reps")), DIM_REP, awkward_dir)


def test_sql_queries_cleaned_tables(spark, csv_dir, tmp_path):
    sql = "SELECT count(*) AS n FROM matches WHERE item_equipped = 'Wand'"
    run(
        "sql",
        csv_dir,
        sql,
        "--input-format",
        "csv",
        "--csv",
        tmp_path,
        "--tables",
        *CLEAN_TABLES,
    )
    assert collect_sorted_rows(read_csv_text(spark, tmp_path)) == [("9",)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_import_maps_source_files_to_raw_tables(spark, tmp_path, file_format):
    def make_csv_source(name, content, columns, **constants):
        (tmp_path / name).write_text(content)
        return {
            "path": str(tmp_path / name),
            "columns": columns,
            "constants": {"market_id": 1, **constants},
            "null_words": ["n/a"],
        }

    index_cols = {"index_date": "Day", "price": "Level (pts.)"}
    quote_cols = {"quote_date": "Day", "close_value": "Last"}
    mapping = {
        "market_index": [
            make_csv_source(
                "levels", "Day,Level (pts.),pe10,Note\n2020-03-01,9,0,x\n", index_cols
            )
        ],
        "market_quotes": [
            make_csv_source(
                "fear",
                "Day,Last\n2020-03-02,30\n2020-03-03,n/a\n",
                quote_cols,
                series_name="gauge",
            ),
            make_csv_source(
                "metal", "Day,Last\n2020-03,1500.5\n", quote_cols, series_name="gold"
            ),
        ],
    }
    (tmp_path / "mapping.json").write_text(json.dumps(mapping))
    run(
        "import-csv",
        tmp_path / "mapping.json",
        tmp_path,
        "--output-format",
        file_format,
    )

    monthly_df = CLEAN_TABLES["market_months"](RawTables(spark, tmp_path, file_format))
    actual_df = monthly_df.select(
        "market_id", "month", "price", "cape", "gauge", "gold_price"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, date(2020, 3, 1), 9.0, None, 30.0, 1500.5)
    ]


def test_export_and_clean_write_their_tables(spark, awkward_dir, csv_dir, tmp_path):
    run(
        "export",
        "market",
        csv_dir,
        tmp_path,
        "--single-line",
        "market_index",
        "market_quotes",
    )
    run("clean-game", awkward_dir, tmp_path)
    assert len(list(tmp_path.glob("*.csv/_SUCCESS"))) == 3
    assert len(list(tmp_path.glob("*.parquet/_SUCCESS"))) == 6

    expected_schemas = {
        name: re.sub("(_time|_date) string", r"\1 timestamp_ntz", schema)
        for name, schema in RAW_SCHEMAS.items()
        if name.startswith("game_")
    }
    expected_schemas["items"] = (
        "item_id string, item_name string, slot string, is_premium boolean, "
        "base_price_soft bigint, design_power bigint"
    )
    for name, schema in expected_schemas.items():
        output_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        assert ", ".join(map(" ".join, output_df.dtypes)) == schema


def test_crm_export_accepts_custom_period(spark, csv_dir, tmp_path):
    run("export", "crm", csv_dir, tmp_path, "--period", "2023-01-01", "2025-12-31")
    report = dict(
        collect_sorted_rows(read_csv_text(spark, tmp_path / "reports" / "cleaning.csv"))
    )
    assert report["calls_out_of_period"] == "0"


def test_load_and_merge_commands_populate_target_tables(spark, awkward_dir, tmp_path):
    run("load-prescriptions", awkward_dir, tmp_path / "totals", 1)
    record_count_df = (
        PrescriptionTotals(spark, tmp_path / "totals").read().groupBy().sum("n_records")
    )
    assert record_count_df.first()[0] == run_duckdb(FACT_SCRIPTS, awkward_dir).num_rows

    for action in ("kept", "updated"):
        run("merge-index", awkward_dir, tmp_path / "history")
        run("read", "market-history", tmp_path / "history", "--csv", tmp_path / "copy")
        actions_df = read_csv_text(spark, tmp_path / "copy").select("action").distinct()
        assert collect_sorted_rows(actions_df) == [(action,)]


def test_stream_ingests_csv_files(spark, awkward_dir, csv_dir, tmp_path):
    run("stream", "daily-economy", csv_dir, tmp_path / "job", "--input-format", "csv")
    run("snapshot", "daily-economy", tmp_path / "job")
    run("read", "daily-economy", tmp_path / "job", "--parquet", tmp_path / "copy")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "copy")), DAILY_ECONOMY, awkward_dir
    )
