"""Command-line interface: ``python -m tallyforge <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyforge.catalog import (
    CLEAN_TABLES,
    EXPORTS,
    LIVE_TABLES,
    QUERIES,
    get_clean_tables,
)
from tallyforge.operators.sql import run_sql
from tallyforge.plans.crm.deliveries import PrescriptionTotals
from tallyforge.plans.game import offers
from tallyforge.plans.game.tables import (
    GameTables,
    cleaning_report,
    deliver_clean_tables,
)
from tallyforge.plans.market.history import MarketHistory
from tallyforge.session import build_session
from tallyforge.sources.csv import write_csv
from tallyforge.sources.mapping import CsvSource, read_mapped_table
from tallyforge.sources.schemas import RAW_SCHEMAS
from tallyforge.sources.tables import RawTables, table_path
from tallyforge.streaming.jobs import merge_copies, read_file_stream

_STORES = {"prescription-totals": PrescriptionTotals, "market-history": MarketHistory}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _list_queries(_args: Namespace) -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _run_query(args: Namespace) -> None:
    """Run a named query against a directory of raw Parquet tables."""
    _output_result(QUERIES[args.name](_get_session(args), args.data_dir), args)


def _run_sql_query(args: Namespace) -> None:
    """Run a SQL query against cleaned tables."""
    _output_result(
        run_sql(
            _get_session(args),
            args.text,
            get_clean_tables(_load_raw_tables(args), args.tables),
        ),
        args,
    )


def _import_csv(args: Namespace) -> None:
    """Import CSV files with different schemas into raw tables using a JSON mapping."""
    for name, sources in json.loads(args.mapping.read_text(encoding="utf-8")).items():
        df = read_mapped_table(
            _get_session(args), name, [CsvSource(**source) for source in sources]
        )
        path = table_path(args.data_dir, name, args.output_format)
        if args.output_format == "csv":
            write_csv(df, path)
        else:
            df.write.parquet(path)


def _export_star_schema(args: Namespace) -> None:
    """Build a validated star schema from a directory of raw CSV files and export it as CSV."""
    if args.period and args.domain != "crm":
        raise SystemExit("--period applies only to the crm export")
    options = {"period": tuple(args.period)} if args.period else {}
    options["single_line"] = args.single_line
    export = EXPORTS[args.domain](
        _get_session(args), args.input_dir, args.output_dir, **options
    )
    print(
        f"{args.output_dir}: {', '.join(export.exported)}; reports: {', '.join(export.reports)}"
    )


def _clean_game(args: Namespace) -> None:
    """Write the cleaned game tables as Parquet and show the cleaning report."""
    raw = _load_raw_tables(args)
    cleaning_report(raw, deliver_clean_tables(raw, args.output_dir)).show(
        truncate=False
    )


def _train_payer_model(args: Namespace) -> None:
    """Train the payer model on the data available at the cutoff and save it."""
    candidates = offers.offer_candidates(GameTables(_load_raw_tables(args)))
    offers.train_offer_model(candidates, args.model_dir, args.cut_off)


def _select_offer_targets(args: Namespace) -> None:
    """Select first-offer targets among installs at or after the cutoff with a saved payer model."""
    candidates = offers.offer_candidates(GameTables(_load_raw_tables(args)))
    _output_result(
        offers.select_first_offers(candidates, args.model_dir, args.cut_off), args
    )


def _load_prescriptions(args: Namespace) -> None:
    """Load a numbered delivery of prescriptions into the stored monthly totals."""
    raw = _load_raw_tables(args)
    totals = PrescriptionTotals(_get_session(args), args.store_dir)
    totals.load(raw["crm_prescriptions"], args.number, raw["crm_hcps"])


def _merge_index(args: Namespace) -> None:
    """Merge an index file into the market history table, creating the table if needed."""
    index_df = _load_raw_tables(args)["market_index"]
    history = MarketHistory(_get_session(args), args.store_dir)
    if history.exists():
        history.merge(index_df)
    else:
        history.create(index_df)


def _run_stream(args: Namespace) -> None:
    """Update a live table by streaming new files from its source table's directory."""
    spark = _get_session(args)
    raw = _load_raw_tables(args)
    table = LIVE_TABLES[args.name](raw)
    source_dir = raw.path_of(table.source)
    stream_df = read_file_stream(
        spark, source_dir, table.source, args.input_format, args.files_per_batch
    )
    if args.merge_copies:
        stream_df = merge_copies(stream_df)
    table.start(stream_df, args.job_dir, args.every).awaitTermination()


def _read_stored_table(args: Namespace) -> None:
    """Show or export a table written by a batch load or streaming job."""
    spark = _get_session(args)
    if args.name in _STORES:
        _output_result(_STORES[args.name](spark, args.folder).read(), args)
    else:
        _output_result(LIVE_TABLES[args.name]({}).read(spark, args.folder), args)


def _snapshot_table(args: Namespace) -> None:
    """Snapshot the current rows of a batch or streaming table so that reads skip older batches."""
    spark = _get_session(args)
    if args.name in _STORES:
        _STORES[args.name](spark, args.folder).snapshot()
    else:
        LIVE_TABLES[args.name]({}).snapshot(spark, args.folder)


def _get_session(args: Namespace) -> SparkSession:
    return build_session(args.master)


def _load_raw_tables(args: Namespace) -> RawTables:
    return RawTables(
        _get_session(args), args.data_dir, args.input_format, args.single_line
    )


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(df, args.csv)
    elif args.parquet:
        df.write.parquet(args.parquet)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyforge", description="Business analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_single_line_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--single-line",
            nargs="+",
            default=[],
            choices=RAW_SCHEMAS,
            metavar="TABLE",
            help="CSV tables without quoted line breaks; their files are split among tasks",
        )

    def add_input_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("data_dir", help="folder of the raw tables")
        subparser.add_argument(
            "--input-format", choices=["parquet", "csv"], default="parquet"
        )
        add_single_line_option(subparser)

    def add_output_options(subparser: argparse.ArgumentParser) -> None:
        group = subparser.add_mutually_exclusive_group()
        group.add_argument("--csv", metavar="FOLDER", help="export the result as CSV")
        group.add_argument(
            "--parquet", metavar="FOLDER", help="write it to a new Parquet folder"
        )
        group.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir", help="folder of the raw tables")
    add_output_options(query_parser)

    sql_parser = add_command("sql", _run_sql_query)
    add_input_options(sql_parser)
    sql_parser.add_argument("text")
    sql_parser.add_argument("--tables", nargs="+", required=True, choices=CLEAN_TABLES)
    add_output_options(sql_parser)

    import_parser = add_command("import-csv", _import_csv)
    import_parser.add_argument(
        "mapping", type=Path, help="JSON file with the sources of each raw table"
    )
    import_parser.add_argument("data_dir", help="folder for the raw tables")
    import_parser.add_argument(
        "--output-format", choices=["parquet", "csv"], default="parquet"
    )

    export_parser = add_command("export", _export_star_schema)
    export_parser.add_argument("domain", choices=EXPORTS)
    export_parser.add_argument("input_dir")
    export_parser.add_argument("output_dir")
    add_single_line_option(export_parser)
    export_parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="the days whose sales calls count; 2024 by default",
    )

    clean_game_parser = add_command("clean-game", _clean_game)
    add_input_options(clean_game_parser)
    clean_game_parser.add_argument("output_dir")

    train_parser = add_command("train-offers", _train_payer_model)
    pick_parser = add_command("pick-offers", _select_offer_targets)
    for subparser in (train_parser, pick_parser):
        add_input_options(subparser)
        subparser.add_argument("model_dir")
        subparser.add_argument(
            "--cut-off", type=datetime.fromisoformat, default=offers.TRAINING_CUTOFF
        )
    add_output_options(pick_parser)

    load_parser = add_command("load-prescriptions", _load_prescriptions)
    add_input_options(load_parser)
    load_parser.add_argument("store_dir")
    load_parser.add_argument("number", type=int, help="the delivery's number")

    merge_parser = add_command("merge-index", _merge_index)
    add_input_options(merge_parser)
    merge_parser.add_argument("store_dir")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=LIVE_TABLES)
    add_input_options(stream_parser)
    stream_parser.add_argument(
        "job_dir", help="folder of the job's table and checkpoint"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--merge-copies", action="store_true", help="expect floods of one row"
    )

    read_parser = add_command("read", _read_stored_table)
    snapshot_parser = add_command("snapshot", _snapshot_table)
    for subparser in (read_parser, snapshot_parser):
        subparser.add_argument("name", choices=[*_STORES, *LIVE_TABLES])
        subparser.add_argument(
            "folder", help="the folder that the load or the stream was given"
        )
    add_output_options(read_parser)
    return parser
