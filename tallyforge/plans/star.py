"""Shared helpers for the three star-schema exports: loading, publishing and validating CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyforge.concurrency import run_concurrently
from tallyforge.functions.numbers import round_half_even
from tallyforge.sources.csv import ROWS_PER_FILE, read_csv, read_csv_text, write_csv
from tallyforge.sources.files import join_path
from tallyforge.sources.tables import RawTables, table_path
from tallyforge.sources.workspace import (
    materialize,
    make_unique_path,
    scratch_folder,
    write_and_read_parquet,
)

REPORTS_FOLDER = "reports"

# Exports stage full copies of their inputs, so use stronger compression than the default.
SCRATCH_COMPRESSION = "zstd"

# Smaller files do not justify the overhead of a separate task.
_MIN_ROWS_PER_FILE = 50_000

# Decimal places by column name.
Digits = Mapping[str, int]

_log = logging.getLogger(__name__)


class ExportMismatchError(RuntimeError):
    """Raised when an exported table reads back with different columns or a different row count."""


@dataclass(frozen=True)
class StarExport:
    """The results of an export, keyed by table name.

    tables: the star-schema tables before rounding.
    exported: the same tables as read back from their CSV files.
    reports: the audit and cleaning reports as read back from their CSV files.
    """

    tables: Mapping[str, DataFrame]
    exported: Mapping[str, DataFrame]
    reports: Mapping[str, DataFrame]


def load_csv_inputs(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    scratch: str,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Parse each CSV input once and stage it as Parquet, which later steps can split and prune."""
    csv_tables = RawTables(spark, input_dir, "csv", single_line)

    def stage_table(name: str) -> DataFrame:
        return write_and_read_parquet(
            csv_tables[name], table_path(scratch, name), SCRATCH_COMPRESSION
        )

    return run_concurrently(spark, names, stage_table)


def round_columns(df: DataFrame, digits: Digits) -> DataFrame:
    """Round the given columns using half-even (banker's) rounding."""
    return df.withColumns(
        {name: round_half_even(name, scale) for name, scale in digits.items()}
    )


def export_and_validate(df: DataFrame, folder: str) -> DataFrame:
    """Write a table as CSV, validate its columns and row count, and return the reloaded table."""
    write_csv(df, folder)
    exported_df = read_csv_text(df.sparkSession, folder)
    expected = (df.columns, df.count())
    actual = (exported_df.columns, exported_df.count())
    if actual != expected:
        raise ExportMismatchError(
            f"{folder}: wrote columns and rows {expected} but read back {actual}"
        )
    _log.info("%s: %d rows", folder, actual[1])
    return read_csv(df.sparkSession, folder, df.schema)


def publish(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    reports: Mapping[str, Callable[[], DataFrame]],
    rounding: Mapping[str, Digits],
) -> StarExport:
    """Build the tables and reports concurrently and export each to its own directory.

    All are materialized before any is written, so a build failure leaves the previous export intact.
    Pass an already materialized table as a DataFrame instead of a builder function.
    """
    outputs = {**tables, **reports}

    def build_table(name: str) -> DataFrame:
        table = outputs[name]
        return table if isinstance(table, DataFrame) else materialize(table())

    materialized_tables = run_concurrently(spark, outputs, build_table)

    def export_table(name: str) -> DataFrame:
        parent_dir = (
            output_dir if name in tables else join_path(output_dir, REPORTS_FOLDER)
        )
        rounded_df = round_columns(materialized_tables[name], rounding.get(name, {}))
        return export_and_validate(rounded_df, table_path(parent_dir, name, "csv"))

    exported_tables = run_concurrently(spark, materialized_tables, export_table)
    return StarExport(
        tables={name: materialized_tables[name] for name in tables},
        exported={name: exported_tables[name] for name in tables},
        reports={name: exported_tables[name] for name in reports},
    )


def land_as_csv(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    folder: str,
    gzip: bool = False,
) -> None:
    """Copy raw Parquet tables to ``<folder>/<name>.csv``, with enough files to use every core."""
    raw_tables = RawTables(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism

    def write_table(name: str) -> None:
        rows_per_file = min(
            max(raw_tables[name].count() // parallelism + 1, _MIN_ROWS_PER_FILE),
            ROWS_PER_FILE,
        )
        write_csv(
            raw_tables[name], table_path(folder, name, "csv"), rows_per_file, gzip
        )

    run_concurrently(spark, names, write_table)


def export_from_parquet(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    export: Callable[[SparkSession, str, str], StarExport],
) -> StarExport:
    """Run a CSV-to-CSV export on Parquet inputs, writing to a new shared directory.

    Inputs are staged as gzipped CSV, since uncompressed they would dominate the job's disk usage.
    """
    with scratch_folder(spark) as landing_dir:
        land_as_csv(spark, data_dir, names, landing_dir, gzip=True)
        return export(spark, landing_dir, make_unique_path(spark, "star"))
