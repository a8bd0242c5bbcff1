"""Data quality audits: row counts, duplicates, nulls, text variants, ranges, time formats, orphans.

Each audit takes raw tables keyed by name, aggregates them separately and unions the small results.
Inputs are not cleaned first, so counts include duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.columns import column_named
from tallyforge.functions.numbers import Bounds, is_above, is_below
from tallyforge.functions.text import normalize_text
from tallyforge.functions.times import TimeFormat, detect_time_format, parse_time
from tallyforge.operators.joins import union_by_name
from tallyforge.sources.tables import Tables

# A (table name, column name) pair.
TableColumn = tuple[str, str]


def profile_tables(tables: Tables) -> DataFrame:
    """Count rows, columns and exact duplicates (beyond the first) per table. Nulls compare equal."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        row_counts = df.groupBy(*map(column_named, df.columns)).agg(
            F.count("*").alias("_n")
        )
        return row_counts.agg(
            F.lit(name).alias("table_name"),
            total("_n").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(",".join(df.columns)).alias("column_names"),
            total(F.col("_n") - 1).alias("duplicate_rows"),
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def profile_columns(tables: Tables) -> DataFrame:
    """Return the position, data type and null count of every column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                *_labels(name, column),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                (F.count("*") - F.count(column_named(column))).alias("n_null"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns"))

    return union_by_name(profile_table(name, df) for name, df in tables.items()).select(
        F.inline("columns")
    )


def audit_nulls(tables: Tables, only_missing: bool = False) -> DataFrame:
    """Count nulls per column. If ``only_missing`` is set, omit columns with no nulls."""
    counts = profile_columns(tables).drop("position", "data_type")
    return counts.filter(F.col("n_null") > 0) if only_missing else counts


def count_text_variants(tables: Tables, columns: Iterable[TableColumn]) -> DataFrame:
    """Return each column's distinct raw values, including null, with counts and normalized forms."""

    def count_variants(table: str, column: str) -> DataFrame:
        value_counts = (
            tables[table].groupBy(column_named(column).alias("raw_value")).count()
        )
        return value_counts.select(
            *_labels(table, column),
            "raw_value",
            normalize_text("raw_value").alias("tidy_value"),
            F.col("count").alias("n_rows"),
        )

    return union_by_name(count_variants(*table_column) for table_column in columns)


def audit_ranges(tables: Tables, bounds: Mapping[TableColumn, Bounds]) -> DataFrame:
    """Return each numeric column's min, max and number of values below and above its bounds."""

    def audit_column(table: str, column: str, limits: Bounds) -> DataFrame:
        value = column_named(column)
        return tables[table].agg(
            *_labels(table, column),
            F.count(value).alias("n_values"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
            F.count_if(is_below(value, limits)).alias("n_below"),
            F.count_if(is_above(value, limits)).alias("n_above"),
        )

    return union_by_name(
        audit_column(*table_column, limits) for table_column, limits in bounds.items()
    )


def audit_time_formats(
    tables: Tables, columns: Iterable[TableColumn], formats: Sequence[TimeFormat]
) -> DataFrame:
    """Return the row count and time range per format, plus null and unparseable string counts."""
    raw_values = union_by_name(
        tables[table].select(
            *_labels(table, column), column_named(column).alias("text")
        )
        for table, column in columns
    )
    detected_format = (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull("time"), "unreadable")
        .otherwise(detect_time_format("text", formats))
    )
    return (
        raw_values.withColumn("time", parse_time("text", formats))
        .groupBy("table_name", "column_name", detected_format.alias("time_format"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def audit_orphan_keys(
    tables: Tables, references: Mapping[TableColumn, DataFrame]
) -> DataFrame:
    """Count orphan rows and distinct orphan keys against single-column reference tables.

    Rows are aggregated by key before the join, so hot keys do not cause skew.
    """

    def audit_column(table: str, column: str, reference: DataFrame) -> DataFrame:
        key_counts = tables[table].groupBy(column_named(column).alias("key")).count()
        valid_keys = reference.toDF("key").distinct().withColumn("listed", F.lit(True))
        is_orphan = F.isnull("listed")
        return key_counts.join(valid_keys, "key", "left").agg(
            *_labels(table, column),
            total("count").alias("n_rows"),
            total("count", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return union_by_name(
        audit_column(*table_column, reference)
        for table_column, reference in references.items()
    )


def _labels(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]
