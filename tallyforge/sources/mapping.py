"""Map CSV sources with different column names or partial data onto the raw table schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.columns import column_named
from tallyforge.sources.csv import read_csv_text
from tallyforge.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class CsvSource:
    """A CSV file or folder of files, with headers, that supplies rows for a raw table.

    columns: maps raw column names to source column names where they differ.
    constants: literal values for columns missing from the source, such as a list or series name.
    null_words: values to treat as null in addition to the empty field.
    single_line: no field contains a line break, so large files can be split across tasks.
    """

    path: str
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    null_words: Sequence[str] = ()
    single_line: bool = False


def read_mapped_table(
    spark: SparkSession, table_name: str, sources: Sequence[CsvSource]
) -> DataFrame:
    """Conform all sources to a raw table's schema and union them. Missing columns default to null."""
    schema = StructType.fromDDL(RAW_SCHEMAS[table_name])

    def read_source(source: CsvSource) -> DataFrame:
        unknown_columns = {*source.columns, *source.constants}.difference(schema.names)
        if unknown_columns:
            raise ValueError(
                f"{table_name} has no column {', '.join(sorted(unknown_columns))}"
            )
        source_df = read_csv_text(
            spark, source.path, source.null_words, source.single_line
        )

        def resolve_column(name: str) -> Column:
            if name in source.columns or name in source_df.columns:
                return column_named(source.columns.get(name, name))
            return F.lit(source.constants.get(name))

        return source_df.select(
            *(resolve_column(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )

    return reduce(lambda acc, df: acc.union(df), map(read_source, sources))
