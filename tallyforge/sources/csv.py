"""Read and write UTF-8 CSV with a header and RFC 4180 quoting, as dashboard tools expect.

By default, Spark trims values on write, escapes quotes with a backslash and ends a record at any
line break. The options here override all three so that strings round-trip unchanged.

A reader that starts mid-file cannot distinguish a quoted line break from a record delimiter, so by
default each file is read by one task. For sources declared ``single_line`` (one record per line),
Spark splits files across tasks. The declaration is validated before reading.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.columns import column_named
from tallyforge.sources.files import list_names

_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Fail on a mismatched header or a malformed record instead of producing nulls.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}

# The fastest compression level already gives most of the size reduction for CSV.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 2_000_000

# Matches the entries that a completed or interrupted Spark CSV write leaves in its output folder.
_EXPORT_FILE = re.compile(
    r"part-.+\.csv|_SUCCESS|_temporary|\.spark-staging-.+|\..+\.crc"
)

# Match lines that end inside a quoted field, and blank lines that a split read would skip.
# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_LINE = rf'\A\uFEFF?+(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_BLANK_LINE = r"\A[\x00-\x20]++\z"

_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"
_BOOLEAN = r"\A(?i:true|false)\z"


class MultilineRecordError(ValueError):
    """Raised when a source declared ``single_line`` does not have one record per line."""


def write_csv(
    df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, gzip: bool = False
) -> None:
    """Write CSV part files with nulls as empty fields, overwriting any previous export.

    Raises ``FileExistsError`` without writing if the folder contains anything other than a
    complete or partial export. ``rows_per_file=0`` removes the row limit, which suits single-line
    tables. ``gzip`` is for intermediate data: it reads normally but is never split or overwritten.
    """
    names = list_names(df.sparkSession, folder)
    unexpected_names = [name for name in names if not _EXPORT_FILE.fullmatch(name)]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not an earlier export: it holds {unexpected_names[0]}"
        )
    # Casting to string gives "2024-05-01 13:30:00", with fractional seconds only when nonzero.
    formatted_timestamps = {
        name: column_named(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(formatted_timestamps).write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.options(**(_GZIP_OPTIONS if gzip else {})).mode("overwrite").csv(str(folder))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema, treating empty fields as null.

    With ``single_line``, files of any size are split across tasks. A parallel text scan runs
    first and raises :class:`MultilineRecordError` if splitting would misread a record.
    """
    return _build_reader(spark, path, single_line).schema(schema).csv(str(path))


def read_csv_text(
    spark: SparkSession,
    path: str,
    null_words: Sequence[str] = (),
    single_line: bool = False,
) -> DataFrame:
    """Read all CSV columns as strings, taking column names from the header.

    ``null_words`` lists values to treat as null in addition to the empty field, such as ``NA``.
    """
    raw_df = _build_reader(spark, path, single_line).csv(str(path))
    return raw_df.replace(list(null_words), None) if null_words else raw_df


def find_unsplittable_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` and ``line`` (first 80 characters) of each line that breaks a split read.

    These lines either end inside quotes or contain only whitespace. Spark's CSV reader reports
    neither case: both halves of a split record can have the expected number of fields.
    """
    line = F.col("value")
    has_unclosed_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)
    invalid_df = spark.read.text(str(path)).filter(
        has_unclosed_quote | line.rlike(_BLANK_LINE)
    )
    return invalid_df.select(F.col("_metadata.file_path"), line.substr(1, 80)).toDF(
        "file", "line"
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    null_words: Sequence[str] = (),
    single_line: bool = False,
) -> DataFrame:
    """Read CSV without a schema, inferring each column's type from all of its values.

    Columns become integers, doubles, booleans or strings. Unlike Spark's ``inferSchema``, this
    leaves dates, codes such as ``7d`` and words such as ``Inf`` as strings.
    """
    raw_df = read_csv_text(spark, path, null_words, single_line)
    columns = [column_named(name) for name in raw_df.columns]
    observed_types = raw_df.agg(
        *(F.collect_set(_infer_value_type(column)) for column in columns)
    ).first()
    typed_columns = [
        column.cast(_common_type(set(types)))
        for column, types in zip(columns, observed_types)
    ]
    return raw_df.select(*typed_columns).toDF(*raw_df.columns)


def _build_reader(spark: SparkSession, path: str, single_line: bool) -> DataFrameReader:
    if single_line:
        invalid_row = (
            find_unsplittable_lines(spark, path).orderBy("file", "line").first()
        )
        if invalid_row:
            raise MultilineRecordError(
                f"{invalid_row.file} has no whole record in the line {invalid_row.line!r}"
            )
    return spark.read.options(**READ_OPTIONS).option("multiLine", not single_line)


def _infer_value_type(column: Column) -> Column:
    integer_type = (
        F.when(column.try_cast("bigint").isNotNull(), "bigint")
        .when(column.try_cast("decimal(38,0)").isNotNull(), "decimal(38,0)")
        .otherwise("double")
    )
    return (
        F.when(column.rlike(_INTEGER), integer_type)
        .when(column.rlike(_NUMBER), "double")
        .when(column.rlike(_BOOLEAN), "boolean")
        .when(column.isNotNull(), "string")
    )


def _common_type(types: set[str]) -> str:
    widening_order = ["bigint", "decimal(38,0)", "double"]
    if types and types.issubset(widening_order):
        return max(types, key=widening_order.index)
    return "boolean" if types == {"boolean"} else "string"
