"""An append-only Parquet table with one directory per numbered batch.

A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see partial writes.
Existing data is never rewritten or deleted. Upserts are resolved on read by taking the latest row
per key. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.files import exists, join_path, list_names

BATCH_COLUMN = "_batch"

_SUCCESS_MARKER = "_SUCCESS"
_BATCH_NAME_PATTERN = re.compile(r"(\d{12})-(rows|snapshot)-[0-9a-f]{32}")


def write_batch(df: DataFrame, folder: str, batch_number: int) -> None:
    """Append a numbered batch. If the same number is written twice, only one write is read."""
    _write(
        df.withColumn(BATCH_COLUMN, F.lit(batch_number).cast("long")),
        folder,
        batch_number,
        "rows",
    )


def get_latest_batch_number(spark: SparkSession, folder: str) -> int | None:
    """Return the latest committed batch number, or ``None`` if there is none."""
    return next(
        (batch_number for batch_number, _ in _iter_batches_newest_first(spark, folder)),
        None,
    )


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot and all subsequent batches, including the ``_batch`` column."""
    paths = [path for _, path in _iter_batches_newest_first(spark, folder)]
    if not paths:
        raise FileNotFoundError(f"nothing has been stored in {folder}")
    return spark.read.parquet(*paths)


def get_latest_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the output of :func:`read_batches`, keeping the latest row per key."""
    values = F.struct(*(name for name in df.columns if name not in key_columns))
    latest_df = df.groupBy(*key_columns).agg(
        F.max_by(values, BATCH_COLUMN).alias("_row")
    )
    return latest_df.select(*key_columns, "_row.*").select(*df.columns)


def write_snapshot(
    spark: SparkSession, folder: str, key_columns: Sequence[str]
) -> None:
    """Compact the table into a snapshot. Reads start from it, so older batches can be archived."""
    batch_number = get_latest_batch_number(spark, folder)
    df = read_batches(spark, folder).filter(F.col(BATCH_COLUMN) <= batch_number)
    _write(
        get_latest_rows(df, key_columns).sortWithinPartitions(*key_columns),
        folder,
        batch_number,
        "snapshot",
    )


def _write(df: DataFrame, folder: str, batch_number: int, batch_type: str) -> None:
    path = join_path(folder, f"{batch_number:012d}-{batch_type}-{uuid.uuid4().hex}")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def _iter_batches_newest_first(
    spark: SparkSession, folder: str
) -> Iterator[tuple[int, str]]:
    """Yield one ``(batch_number, path)`` per committed batch, ending with the latest snapshot."""
    previous_number = None
    for match in filter(
        None, map(_BATCH_NAME_PATTERN.fullmatch, reversed(list_names(spark, folder)))
    ):
        batch_number = int(match[1])
        path = join_path(folder, match[0])
        if batch_number != previous_number and exists(
            spark, join_path(path, _SUCCESS_MARKER)
        ):
            yield batch_number, path
            if match[2] == "snapshot":
                return
            previous_number = batch_number
