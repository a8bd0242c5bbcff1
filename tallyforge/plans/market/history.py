"""Persisted index history that upserts refreshed files to backfill late-arriving fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numbers import null_if_placeholder
from tallyforge.functions.times import parse_date_strict
from tallyforge.sources import batches
from tallyforge.sources.workspace import materialize_with_metrics

_KEY = ["market_id", "month"]


class MarketHistory:
    """Raw index rows keyed by market and month, each with the ``action`` that last wrote it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, str(folder)

    def exists(self) -> bool:
        """Return whether a history has been stored."""
        return batches.get_latest_batch_number(self._spark, self._folder) is not None

    def create(self, index: DataFrame) -> None:
        """Write the initial load. Rows are marked ``kept`` until a merge matches them."""
        if self.exists():
            raise FileExistsError(f"{self._folder} already holds a history")
        self._write(_with_month_key(index).withColumn("action", F.lit("kept")))

    def merge(self, updates: DataFrame) -> None:
        """Upsert whole rows, marking them ``updated`` or ``inserted``. No rows are deleted.

        Rows that an earlier merge already wrote with the same values are skipped, so the merge
        is idempotent. Only stored rows within the month range of ``updates`` are compared.
        """
        source = _with_month_key(updates)
        values = F.struct(*(name for name in source.columns if name not in _KEY))
        month_range = source.agg(F.min("month"), F.max("month")).first()
        target = self._current().filter(F.col("month").between(*month_range))
        joined = source.join(
            target.select(*_KEY, values.alias("stored"), "action"), _KEY, "left"
        )

        action = F.col("action")
        needs_upsert = (
            action.isNull() | (action == "kept") | (F.col("stored") != values)
        )
        new_action = F.when(action.isNull(), "inserted").otherwise("updated")
        upserts = (
            joined.filter(needs_upsert).withColumn("action", new_action).drop("stored")
        )
        upserts, (n_rows,) = materialize_with_metrics(upserts, F.count("*"))
        if n_rows:
            self._write(upserts)

    def read(self) -> DataFrame:
        """Return the stored price, real price and CAPE, with placeholders replaced by null."""
        return self._current().select(
            *_KEY,
            "price",
            null_if_placeholder("real_price").alias("real_price"),
            null_if_placeholder("pe10").alias("cape"),
            "action",
        )

    def snapshot(self) -> None:
        """Compact the current rows into one snapshot folder to keep reads fast."""
        batches.write_snapshot(self._spark, self._folder, ["month", "market_id"])

    def _current(self) -> DataFrame:
        return batches.get_latest_rows(
            batches.read_batches(self._spark, self._folder), _KEY
        )

    def _write(self, df: DataFrame) -> None:
        batch_number = (
            batches.get_latest_batch_number(self._spark, self._folder) or 0
        ) + 1
        batches.write_batch(
            df.sortWithinPartitions("month"), self._folder, batch_number
        )


def _with_month_key(index: DataFrame) -> DataFrame:
    return index.withColumn("month", parse_date_strict("index_date")).drop("index_date")
