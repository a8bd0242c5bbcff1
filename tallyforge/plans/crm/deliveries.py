"""Monthly prescription totals, updated incrementally from overlapping deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.times import parse_date_strict
from tallyforge.operators.joins import union_by_name
from tallyforge.plans.crm.cleaning import clean_prescriptions
from tallyforge.plans.crm.volume import with_doctor_region
from tallyforge.sources import batches
from tallyforge.sources.batches import BATCH_COLUMN
from tallyforge.sources.files import join_path
from tallyforge.sources.workspace import materialize_with_metrics

_GRAIN = ["script_month", "region_id", "product_id"]


class PrescriptionTotals:
    """Stores prescriptions and their totals by month, region and product under one directory.

    Each totals batch takes the number of the last prescription batch it includes. If a load fails
    between its two writes, the next load aggregates the pending rows without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._prescriptions = join_path(folder, "prescriptions")
        self._totals = join_path(folder, "totals")

    def load(
        self, delivery: DataFrame, delivery_number: int, doctors: DataFrame
    ) -> None:
        """Ingest a numbered delivery of raw prescriptions, ignoring those already loaded."""
        self.store_unseen(delivery, delivery_number)
        self.count_pending(doctors)

    def store_unseen(self, delivery: DataFrame, delivery_number: int) -> None:
        """Append the delivery's valid prescriptions whose ``script_id`` is not stored yet.

        Duplicates have the same month, so only the delivery's month range is scanned. Files are
        sorted by month, so data skipping avoids reading most of a long history.
        """
        new_rows = clean_prescriptions(delivery).withColumn(
            "delivery", F.lit(delivery_number)
        )
        latest_batch = (
            batches.get_latest_batch_number(self._spark, self._prescriptions) or 0
        )
        if latest_batch:
            month = parse_date_strict("script_month")
            month_range = delivery.agg(F.min(month), F.max(month)).first()
            stored_rows = batches.read_batches(self._spark, self._prescriptions)
            stored_in_range = stored_rows.filter(
                F.col("script_month").between(*month_range)
            )
            new_rows = new_rows.join(stored_in_range, "script_id", "left_anti")
            new_rows, (n_rows,) = materialize_with_metrics(new_rows, F.count("*"))
            if not n_rows:
                return
        sorted_rows = new_rows.sortWithinPartitions("script_month")
        batches.write_batch(sorted_rows, self._prescriptions, latest_batch + 1)

    def count_pending(self, doctors: DataFrame) -> None:
        """Merge pending prescription batches into the totals, writing only the affected rows."""
        latest_batch = batches.get_latest_batch_number(self._spark, self._prescriptions)
        last_aggregated_batch = batches.get_latest_batch_number(
            self._spark, self._totals
        )
        if last_aggregated_batch == latest_batch:
            return
        is_pending = F.col(BATCH_COLUMN) > (last_aggregated_batch or 0)
        pending_rows = batches.read_batches(self._spark, self._prescriptions).filter(
            is_pending
        )
        doctor_totals = pending_rows.groupBy(
            "script_month", "hcp_id", "product_id"
        ).agg(
            F.count("*").alias("n_records"),
            F.sum("script_count").alias("scripts"),
            F.max("delivery").alias("last_delivery"),
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
        )
        increments = with_doctor_region(doctor_totals, doctors).drop("hcp_id")
        merged_totals = (
            union_by_name(
                [increments, self.read()] if last_aggregated_batch else [increments]
            )
            .groupBy(*_GRAIN)
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("scripts").alias("scripts"),
                F.max("last_delivery").alias("last_delivery"),
                F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
            )
        )
        batches.write_batch(
            merged_totals.filter(is_pending), self._totals, latest_batch
        )

    def read(self) -> DataFrame:
        """Return the current totals, each with the number of the last delivery that updated it."""
        stored_totals = batches.read_batches(self._spark, self._totals)
        return batches.get_latest_rows(stored_totals, _GRAIN).drop(BATCH_COLUMN)

    def snapshot(self) -> None:
        """Compact the prescriptions and the totals into one snapshot each to speed up reads."""
        batches.write_snapshot(
            self._spark, self._prescriptions, ["script_month", "script_id"]
        )
        batches.write_snapshot(self._spark, self._totals, _GRAIN)
