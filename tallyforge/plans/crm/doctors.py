"""Doctor-level base table for the sales analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import safe_divide
from tallyforge.operators.joins import attach_totals


def with_total_scripts(doctors: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Add ``total_scripts`` to a table with one row per ``hcp_id``; 0 without prescriptions."""
    return attach_totals(
        doctors, prescriptions, "hcp_id", total_scripts=F.sum("script_count")
    )


def doctor_activity(
    doctors: DataFrame, calls: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Add ``n_calls``, ``total_scripts`` and ``scripts_per_call`` (0 if never called)."""
    with_call_counts = attach_totals(doctors, calls, "hcp_id", n_calls=F.count("*"))
    return with_total_scripts(with_call_counts, prescriptions).withColumn(
        "scripts_per_call", safe_divide("total_scripts", "n_calls", default=0)
    )
