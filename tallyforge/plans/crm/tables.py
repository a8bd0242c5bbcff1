"""The cleaned field-sales tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tallyforge.functions.numbers import Bounds
from tallyforge.plans.crm import cleaning
from tallyforge.plans.crm.doctors import doctor_activity
from tallyforge.sources.tables import Tables

INPUTS = ("ref_lists", "crm_reps", "crm_hcps", "crm_calls", "crm_prescriptions")


class SalesTables:
    """Cleaned views of the raw tables. Each builds its plan and opens its inputs on first use."""

    def __init__(self, raw: Tables, period: Bounds = cleaning.PERIOD):
        self.raw = raw
        self.period = period

    @cached_property
    def regions(self) -> DataFrame:
        """The region dimension."""
        return cleaning.clean_regions(self.raw["ref_lists"])

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return cleaning.clean_products(self.raw["ref_lists"])

    @cached_property
    def reps(self) -> DataFrame:
        """The sales rep dimension."""
        return self.raw["crm_reps"]

    @cached_property
    def doctors(self) -> DataFrame:
        """The doctor dimension."""
        return self.raw["crm_hcps"]

    def calls_with(self, *columns: str) -> DataFrame:
        """Return deduplicated calls in the period, selecting only the id and ``columns``."""
        return cleaning.clean_calls(self.raw["crm_calls"], self.period, columns)

    def scripts_with(self, *columns: str) -> DataFrame:
        """Return valid, deduplicated prescriptions with only id, doctor, count and ``columns``."""
        selected_columns = ["hcp_id", *columns, "script_count"]
        return cleaning.clean_prescriptions(
            self.raw["crm_prescriptions"], selected_columns
        )

    @cached_property
    def calls(self) -> DataFrame:
        """Deduplicated calls in the period; missing durations are not imputed."""
        return cleaning.clean_calls(self.raw["crm_calls"], self.period)

    @cached_property
    def contacts(self) -> DataFrame:
        """Deduplicated calls in the period, with only the call, rep and doctor ids."""
        return self.calls_with("rep_id", "hcp_id")

    @cached_property
    def prescriptions(self) -> DataFrame:
        """Valid, deduplicated prescriptions."""
        return cleaning.clean_prescriptions(self.raw["crm_prescriptions"])

    @cached_property
    def activity(self) -> DataFrame:
        """Doctors with their call and script totals."""
        return doctor_activity(
            self.doctors, self.calls_with("hcp_id"), self.scripts_with()
        )

    @cached_property
    def activity_with_potential(self) -> DataFrame:
        """:attr:`activity` with ``potential_filled``, which requires computing the median first."""
        imputed_doctors = cleaning.fill_potentials(self.doctors)
        return doctor_activity(
            imputed_doctors, self.calls_with("hcp_id"), self.scripts_with()
        )
