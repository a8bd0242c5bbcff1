"""Cleaning rules and cleaned tables for the six game inputs."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.concurrency import run_concurrently
from tallyforge.functions.times import ISO_TIME, US_TIME
from tallyforge.operators.cleaning import CleaningRules, parse_and_filter_timestamps
from tallyforge.operators.joins import union_by_name
from tallyforge.operators.ordering import first_per_key
from tallyforge.sources.tables import Tables, get_lookup_entries, table_path
from tallyforge.sources.workspace import write_and_read_parquet

EVENT_FORMATS = (ISO_TIME,)
SESSION_FORMATS = (ISO_TIME, US_TIME)

CLEANING_RULES = {
    "game_players": CleaningRules(
        key=["player_id"],
        names=["platform"],
        times={"install_date": EVENT_FORMATS},
        fills={"country": "unknown", "acquisition_channel": "unknown"},
    ),
    "game_sessions": CleaningRules(
        times={"session_time": SESSION_FORMATS}, bounds={"duration_min": (0, None)}
    ),
    "game_matches": CleaningRules(
        key=["match_id"], names=["item_equipped"], times={"match_time": EVENT_FORMATS}
    ),
    "game_ledger": CleaningRules(key=["txn_id"], times={"txn_time": EVENT_FORMATS}),
    "game_purchases": CleaningRules(
        key=["purchase_id"], names=["item_name"], times={"purchase_time": EVENT_FORMATS}
    ),
    "items": CleaningRules(names=["item_name"]),
}
INPUTS = ("ref_lists", *(name for name in CLEANING_RULES if name != "items"))


def extract_items(ref_lists: DataFrame) -> DataFrame:
    """Return the item list, deduplicated by raw name and keeping the smallest id."""
    items = get_lookup_entries(ref_lists, "item").select(
        F.col("entry_id").alias("item_id"),
        F.col("entry_name").alias("item_name"),
        F.col("category").alias("slot"),
        "is_premium",
        "base_price_soft",
        "design_power",
    )
    return first_per_key(items, ["item_name"], ["item_id"])


class GameTables:
    """Cleaned views of the raw tables. Each builds its plan and opens its inputs on first access.

    The ``_log`` views skip deduplication, which saves a shuffle when duplicates cannot affect the
    result. Deduplicating an event table shuffles all its string columns, so narrower projections
    are provided for jobs that need fewer columns.
    """

    def __init__(self, raw: Tables):
        self.raw = raw

    def _clean(self, name: str, *columns: str) -> DataFrame:
        return CLEANING_RULES[name].clean(self.raw[name], *columns)

    def _log(self, name: str) -> DataFrame:
        return CLEANING_RULES[name].fix_values(self.raw[name])

    @cached_property
    def items(self) -> DataFrame:
        """Reference items with normalized names."""
        return CLEANING_RULES["items"].fix_values(extract_items(self.raw["ref_lists"]))

    @cached_property
    def players(self) -> DataFrame:
        """Deduplicated players, sorted by id only so that downstream joins can reuse the sort."""
        return self._log("game_players").dropDuplicates(["player_id"])

    @cached_property
    def sessions(self) -> DataFrame:
        """Deduplicated sessions."""
        return self._clean("game_sessions")

    def sessions_through(self, last_day: int) -> DataFrame:
        """Return deduplicated sessions up to and including ``last_day``.

        A player's remaining sessions are collapsed into one row that holds only the latest day.
        """
        day = F.col("day_since_install")
        detail_cols = ["duration_min", "session_time"]
        masked_details = [
            F.when(day <= last_day, F.col(name)).alias(name) for name in detail_cols
        ]
        masked_day = F.when(day <= last_day, day)
        grouped = self.raw["game_sessions"].groupBy(
            "player_id", masked_day, *masked_details
        )
        deduplicated = grouped.agg(F.max(day).alias("day_since_install")).select(
            "player_id", day, *detail_cols
        )
        return CLEANING_RULES["game_sessions"].fix_values(deduplicated)

    @cached_property
    def matches(self) -> DataFrame:
        """Deduplicated matches with raw item names, which reports normalize after aggregating."""
        return replace(CLEANING_RULES["game_matches"], names=()).clean(
            self.raw["game_matches"]
        )

    @cached_property
    def match_times(self) -> DataFrame:
        """Deduplicated matches with only their timestamps."""
        return self._clean("game_matches", "match_time")

    @cached_property
    def ledger(self) -> DataFrame:
        """Deduplicated coin transactions."""
        return self._clean("game_ledger")

    @cached_property
    def coins(self) -> DataFrame:
        """Deduplicated coin transactions without the string columns."""
        return self._clean("game_ledger", "player_id", "txn_time", "amount")

    @cached_property
    def purchases(self) -> DataFrame:
        """Deduplicated purchases."""
        return self._clean("game_purchases")

    @cached_property
    def payments(self) -> DataFrame:
        """Deduplicated purchases without the string columns."""
        return self._clean("game_purchases", "player_id", "purchase_time", "usd_amount")

    @cached_property
    def session_log(self) -> DataFrame:
        """All session rows, including duplicates."""
        return self._log("game_sessions")

    @cached_property
    def timed_session_log(self) -> DataFrame:
        """Session rows with a parseable timestamp, including duplicates."""
        return parse_and_filter_timestamps(
            self.raw["game_sessions"], "session_time", SESSION_FORMATS
        )

    @cached_property
    def match_log(self) -> DataFrame:
        """All match rows, including duplicates."""
        return self._log("game_matches")

    @cached_property
    def ledger_log(self) -> DataFrame:
        """All ledger rows, including duplicates."""
        return self._log("game_ledger")

    @cached_property
    def purchase_log(self) -> DataFrame:
        """All purchase rows, including duplicates."""
        return self._log("game_purchases")


def deliver_clean_tables(
    raw: Tables, folder: str, compression: str | None = None
) -> dict[str, DataFrame]:
    """Write the six cleaned tables to ``<folder>/<name>.parquet`` and read them back.

    The output paths must not already exist.
    """

    def clean_and_write(name: str) -> DataFrame:
        return write_and_read_parquet(
            CLEANING_RULES[name].clean(_get_raw_table(raw, name)),
            table_path(folder, name),
            compression,
        )

    return run_concurrently(
        raw["ref_lists"].sparkSession, CLEANING_RULES, clean_and_write
    )


def cleaning_report(raw: Tables, cleaned: Tables) -> DataFrame:
    """Count each table's rows before and after cleaning, and values normalized, nulled or filled."""
    raw_items = raw["ref_lists"].filter(F.col("list_name") == "item")
    raw_rows = union_by_name(
        (raw_items if name == "items" else raw[name]).select(
            F.lit(name).alias("table_name")
        )
        for name in cleaned
    )
    change_counts = union_by_name(
        CLEANING_RULES[name]
        .count_changes(_get_raw_table(raw, name), table)
        .withColumn("table_name", F.lit(name))
        for name, table in cleaned.items()
    )
    raw_counts = raw_rows.groupBy("table_name").agg(F.count("*").alias("raw_rows"))
    return raw_counts.join(change_counts, "table_name", "right").fillna(0, "raw_rows")


def _get_raw_table(raw: Tables, name: str) -> DataFrame:
    return extract_items(raw["ref_lists"]) if name == "items" else raw[name]
