"""Audit configuration: the raw columns to check and their expected formats and ranges."""

from __future__ import annotations

from collections.abc import Container

from tallyforge.functions.numbers import Bounds
from tallyforge.functions.times import ISO_DATE, ISO_TIME, NAMED_MONTH, US_DATE, US_TIME
from tallyforge.operators.audit import TableColumn

CATEGORY_COLUMNS = (
    ("crm_calls", "call_type"),
    ("game_players", "platform"),
    ("game_matches", "item_equipped"),
    ("game_purchases", "item_name"),
)

TIME_COLUMNS = (
    ("crm_calls", "call_date"),
    ("game_players", "install_date"),
    ("game_sessions", "session_time"),
    ("game_matches", "match_time"),
    ("game_ledger", "txn_time"),
    ("game_purchases", "purchase_time"),
)
TIME_FORMATS = (ISO_TIME, US_TIME, ISO_DATE, US_DATE, NAMED_MONTH)

# Valid (min, max) range for each measure.
MEASURE_BOUNDS = {
    ("crm_calls", "duration_min"): (0, 120),
    ("crm_hcps", "potential_score"): (0, 100),
    ("crm_prescriptions", "script_count"): (0, 150),
    ("game_sessions", "duration_min"): (0, None),
}


def get_measure_bounds(table_names: Container[str]) -> dict[TableColumn, Bounds]:
    """Return the bounds of the measures in the given tables."""
    return {
        key: bounds for key, bounds in MEASURE_BOUNDS.items() if key[0] in table_names
    }
