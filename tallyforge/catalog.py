"""Registries of queries, exports, live tables and cleaned tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.crm import queries as crm
from tallyforge.plans.crm.cleaning import calls_with_durations
from tallyforge.plans.crm.export import export_sales_star
from tallyforge.plans.crm.tables import SalesTables
from tallyforge.plans.game import queries as game
from tallyforge.plans.game.export import export_game_star
from tallyforge.plans.game.tables import CLEANING_RULES, GameTables
from tallyforge.plans.market import queries as market
from tallyforge.plans.market.export import export_market_star
from tallyforge.plans.market.panel import build_monthly_panel
from tallyforge.plans.quality import queries as quality
from tallyforge.sources.tables import Tables
from tallyforge.streaming import game as live
from tallyforge.streaming import queries as streams
from tallyforge.streaming.jobs import LiveTable

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (quality, crm, game, market, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

EXPORTS = {
    "crm": export_sales_star,
    "game": export_game_star,
    "market": export_market_star,
}

LIVE_TABLES: dict[str, Callable[[Tables], LiveTable]] = {
    "ledger": lambda raw: live.clean_ledger(),
    "daily-economy": lambda raw: live.daily_economy(),
    "wallets": lambda raw: live.wallet_balances(),
    "active-players": lambda raw: live.daily_active_players(),
    "item-verdicts": lambda raw: live.item_verdicts(GameTables(raw)),
}

CLEAN_TABLES: dict[str, Callable[[Tables], DataFrame]] = {
    "regions": lambda raw: SalesTables(raw).regions,
    "products": lambda raw: SalesTables(raw).products,
    "reps": lambda raw: SalesTables(raw).reps,
    "doctors": lambda raw: SalesTables(raw).activity_with_potential,
    "calls": lambda raw: calls_with_durations(raw["crm_calls"]),
    "prescriptions": lambda raw: SalesTables(raw).prescriptions,
    "items": lambda raw: GameTables(raw).items,
    "players": lambda raw: GameTables(raw).players,
    "sessions": lambda raw: GameTables(raw).sessions,
    "matches": lambda raw: CLEANING_RULES["game_matches"].clean(raw["game_matches"]),
    "ledger": lambda raw: GameTables(raw).ledger,
    "purchases": lambda raw: GameTables(raw).purchases,
    "market_months": lambda raw: build_monthly_panel(
        raw["market_index"], raw["market_quotes"]
    ),
}


def get_clean_tables(raw: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the named cleaned tables for use with :func:`tallyforge.operators.sql.run_sql`."""
    return {name: CLEAN_TABLES[name](raw) for name in names}
