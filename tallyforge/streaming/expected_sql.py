"""DuckDB reference queries over the raw tables, giving each live table's expected final state."""

from tallyforge.plans.game.expected_sql import GAME_CTES

LEDGER_INGEST = f"""{GAME_CTES}
SELECT txn_id, player_id, txn_time, txn_time::DATE AS txn_date, txn_type, flow, amount FROM entries
"""

DAILY_ECONOMY = f"{GAME_CTES} SELECT * FROM coin_days"

WALLET_BALANCES = f"""{GAME_CTES}
SELECT player_id, count(*) OVER (PARTITION BY player_id) AS n_txns, wallet_balance,
       txn_time AS last_txn_time, txn_id AS last_txn_id
FROM balances
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY txn_time DESC, txn_id DESC) = 1
"""

DAILY_ACTIVE_PLAYERS = f"{GAME_CTES} SELECT * FROM active_days"

ITEM_VERDICTS = f"""{GAME_CTES}
SELECT item_name, is_premium, n AS matches, wins, p AS win_rate, verdict FROM item_tests
"""
