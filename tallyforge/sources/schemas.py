"""Schemas of the raw input tables. Dates and timestamps remain strings until they are cleaned."""

RAW_SCHEMAS = {
    "ref_lists": (
        "entry_id string, list_name string, entry_name string, category string, "
        "market_size bigint, list_price_usd bigint, base_price_soft bigint, "
        "design_power bigint, is_premium boolean"
    ),
    "crm_reps": (
        "rep_id string, rep_name string, region_id string, tenure_years bigint, email string"
    ),
    "crm_hcps": (
        "hcp_id string, hcp_name string, specialty string, region_id string, "
        "potential_score double, decile bigint"
    ),
    "crm_calls": (
        "call_id string, rep_id string, hcp_id string, call_date string, call_type string, "
        "duration_min double"
    ),
    "crm_prescriptions": (
        "script_id string, hcp_id string, product_id string, script_month string, "
        "script_count bigint"
    ),
    "game_players": (
        "player_id bigint, install_date string, platform string, country string, "
        "acquisition_channel string"
    ),
    "game_sessions": (
        "player_id bigint, day_since_install bigint, duration_min double, session_time string"
    ),
    "game_matches": (
        "match_id bigint, player_id bigint, match_time string, item_equipped string, won int, "
        "match_duration_min bigint"
    ),
    "game_ledger": (
        "txn_id bigint, player_id bigint, txn_time string, txn_type string, flow string, "
        "amount bigint"
    ),
    "game_purchases": (
        "purchase_id bigint, player_id bigint, purchase_time string, item_name string, "
        "payment_type string, usd_amount double"
    ),
    "market_index": (
        "market_id bigint, index_date string, price double, dividend double, earnings double, "
        "cpi double, long_rate double, real_price double, real_dividend double, "
        "real_earnings double, pe10 double"
    ),
    "market_quotes": (
        "market_id bigint, series_name string, quote_date string, open_value double, "
        "high_value double, low_value double, close_value double"
    ),
}
