"""DuckDB reference queries over the raw tables, used to validate the Spark audit results."""

from tallyforge.plans.quality.checklist import CATEGORY_COLUMNS, TIME_COLUMNS
from tallyforge.plans.sql_parts import (
    TIME_FORMAT_NAMES,
    parse_timestamp,
    normalize_text,
)
from tallyforge.sources.schemas import RAW_SCHEMAS

_UNION = "\nUNION ALL\n"

_TYPES = {
    table: dict(field.split() for field in schema.split(", "))
    for table, schema in RAW_SCHEMAS.items()
}

TABLE_PROFILE = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns,
               '{",".join(columns)}' AS column_names,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
        FROM {table}""" for table, columns in _TYPES.items()
)

NULL_AUDIT = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null
        FROM {table}""" for table, columns in _TYPES.items() for column in columns
)

TEXT_VARIANTS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
               {normalize_text(column)} AS tidy_value, count(*) AS n_rows
        FROM {table} GROUP BY ALL"""
    for table, column in CATEGORY_COLUMNS
)

RANGE_AUDIT = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n_values,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,
               count(*) FILTER ({column} < 0) AS n_below,
               count(*) FILTER ({column} > {upper_bound}) AS n_above
        FROM {table}"""
    for table, column, upper_bound in [
        ("crm_calls", "duration_min", 120),
        ("crm_hcps", "potential_score", 100),
        ("crm_prescriptions", "script_count", 150),
        ("game_sessions", "duration_min", "NULL"),
    ]
)

_RAW_TIME_VALUES = _UNION.join(
    f"SELECT '{column}' AS column_name, {column} AS written FROM {table}"
    for table, column in TIME_COLUMNS
)
_FORMAT_CASES = " ".join(
    f"WHEN {parse_timestamp('written', name)} IS NOT NULL THEN '{name}'"
    for name in TIME_FORMAT_NAMES
)

TIME_FORMAT_AUDIT = f"""
SELECT column_name,
       CASE WHEN written IS NULL THEN 'missing' {_FORMAT_CASES}
            ELSE 'unreadable' END AS time_format,
       count(*) AS n_rows,
       min({parse_timestamp("written", *TIME_FORMAT_NAMES)}) AS first_time,
       max({parse_timestamp("written", *TIME_FORMAT_NAMES)}) AS last_time
FROM ({_RAW_TIME_VALUES}) GROUP BY ALL
"""

ORPHAN_KEY_AUDIT = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
        FROM (SELECT if({column} IN (SELECT {parent_keys_sql}), NULL, {column}) AS orphan FROM {table})"""
    for table, column, parent_keys_sql in [
        ("crm_calls", "rep_id", "rep_id FROM crm_reps"),
        ("crm_calls", "hcp_id", "hcp_id FROM crm_hcps"),
        ("crm_prescriptions", "hcp_id", "hcp_id FROM crm_hcps"),
        (
            "crm_prescriptions",
            "product_id",
            "entry_id FROM ref_lists WHERE list_name = 'product'",
        ),
        ("game_sessions", "player_id", "player_id FROM game_players"),
        ("game_matches", "player_id", "player_id FROM game_players"),
        ("game_ledger", "player_id", "player_id FROM game_players"),
        ("game_purchases", "player_id", "player_id FROM game_players"),
    ]
)

EXPORT_READ_BACK = """
SELECT nullif(hcp_id, '') AS hcp_id, nullif(hcp_name, '') AS hcp_name,
       nullif(specialty, '') AS specialty, nullif(region_id, '') AS region_id,
       potential_score, decile
FROM crm_hcps
"""

INFERRED_SCHEMA = _UNION.join(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
                CASE WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer'
                     WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?'))
                         THEN 'float'
                     WHEN bool_and(field IN ('true', 'false')) THEN 'boolean'
                     ELSE 'text' END AS inferred_kind,
                count(*) - count(field) AS n_missing
         FROM (SELECT nullif(lower({column}::VARCHAR), '') AS field FROM {table})"""
    for table in ("ref_lists", "game_sessions", "game_purchases")
    for position, column in enumerate(_TYPES[table], start=1)
)

LINE_AUDIT = _UNION.join(
    rf"""SELECT '{table}' AS table_name, count(*) = 0 AS single_line
         FROM {table} WHERE regexp_matches(concat({", ".join(columns)}), '[\r\n]')"""
    for table, columns in _TYPES.items()
)

SPLIT_READ_BACK = "SELECT * FROM market_quotes"
