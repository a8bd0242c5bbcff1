"""DuckDB reference queries over the raw game tables, giving exact results to verify Spark jobs."""

from tallyforge.plans.sql_parts import normal_tail, parse_timestamp, normalize_text

_SESSION_TIME = parse_timestamp("session_time", "iso_time", "us_time")

GAME_CTES = f"""
WITH players AS (
    SELECT player_id, {parse_timestamp("install_date")} AS install_date, {normalize_text("platform")} AS platform,
           coalesce(country, 'unknown') AS country,
           coalesce(acquisition_channel, 'unknown') AS acquisition_channel
    FROM (SELECT DISTINCT * FROM game_players)
),
sessions AS (
    SELECT player_id, day_since_install, if(duration_min >= 0, duration_min, NULL) AS duration_min,
           {_SESSION_TIME} AS session_time
    FROM (SELECT DISTINCT * FROM game_sessions)
),
played AS (
    SELECT match_id, player_id, {parse_timestamp("match_time")} AS match_time,
           {normalize_text("item_equipped")} AS item_name, won
    FROM (SELECT DISTINCT * FROM game_matches)
),
entries AS (SELECT DISTINCT * REPLACE ({parse_timestamp("txn_time")} AS txn_time) FROM game_ledger),
balances AS (
    SELECT *, (sum(amount) OVER (PARTITION BY player_id ORDER BY txn_time, txn_id))::BIGINT
                  AS wallet_balance
    FROM entries WHERE txn_time IS NOT NULL
),
purchases AS (
    SELECT DISTINCT * REPLACE ({parse_timestamp("purchase_time")} AS purchase_time) FROM game_purchases
),
designs AS (
    SELECT {normalize_text("entry_name")} AS item_name, category AS slot, is_premium, base_price_soft,
           design_power
    FROM ref_lists WHERE list_name = 'item'
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY entry_id) = 1
),
coin_days AS (
    SELECT txn_time::DATE AS date, count(*) AS n_txns,
           coalesce(sum(amount) FILTER (flow = 'source'), 0)::BIGINT AS faucet_coins,
           coalesce(sum(amount) FILTER (flow = 'sink'), 0)::BIGINT AS sink_coins,
           faucet_coins + sink_coins AS net_coins,
           -100 * sink_coins / nullif(faucet_coins, 0) AS sink_recovery_pct
    FROM entries WHERE txn_time IS NOT NULL GROUP BY date
),
active_days AS (
    SELECT session_time::DATE AS date, count(DISTINCT player_id) AS dau
    FROM sessions WHERE session_time IS NOT NULL GROUP BY date
),
item_tests AS (
    SELECT *, 1.959963984540054::DOUBLE AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach,
           if(wins = 0, 0, (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS low,
           (p + z * z / (2 * n) + reach) / (1 + z * z / n) AS high,
           CASE WHEN 0.5 BETWEEN low AND high THEN 'balanced'
                WHEN 100 * wins >= 55 * n THEN 'OVERPOWERED'
                WHEN 100 * wins <= 45 * n THEN 'UNDERPOWERED'
                ELSE 'skewed (sig., small)' END AS verdict
    FROM (SELECT item_name, count(*) AS n, sum(won)::BIGINT AS wins, wins / n AS p
          FROM played WHERE item_name IS NOT NULL GROUP BY item_name)
    LEFT JOIN designs USING (item_name)
),
profiles AS (
    SELECT p.*,
           (player_id IN (SELECT player_id FROM purchases))::INT AS is_payer,
           (SELECT count(*) FROM sessions s
            WHERE s.player_id = p.player_id AND day_since_install <= 3) AS early_sessions,
           (SELECT count(*) FROM played m
            WHERE m.player_id = p.player_id AND match_time < install_date + INTERVAL 96 HOUR)
               AS early_matches,
           (SELECT coalesce(sum(duration_min), 0) FROM sessions s
            WHERE s.player_id = p.player_id AND day_since_install <= 3) AS early_playmin,
           (SELECT round(coalesce(sum(usd_amount), 0), 2) FROM purchases b
            WHERE b.player_id = p.player_id) AS lifetime_usd,
           (SELECT coalesce(max(day_since_install), 0) FROM sessions s
            WHERE s.player_id = p.player_id) AS last_active_day
    FROM players p
)"""


def _cleaning_report_sql(
    table_name: str,
    label: str,
    time: str,
    nulled: str = "false",
    filled: str = "0",
    source: str = "",
) -> str:
    source = source or table_name
    return f"""
SELECT '{table_name}' AS table_name, (SELECT count(*) FROM {source}) AS raw_rows, count(*) AS clean_rows,
       count(*) FILTER ({label} <> {normalize_text(label)}) AS names_changed,
       count(*) - count({time}) AS null_times,
       count(*) FILTER ({nulled}) AS values_nulled,
       ({filled})::BIGINT AS values_filled
FROM (SELECT DISTINCT * FROM {source})
"""


_ITEM_NAMES = "(SELECT entry_name FROM ref_lists WHERE list_name = 'item')"
_FILLED_COUNT = "2 * count(*) - count(country) - count(acquisition_channel)"

CLEAN_TABLES = "UNION ALL".join(
    [
        _cleaning_report_sql(
            "game_players",
            "platform",
            parse_timestamp("install_date"),
            filled=_FILLED_COUNT,
        ),
        _cleaning_report_sql(
            "game_sessions", "''", _SESSION_TIME, nulled="duration_min < 0"
        ),
        _cleaning_report_sql(
            "game_matches", "item_equipped", parse_timestamp("match_time")
        ),
        _cleaning_report_sql("game_ledger", "''", parse_timestamp("txn_time")),
        _cleaning_report_sql(
            "game_purchases", "item_name", parse_timestamp("purchase_time")
        ),
        _cleaning_report_sql("items", "entry_name", time="1", source=_ITEM_NAMES),
    ]
)

CLEAN_SESSIONS = f"{GAME_CTES} SELECT * FROM sessions"

PLAYER_MIX = f"""{GAME_CTES}
SELECT dimension, label, count(*) AS players,
       100 * count(*) / (SELECT count(DISTINCT player_id) FROM game_players) AS share_pct,
       min(install_date)::DATE AS first_install, max(install_date)::DATE AS last_install
FROM (SELECT install_date, unnest(['all', 'platform', 'channel']) AS dimension,
             unnest(['all', platform, acquisition_channel]) AS label
      FROM players)
WHERE label IS NOT NULL
GROUP BY dimension, label
"""

DAILY_ACTIVE_PLAYERS = f"""{GAME_CTES}
SELECT *, row_number() OVER (ORDER BY dau DESC, date) = 1 AS is_peak, avg(dau) OVER () AS mean_dau
FROM active_days
"""

FLOW_BALANCE = f"""{GAME_CTES}
SELECT faucet AS faucet_coins, sink AS sink_coins, faucet + sink AS net_coins,
       100 * abs(sink) / nullif(faucet, 0) AS sink_recovery_pct,
       if(faucet + sink > 0, 'INFLATION', 'DEFLATION') AS verdict
FROM (SELECT coalesce(sum(faucet_coins), 0)::BIGINT AS faucet,
             coalesce(sum(sink_coins), 0)::BIGINT AS sink
      FROM coin_days)
"""

DAILY_FLOW = f"""{GAME_CTES}
SELECT date, faucet_coins AS source_coins, sink_coins, net_coins,
       (sum(net_coins) OVER (ORDER BY date))::BIGINT AS cum_net_coins,
       if(cum_net_coins > 0, 'Inflation', 'Deflation') AS direction
FROM coin_days
"""

WALLET_PRESSURE = f"""{GAME_CTES}
SELECT count(*) AS n_players, median(net::DOUBLE) AS median_net,
       100 * avg((net > 0)::INT) AS positive_pct
FROM (SELECT sum(amount) AS net FROM balances GROUP BY player_id)
"""

RUNNING_BALANCE = f"""{GAME_CTES}
SELECT txn_id, player_id, txn_time, amount, wallet_balance FROM balances
"""

TOP_WALLETS = f"""{GAME_CTES}
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, player_id))::INT AS position, player_id,
       count(*) AS n_txns, max(wallet_balance) AS peak_wallet, sum(amount)::BIGINT AS final_wallet
FROM balances GROUP BY player_id
QUALIFY position <= 8
"""

ITEM_BALANCE = f"""{GAME_CTES}
SELECT item_name, slot, is_premium, base_price_soft, design_power, n AS matches,
       100 * n / (SELECT count(*) FROM played) AS pick_rate_pct, 100 * p AS win_rate_pct,
       100 * low AS ci_low_pct, 100 * high AS ci_high_pct,
       if(p IN (0, 1), 0, {normal_tail("(p - 0.5) / sqrt(p * (1 - p) / n)")}) AS p_value,
       verdict
FROM item_tests
"""

PREMIUM_GAP = f"""{GAME_CTES}
SELECT count(*) FILTER (is_premium) AS premium_items,
       count(*) FILTER (NOT is_premium) AS free_items,
       avg(p) FILTER (is_premium) AS premium_win_rate,
       avg(p) FILTER (NOT is_premium) AS free_win_rate,
       premium_win_rate - free_win_rate AS gap,
       if(gap > 0.03 + 1e-12, 'PAY-TO-WIN risk', 'roughly fair') AS verdict
FROM item_tests
"""

ITEM_RANK = f"""{GAME_CTES},
rates AS (SELECT item_name AS item, count(*) AS n, sum(won) AS wins FROM played GROUP BY ALL)
SELECT item, n, 100 * wins / n AS win_pct,
       (SELECT 1 + count(*) FROM rates other WHERE other.wins * own.n > own.wins * other.n)::INT
           AS power_rank
FROM rates own
"""

ITEM_CONTROL_CHART = f"""{GAME_CTES}
SELECT item_name, date_trunc('week', match_time)::DATE AS week_start, count(*) AS matches,
       avg(won) AS win_rate,
       0.5 - 1.5 / sqrt(matches) AS lower_limit, 0.5 + 1.5 / sqrt(matches) AS upper_limit,
       CASE WHEN pow(2 * sum(won) - matches, 2) <= 9 * matches THEN 'in control'
            WHEN win_rate > 0.5 THEN 'high' ELSE 'low' END AS signal
FROM played WHERE item_name IS NOT NULL AND match_time IS NOT NULL
GROUP BY item_name, week_start
"""

RETENTION_CURVE = """
SELECT *, active_players / nullif(installs, 0) AS retention
FROM (SELECT day::INT AS day,
             (SELECT count(DISTINCT player_id) FROM game_sessions WHERE day_since_install = day)
                 AS active_players,
             (SELECT count(DISTINCT player_id) FROM game_players) AS installs
      FROM range(31) days(day))
"""

RETENTION_CHECKPOINTS = """
SELECT installs, d1 / nullif(installs, 0) AS d1_retention, d7 / nullif(installs, 0) AS d7_retention,
       d30 / nullif(installs, 0) AS d30_retention, 1 - d1_retention AS d1_drop
FROM (SELECT (SELECT count(DISTINCT player_id) FROM game_players) AS installs,
             count(DISTINCT player_id) FILTER (day_since_install = 1) AS d1,
             count(DISTINCT player_id) FILTER (day_since_install = 7) AS d7,
             count(DISTINCT player_id) FILTER (day_since_install = 30) AS d30
      FROM game_sessions)
"""

COHORT_RETENTION = f"""{GAME_CTES}
SELECT date_trunc('week', install_date)::DATE AS cohort_week, count(DISTINCT player_id) AS installs,
       count(DISTINCT player_id) FILTER (day_since_install = 1) / installs AS d1_retention,
       count(DISTINCT player_id) FILTER (day_since_install = 7) / installs AS d7_retention,
       count(DISTINCT player_id) FILTER (day_since_install = 30) / installs AS d30_retention
FROM players LEFT JOIN game_sessions USING (player_id)
WHERE install_date IS NOT NULL
GROUP BY cohort_week
"""

ACTIVE_DAY_SETS = """
SELECT player_id, list_sort(list(DISTINCT day_since_install)) AS active_days,
       count(DISTINCT day_since_install)::INT AS n_active_days,
       bool_or(day_since_install = 1) AS active_d1, bool_or(day_since_install = 7) AS active_d7,
       bool_or(day_since_install = 30) AS active_d30
FROM game_sessions WHERE day_since_install IS NOT NULL
GROUP BY player_id
"""

CHURN_SURVIVAL = f"""{GAME_CTES},
lifetimes AS (
    SELECT max(day_since_install) AS day,
           max(max(session_time::DATE)) OVER () - max(session_time::DATE) > 14 AS gone
    FROM sessions WHERE day_since_install >= 0 AND session_time IS NOT NULL GROUP BY player_id
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY day) AS survival
FROM (SELECT day, (sum(count(*)) OVER (ORDER BY day DESC))::BIGINT AS at_risk,
             count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
      FROM lifetimes GROUP BY day)
"""

FUNNEL = """
SELECT *, 100 * players / nullif(first(players) OVER (ORDER BY stage_order), 0) AS pct_of_installs
FROM (SELECT 1 AS stage_order, 'Installed' AS stage, count(DISTINCT player_id) AS players
      FROM game_players
      UNION ALL SELECT 2, 'Played a match', count(DISTINCT player_id) FROM game_matches
      UNION ALL SELECT 3, 'Returned D1', count(DISTINCT player_id) FROM game_sessions
                WHERE day_since_install = 1
      UNION ALL SELECT 4, 'Ever paid', count(DISTINCT player_id) FROM game_purchases)
"""

MONETIZATION = f"""{GAME_CTES}
SELECT *, revenue_usd / nullif(installs, 0) AS arpu, revenue_usd / nullif(payers, 0) AS arppu
FROM (SELECT (SELECT count(*) FROM players) AS installs, count(DISTINCT player_id) AS payers,
             (SELECT 100 * avg(is_payer) FROM profiles) AS payer_rate_pct,
             coalesce(sum(usd_amount), 0) AS revenue_usd
      FROM purchases)
"""

SPENDER_COMPARISON = f"""{GAME_CTES}
SELECT if(is_payer = 1, 'spender', 'non-spender') AS player_group, count(*) AS players,
       avg(early_sessions) AS avg_early_sessions, avg(early_playmin) AS avg_early_playmin,
       avg(early_matches) AS avg_early_matches
FROM profiles GROUP BY player_group
"""

ONE_HOT_FEATURES = f"""{GAME_CTES},
labels AS (
    SELECT player_id, unnest(['platform', 'acquisition_channel']) AS name,
           unnest([platform, acquisition_channel]) AS label
    FROM players
),
levels AS (
    SELECT name, unnest(list_sort(list(DISTINCT label))[2:]) AS level
    FROM labels WHERE label IS NOT NULL GROUP BY name
)
SELECT player_id, name || '_' || level AS feature, (label IS NOT DISTINCT FROM level)::INT AS value
FROM labels JOIN levels USING (name)
"""

PAYER_RULE_EVALUATION = f"""{GAME_CTES}
SELECT count(*) AS n_players, avg(is_payer) AS base_rate,
       count(*) FILTER (early_sessions >= 5 AND is_payer = 1) AS true_pos,
       count(*) FILTER (early_sessions >= 5 AND is_payer = 0) AS false_pos,
       count(*) FILTER (early_sessions < 5 AND is_payer = 0) AS true_neg,
       count(*) FILTER (early_sessions < 5 AND is_payer = 1) AS false_neg,
       (true_pos + true_neg) / nullif(n_players, 0) AS accuracy,
       (avg(mid_rank) FILTER (is_payer = 1) - (true_pos + false_neg + 1) / 2)
           / nullif(true_neg + false_pos, 0) AS auc
FROM (SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
      FROM profiles WINDOW scores AS (ORDER BY early_sessions))
"""

DIM_PLAYER = f"{GAME_CTES} SELECT * FROM profiles"

FACT_DAILY = f"""{GAME_CTES},
aligned AS (
    SELECT date, coalesce(faucet_coins, 0) AS faucet_coins, coalesce(sink_coins, 0) AS sink_coins,
           coalesce(dau, 0) AS dau, coalesce(matches, 0) AS matches,
           coalesce(revenue_usd, 0) AS revenue_usd
    FROM coin_days
    FULL JOIN active_days USING (date)
    FULL JOIN (SELECT match_time::DATE AS date, count(*) AS matches FROM played GROUP BY date)
        USING (date)
    FULL JOIN (SELECT purchase_time::DATE AS date, sum(usd_amount) AS revenue_usd
               FROM purchases WHERE usd_amount IS NOT NULL GROUP BY date) USING (date)
    WHERE date IS NOT NULL
)
SELECT *, faucet_coins + sink_coins AS net_coins,
       (sum(faucet_coins + sink_coins) OVER (ORDER BY date))::BIGINT AS cum_net_coins,
       -100 * sink_coins / nullif(faucet_coins, 0) AS sink_recovery_pct
FROM aligned
"""

DIM_DATE = f"""
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       dayname(date) AS weekday, weekofyear(date)::INT AS week
FROM ({FACT_DAILY})
"""

_PLAYER_MEASURES = """
100 * avg(is_payer) AS payer_rate_pct,
100 * avg((last_active_day >= 1)::INT) AS d1_pct,
100 * avg((last_active_day >= 7)::INT) AS d7_pct"""

KPI_CARDS = f"""{GAME_CTES}
SELECT {_PLAYER_MEASURES},
       (SELECT avg(sink_recovery_pct) FROM coin_days) AS sink_recovery_pct,
       (SELECT coalesce(sum(usd_amount), 0) FROM purchases WHERE purchase_time IS NOT NULL)
           AS total_revenue,
       (SELECT count(*) FROM item_tests WHERE verdict = 'OVERPOWERED') AS overpowered_items
FROM profiles
"""

KPI_SLICES = f"""{GAME_CTES}
SELECT slice_by, if(slice_by IN ('platform', 'both'), platform, NULL) AS platform,
       if(slice_by IN ('channel', 'both'), acquisition_channel, NULL) AS acquisition_channel,
       count(*) AS players, {_PLAYER_MEASURES}
FROM (SELECT *, unnest(['all', 'channel'] || if(platform IS NULL, [], ['platform', 'both']))
                    AS slice_by
      FROM profiles)
GROUP BY 1, 2, 3
"""

AB_TEST_DESIGN = f"""{GAME_CTES},
per_player AS (
    SELECT player_id, 'net_coins' AS metric, sum(amount)::DOUBLE AS value
    FROM entries WHERE txn_time IS NOT NULL GROUP BY player_id
    UNION SELECT player_id, 'd1_retained', 1 FROM sessions WHERE day_since_install = 1
    UNION SELECT player_id, 'd7_retained', 1 FROM sessions WHERE day_since_install = 7
    UNION SELECT player_id, 'is_payer', 1 FROM purchases
    UNION SELECT player_id, 'revenue_usd', sum(usd_amount) FROM purchases GROUP BY player_id
),
roles (metric, role) AS (
    VALUES ('net_coins', 'target'), ('d1_retained', 'target'), ('d7_retained', 'guardrail'),
           ('is_payer', 'guardrail'), ('revenue_usd', 'guardrail')
),
filled AS (
    SELECT metric, coalesce(value, 0) AS value
    FROM (SELECT player_id, metric FROM players, roles)
    LEFT JOIN per_player USING (player_id, metric)
)
SELECT metric, role, count(value) AS n_players, avg(value) AS baseline,
       stddev_samp(value) AS std_dev,
       2 * pow(2.801585218 * std_dev / nullif(0.05 * baseline, 0), 2) AS players_per_arm,
       2 * 2.801585218 * std_dev / sqrt(n_players) AS detectable_change
FROM roles LEFT JOIN filled USING (metric)
GROUP BY metric, role
"""

ITEM_SKILL_EFFECT = f"""{GAME_CTES},
rated AS (
    SELECT item_name, won,
           5 * (coalesce(sum(won) OVER earlier, 0) + 1) // (count(*) OVER earlier + 2) AS stratum
    FROM played WHERE match_time IS NOT NULL
    WINDOW earlier AS (PARTITION BY player_id ORDER BY match_time, match_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
fourfold AS (
    SELECT item_name, sum(won) AS a, sum(1 - won) AS b,
           sum(sum(won)) OVER alike - a AS c, sum(sum(1 - won)) OVER alike - b AS d,
           sum(count(*)) OVER alike AS n
    FROM rated WHERE item_name IS NOT NULL GROUP BY item_name, stratum
    WINDOW alike AS (PARTITION BY stratum)
)
SELECT item_name, sum(a + b)::BIGINT AS matches, sum(a) / matches AS win_rate,
       sum((a + b) * (a + c) / n) / matches AS expected_win_rate,
       win_rate - expected_win_rate AS skill_adjusted_edge,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM fourfold GROUP BY item_name
"""

_VISITS_CTES = f"""{GAME_CTES},
visits AS (
    SELECT DISTINCT player_id, session_time::DATE AS date FROM sessions WHERE date IS NOT NULL
)"""

ACTIVE_PLAYERS = f"""{_VISITS_CTES}
SELECT grain, date_trunc(grain, date)::DATE AS period_start,
       count(DISTINCT player_id) AS active_players
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM visits)
GROUP BY ALL
"""

STICKINESS = f"""{_VISITS_CTES}
SELECT days.date, dau, count(DISTINCT player_id) FILTER (visits.date > days.date - 7) AS wau,
       count(DISTINCT player_id) AS mau, 100 * dau / mau AS stickiness_pct
FROM active_days AS days JOIN visits ON visits.date BETWEEN days.date - 27 AND days.date
GROUP BY days.date, dau
"""

WEEKLY_PLAYER_FLOWS = f"""{_VISITS_CTES},
weeks AS (
    SELECT week, week - lag(week) OVER own AS since, lead(week) OVER own - week AS until
    FROM (SELECT DISTINCT player_id, date_trunc('week', date)::DATE AS week FROM visits)
    WINDOW own AS (PARTITION BY player_id ORDER BY week)
)
SELECT week, count(*) FILTER (kind <> 'lapsed') AS active_players,
       count(*) FILTER (kind = 'new') AS new_players,
       count(*) FILTER (kind = 'retained') AS retained_players,
       count(*) FILTER (kind = 'returned') AS returned_players,
       count(*) FILTER (kind = 'lapsed') AS lapsed_players
FROM (SELECT week, if(since IS NULL, 'new', if(since = 7, 'retained', 'returned')) AS kind
      FROM weeks
      UNION ALL
      SELECT week + 7, 'lapsed' FROM weeks
      WHERE until IS DISTINCT FROM 7 AND week < (SELECT max(week) FROM weeks))
GROUP BY week
"""

WALLET_PERCENTILES = f"""{GAME_CTES}
SELECT unnest([1, 10, 25, 50, 75, 90, 99]) AS percent, count(*) AS n_players,
       unnest(quantile_cont(net, [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99])) AS net_coins
FROM (SELECT sum(amount)::DOUBLE AS net FROM entries WHERE txn_time IS NOT NULL GROUP BY player_id)
"""

TRANSACTION_RHYTHM = f"""{GAME_CTES}
SELECT txn_id, player_id, txn_time, amount,
       if(count(*) OVER recent = 20, stddev_samp(amount) OVER recent, NULL) AS amount_std,
       date_diff('second', txn_time, lead(txn_time, 20) OVER recent) AS seconds_for_next
FROM entries WHERE txn_time IS NOT NULL
WINDOW recent AS (PARTITION BY player_id ORDER BY txn_time, txn_id ROWS 19 PRECEDING)
"""

INFLATION_DRIVERS = f"""{GAME_CTES},
aged AS (
    SELECT flow, txn_type, amount,
           floor(date_diff('second', install_date, txn_time) / 86400)::HUGEINT AS a,
           if(a IS NULL, NULL, txn_time::DATE - DATE '1970-01-01')::HUGEINT AS d,
           if(a IS NULL, NULL, abs(amount)) AS y
    FROM entries LEFT JOIN players USING (player_id) WHERE txn_time IS NOT NULL
),
moments AS (
    SELECT flow, txn_type, count(*) AS n_txns, sum(amount)::BIGINT AS coins, count(a) AS n,
           n * sum(a * a) - sum(a) * sum(a) AS aa, n * sum(d * d) - sum(d) * sum(d) AS dd,
           n * sum(a * d) - sum(a) * sum(d) AS ad, nullif(aa * dd - ad * ad, 0) AS determinant,
           (n * sum(a * y) - sum(a) * sum(y))::DOUBLE AS ay,
           (n * sum(d * y) - sum(d) * sum(y))::DOUBLE AS dy
    FROM aged GROUP BY flow, txn_type
)
SELECT flow, txn_type, n_txns, coins,
       100 * (coins / nullif(sum(coins) OVER (PARTITION BY flow), 0)) AS share_pct,
       -100 * sum(coins) OVER () / nullif(coins, 0) AS change_to_balance_pct,
       (ay * dd - dy * ad) / determinant AS age_creep,
       (dy * aa - ay * ad) / determinant AS calendar_creep
FROM moments
"""
