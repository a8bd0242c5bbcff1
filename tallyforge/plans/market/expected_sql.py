"""DuckDB reference queries over the raw market tables, giving exact results to check Spark jobs."""

from tallyforge.plans.sql_parts import (
    correlation,
    regression_aggregates,
    normal_tail,
    t_tail,
)

_MARKET_CTES = """
WITH gauges AS (
    SELECT market_id, date_trunc('month', try_cast(quote_date AS DATE))::DATE AS month,
           count(close_value) AS n_days, avg(close_value) AS gauge
    FROM market_quotes WHERE series_name = 'gauge' GROUP BY ALL
),
gold AS (
    SELECT market_id, try_cast(quote_date || '-01' AS DATE) AS month, close_value AS gold_price
    FROM market_quotes WHERE series_name = 'gold'
),
panel AS (
    SELECT *
    FROM (SELECT market_id, index_date::DATE AS month, price, nullif(dividend, 0) AS dividend,
                 nullif(earnings, 0) AS earnings, nullif(cpi, 0) AS cpi,
                 nullif(long_rate, 0) AS rate_10y, nullif(real_price, 0) AS real_price,
                 nullif(real_dividend, 0) AS real_dividend,
                 nullif(real_earnings, 0) AS real_earnings, nullif(pe10, 0) AS cape
          FROM market_index)
    LEFT JOIN gauges USING (market_id, month)
    LEFT JOIN gold USING (market_id, month)
),
moves AS (
    SELECT *, price / nullif(lag(price) OVER series, 0) - 1 AS return_m,
           real_price / lag(real_price) OVER series - 1 AS real_return_m,
           gold_price / nullif(lag(gold_price) OVER series, 0) - 1 AS gold_return_m,
           rate_10y - lag(rate_10y) OVER series AS rate_change,
           real_price / max(real_price) OVER series - 1 AS drawdown
    FROM panel WINDOW series AS (PARTITION BY market_id ORDER BY month)
),
measured AS (
    SELECT *, if(count(return_m) OVER recent = 12,
                 sqrt(12) * stddev_samp(return_m) OVER recent, NULL) AS volatility_12m,
           year(month)::INT AS year, (year(month) // 10 * 10) || 's' AS decade
    FROM moves WINDOW recent AS (PARTITION BY market_id ORDER BY month ROWS 11 PRECEDING)
),
observations AS (
    SELECT market_id, month, cape, real_price,
           lead(real_price, 120) OVER series AS future_real_price,
           pow(future_real_price / real_price, 0.1) - 1 AS forward_return,
           row_number() OVER series AS t
    FROM panel WHERE cape IS NOT NULL AND real_price IS NOT NULL
    WINDOW series AS (PARTITION BY market_id ORDER BY month)
    QUALIFY future_real_price IS NOT NULL
)"""

_REGRESSION_CTES = f"""{_MARKET_CTES},
fits AS (
    SELECT market_id, {regression_aggregates("forward_return", "cape")},
           min(cape) AS lo, max(cape) AS hi, avg(cape) AS mean_cape,
           avg(forward_return) AS mean_return
    FROM observations GROUP BY market_id HAVING count(*) >= 3 AND lo < hi
)"""

MONTHLY_PANEL = f"{_MARKET_CTES} SELECT * EXCLUDE (n_days) FROM panel"

GAUGE_MONTHLY = f"""{_MARKET_CTES}
SELECT market_id, month, coalesce(n_days, 0) AS n_days, gauge
FROM (SELECT market_id,
             unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
      FROM gauges GROUP BY market_id)
LEFT JOIN gauges USING (market_id, month)
"""

RETURNS_VOLATILITY = f"""{_MARKET_CTES}
SELECT market_id, month, return_m, real_return_m, gold_return_m, volatility_12m FROM measured
"""

WORST_DRAWDOWN = f"""{_MARKET_CTES}
SELECT market_id, min(drawdown) AS worst_drawdown,
       first(month ORDER BY drawdown, month) AS trough_month,
       arg_max(drawdown, month) AS latest_drawdown, max(month) AS latest_month
FROM moves WHERE real_price IS NOT NULL GROUP BY market_id
"""

SNAPSHOT = f"""{_MARKET_CTES}
SELECT market_id, max(month) AS last_month, arg_max(real_price, month) AS real_price,
       max(month) FILTER (real_price IS NOT NULL) AS real_price_month,
       arg_max(volatility_12m, month) AS volatility_12m, arg_max(drawdown, month) AS drawdown
FROM measured GROUP BY market_id
"""

REAL_GROWTH = f"""{_MARKET_CTES}
SELECT market_id, arg_min(real_price, month) AS first_real, arg_max(real_price, month) AS last_real,
       pow(last_real / first_real, 365.25 / nullif(max(month) - min(month), 0)) - 1 AS growth,
       pow(last_real / first_real, 365.25 / nullif(max(priced) - min(priced), 0)) - 1
           AS growth_valid_span
FROM (SELECT *, if(real_price IS NULL, NULL, month) AS priced FROM panel) GROUP BY market_id
"""

TOTAL_RETURN = f"""{_MARKET_CTES},
steps AS (
    SELECT market_id, month,
           coalesce((real_price + coalesce(real_dividend, 0) / 12)
                    / lag(real_price) OVER (PARTITION BY market_id ORDER BY month), 1) AS step
    FROM panel WHERE real_price IS NOT NULL
)
SELECT *, total_return_index
          / max(total_return_index) OVER (PARTITION BY market_id ORDER BY month) - 1 AS drawdown
FROM (SELECT market_id, month,
             product(step) OVER (PARTITION BY market_id ORDER BY month) AS total_return_index
      FROM steps)
"""

REGIME = f"""{_MARKET_CTES},
readings AS (
    SELECT *, arg_max(value, month) OVER (PARTITION BY market_id, measure) AS latest
    FROM (SELECT market_id, month, unnest(['cape', 'gauge']) AS measure,
                 unnest([cape, gauge]) AS value
          FROM panel)
    WHERE value IS NOT NULL
)
SELECT market_id, measure, count(*) AS n_months, avg(value) AS mean_value,
       max(month) AS latest_month, max(latest) AS latest_value,
       100 * count(*) FILTER (latest - value > 1e-9) / n_months AS percentile,
       CASE WHEN measure = 'cape' THEN NULL WHEN percentile < 50 THEN 'calm'
            ELSE 'elevated' END AS regime
FROM readings GROUP BY market_id, measure
"""

ANNUAL_RETURNS = f"""{_MARKET_CTES},
closes AS (
    SELECT market_id, year, arg_max(price, month) AS year_close,
           lag(year_close) OVER (PARTITION BY market_id ORDER BY year) AS prev_close
    FROM measured GROUP BY market_id, year
)
SELECT *, 100 * (year_close / prev_close - 1) AS pct_return,
       (row_number() OVER (PARTITION BY market_id ORDER BY pct_return DESC, year))::INT AS position,
       position <= 5 AS is_best, position + 5 > count(*) OVER (PARTITION BY market_id) AS is_worst
FROM closes WHERE year >= 1928 AND year_close IS NOT NULL AND prev_close <> 0
"""

RETURN_HISTOGRAM = f"""{_MARKET_CTES},
percents AS (
    SELECT market_id, 100 * return_m AS pct, min(pct) OVER (PARTITION BY market_id) AS lo,
           max(pct) OVER (PARTITION BY market_id) AS hi
    FROM moves WHERE return_m IS NOT NULL
),
counts AS (
    SELECT market_id, if(lo = hi, 30, least(floor((pct - lo) * 60 / (hi - lo)), 59))::INT AS bin,
           count(*) AS n
    FROM percents GROUP BY ALL
)
SELECT market_id, bin, low + bin * width / 60 AS bin_low, low + (bin + 1) * width / 60 AS bin_high,
       coalesce(n, 0) AS n_months
FROM (SELECT market_id, unnest(range(60))::INT AS bin, if(lo = hi, lo - 0.5, lo) AS low,
             if(lo = hi, 1, hi - lo) AS width
      FROM (SELECT DISTINCT market_id, lo, hi FROM percents))
LEFT JOIN counts USING (market_id, bin)
"""

FORWARD_RETURNS = f"{_MARKET_CTES} SELECT * EXCLUDE (t) FROM observations"

VALUATION_REGRESSION = f"""{_MARKET_CTES},
fits AS (
    SELECT market_id, method, min(month) AS first_month, max(month) AS last_month,
           {regression_aggregates("forward_return", "cape")}
    FROM (SELECT *, 'all_months' AS method FROM observations
          UNION ALL SELECT *, 'non_overlapping' FROM observations WHERE t % 120 = 1)
    GROUP BY market_id, method
)
SELECT market_id, method, n, first_month, last_month, if(n < 3, NULL, intercept) AS intercept,
       if(n < 3, NULL, slope) AS slope, if(n < 3, NULL, r_squared) AS r_squared, slope_se,
       {t_tail("slope / nullif(slope_se, 0)", "n - 2")} AS p_value
FROM fits
"""

VALUATION_NEWEY_WEST = f"""{_REGRESSION_CTES},
scores AS (
    SELECT market_id, t, cape - mean_cape AS d,
           d * (forward_return - intercept - slope * cape) AS g
    FROM observations JOIN fits USING (market_id)
),
errors AS (
    SELECT a.market_id,
           sqrt(sum((1 - abs(a.t - b.t) / 121) * a.g * b.g))
               / sum(a.d * a.d) FILTER (a.t = b.t) AS robust_se
    FROM scores a JOIN scores b ON a.market_id = b.market_id AND abs(a.t - b.t) <= 120
    GROUP BY a.market_id
)
SELECT *, {normal_tail("z")} AS p_value
FROM (SELECT market_id, n, slope, robust_se AS slope_se, slope / nullif(robust_se, 0) AS z
      FROM fits JOIN errors USING (market_id))
"""

VALUATION_ACROSS_MARKETS = f"""{_MARKET_CTES},
own_fits AS ({VALUATION_NEWEY_WEST}),
centred AS (
    SELECT market_id, cape - avg(cape) OVER market AS d,
           forward_return - avg(forward_return) OVER market AS e
    FROM observations SEMI JOIN own_fits USING (market_id)
    WINDOW market AS (PARTITION BY market_id)
),
residuals AS (
    SELECT *, sum(d * e) OVER () / sum(d * d) OVER () AS common, e - common * d AS residual
    FROM centred
),
pooled AS (
    SELECT count(DISTINCT market_id) AS n_markets, count(*) AS n_observations,
           (SELECT count(*) FROM own_fits WHERE slope < 0) AS negative_markets,
           (SELECT count(*) FROM own_fits WHERE slope < 0 AND p_value < 0.05)
               AS significant_markets,
           max(common) AS pooled_slope,
           1 - sum(residual * residual) / nullif(sum(e * e), 0) AS within_r_squared,
           (SELECT sqrt(sum(score * score) * count(*) / nullif(count(*) - 1, 0))
            FROM (SELECT sum(d * residual) AS score FROM residuals GROUP BY market_id))
               / sum(d * d) AS slope_se
    FROM residuals
)
SELECT *, {t_tail("pooled_slope / nullif(slope_se, 0)", "n_markets - 1")} AS p_value FROM pooled
"""

DRAWDOWN_PERIODS = f"""{_MARKET_CTES},
priced AS (
    SELECT *, count(*) FILTER (drawdown = 0) OVER (PARTITION BY market_id ORDER BY month) AS spell
    FROM moves WHERE real_price IS NOT NULL
),
spells AS (
    SELECT market_id, min(month) AS peak_month, max(month) AS last_month,
           first(month ORDER BY real_price, month) AS trough_month,
           min(real_price) / max(real_price) - 1 AS depth,
           lead(min(month)) OVER (PARTITION BY market_id ORDER BY spell) AS recovery_month
    FROM priced GROUP BY market_id, spell
)
SELECT market_id, peak_month, trough_month, recovery_month, depth,
       date_diff('month', peak_month, coalesce(recovery_month, last_month))::INT AS duration_months
FROM spells WHERE last_month > peak_month
"""

VALUATION_BACKTEST = f"""{_MARKET_CTES},
forecasts AS (
    SELECT now.market_id, now.forward_return AS actual, avg(past.forward_return) AS baseline,
           regr_intercept(past.forward_return, past.cape)
               + regr_slope(past.forward_return, past.cape) * now.cape AS model
    FROM observations now
    JOIN observations past ON past.market_id = now.market_id AND past.t <= now.t - 120
    WHERE now.t >= 240
    GROUP BY now.market_id, now.t, now.cape, now.forward_return
    HAVING min(past.cape) < max(past.cape)
)
SELECT market_id, count(*) AS n_forecasts, sqrt(avg(pow(model - actual, 2))) AS model_rmse,
       sqrt(avg(pow(baseline - actual, 2))) AS baseline_rmse,
       1 - pow(model_rmse / nullif(baseline_rmse, 0), 2) AS oos_r_squared
FROM forecasts GROUP BY market_id
"""

VALUATION_TREND_LINE = f"""{_REGRESSION_CTES}
SELECT market_id, point::INT AS point, lo + point * (hi - lo) / 99 AS cape,
       intercept + slope * cape AS predicted_return
FROM (SELECT *, unnest(range(100)) AS point FROM fits)
"""

FORWARD_ESTIMATE = f"""{_REGRESSION_CTES}
SELECT market_id, latest_month, latest_cape, intercept + slope * latest_cape AS predicted_return,
       mean_return, latest_cape NOT BETWEEN lo AND hi AS out_of_range
FROM fits
JOIN (SELECT market_id, max(month) AS latest_month, arg_max(cape, month) AS latest_cape
      FROM panel WHERE cape IS NOT NULL GROUP BY market_id) USING (market_id)
"""

CROSS_ASSET_CORRELATION = f"""{_MARKET_CTES},
assets AS (
    SELECT market_id, month, unnest(['stocks', 'gold', 'rates']) AS asset,
           unnest([return_m, gold_return_m, rate_change]) AS value
    FROM moves WHERE year(month) >= 1990 AND return_m + gold_return_m + rate_change IS NOT NULL
)
SELECT market_id, a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_months,
       {correlation("a.value", "b.value")} AS correlation
FROM assets a JOIN assets b USING (market_id, month) GROUP BY ALL
"""

RETURN_GAUGE_TREND = f"""{_MARKET_CTES}
SELECT market_id, n AS n_months, r, intercept, slope
FROM (SELECT market_id, {regression_aggregates("return_m", "gauge")}
      FROM moves WHERE return_m IS NOT NULL AND gauge IS NOT NULL GROUP BY market_id)
"""

FACT_MONTHLY = f"""{_MARKET_CTES}
SELECT market_id, month, price AS nominal_price, real_price, cape, gauge, gold_price, rate_10y,
       return_m, real_return_m, volatility_12m, drawdown, year, decade
FROM measured
"""


def _round_half_even(column: str, digits: int) -> str:
    return f"round_even(round({column} * 1e{digits}, 6), 0) / 1e{digits}"


DIM_YEAR = f"""{_MARKET_CTES}
SELECT market_id, year, avg({_round_half_even("cape", 2)}) AS avg_cape,
       avg({_round_half_even("gauge", 2)}) AS avg_gauge,
       arg_max({_round_half_even("real_price", 2)}, month) AS year_end_real,
       avg({_round_half_even("volatility_12m", 4)}) AS avg_vol
FROM measured GROUP BY market_id, year
"""

DIM_SECTOR = """
SELECT category AS sector, count(DISTINCT entry_id) AS company_count,
       100 * company_count / sum(company_count) OVER () AS weight_pct
FROM ref_lists WHERE list_name = 'constituent' AND category IS NOT NULL GROUP BY category
"""

KPI_BY_DECADE = f"""{_MARKET_CTES}
SELECT market_id, slice AS decade, max(month) AS last_month,
       first(cape ORDER BY month DESC) AS current_cape,
       100 * min(drawdown) AS worst_drawdown_pct, 100 * avg(volatility_12m) AS avg_volatility_pct
FROM (SELECT *, unnest([decade, 'all']) AS slice FROM measured) GROUP BY market_id, slice
"""

# Simulate each portfolio's holdings month by month with a recursive CTE.
PORTFOLIO_BACKTEST = f"""{_MARKET_CTES.replace("WITH", "WITH RECURSIVE", 1)},
prices AS MATERIALIZED (
    SELECT market_id, month, real_price AS stock, gold_price / cpi AS metal,
           row_number() OVER (PARTITION BY market_id ORDER BY month) AS t
    FROM panel WHERE real_price > 0 AND cpi > 0 AND gold_price > 0
),
held AS (
    SELECT market_id, gold_pct, rebalancing, t, month, (1 - gold_pct / 100) / stock AS shares,
           gold_pct / 100 / metal AS ounces, 1::DOUBLE AS worth, 1::DOUBLE AS level
    FROM (SELECT *, unnest(['never', 'yearly']) AS rebalancing
          FROM (SELECT *, unnest([0, 25, 50]) AS gold_pct FROM prices WHERE t = 1))
    UNION ALL
    SELECT market_id, gold_pct, rebalancing, t, month,
           if(resets, 0, shares) + if(resets, earned + 1, 1) * (1 - gold_pct / 100) / stock,
           if(resets, 0, ounces) + if(resets, earned + 1, 1) * gold_pct / 100 / metal,
           earned + 1, level * earned / worth
    FROM (SELECT prices.*, gold_pct, rebalancing, shares, ounces, worth, level,
                 shares * stock + ounces * metal AS earned,
                 rebalancing = 'yearly' AND year(prices.month) > year(held.month) AS resets
          FROM held JOIN prices ON prices.market_id = held.market_id AND prices.t = held.t + 1)
)
SELECT market_id, gold_pct, rebalancing, count(*) AS n_months, arg_max(worth, t) AS final_value,
       pow(arg_max(level, t), 365.25 / (max(month) - min(month))) - 1 AS annual_return,
       min(level / peak) - 1 AS worst_drawdown
FROM (SELECT *, max(level) OVER (PARTITION BY market_id, gold_pct, rebalancing ORDER BY t) AS peak
      FROM held)
GROUP BY ALL HAVING count(*) > 1
"""
