"""DuckDB reference queries over the raw field-sales tables, used to verify the Spark results."""

from tallyforge.plans.sql_parts import (
    regression_aggregates,
    parse_timestamp,
    strip_whitespace,
    t_tail,
    normalize_text,
)

_CALL_DATE = (
    parse_timestamp("call_date", "iso_date", "us_date", "named_month") + "::DATE"
)

_SALES_CTES = f"""
WITH regions AS (
    SELECT DISTINCT entry_id AS region_id, {normalize_text("entry_name")} AS region
    FROM ref_lists WHERE list_name = 'region'
),
products AS (
    SELECT DISTINCT entry_id AS product_id, {normalize_text("entry_name")} AS product
    FROM ref_lists WHERE list_name = 'product'
),
dated_calls AS (SELECT DISTINCT * REPLACE ({_CALL_DATE} AS call_date) FROM crm_calls),
valid_calls AS (
    SELECT *, date_trunc('month', call_date)::DATE AS call_month,
           {strip_whitespace("call_type")} AS channel,
           if(duration_min BETWEEN 0 AND 120, duration_min, NULL) AS usable_min
    FROM dated_calls WHERE call_date IS NULL OR year(call_date) = 2024
),
valid_scripts AS (
    SELECT DISTINCT * REPLACE (script_month::DATE AS script_month)
    FROM crm_prescriptions WHERE script_count BETWEEN 0 AND 150
),
named_scripts AS (
    SELECT * FROM valid_scripts
    LEFT JOIN crm_hcps USING (hcp_id)
    LEFT JOIN regions USING (region_id)
    LEFT JOIN products USING (product_id)
),
doctors AS (
    SELECT h.*, region,
           if(potential_score <= 100, potential_score,
              (SELECT median(potential_score) FROM crm_hcps WHERE potential_score <= 100)
           ) AS potential_filled,
           (SELECT count(*) FROM valid_calls c WHERE c.hcp_id = h.hcp_id) AS n_calls,
           (SELECT coalesce(sum(script_count), 0)::BIGINT FROM valid_scripts s
            WHERE s.hcp_id = h.hcp_id) AS total_scripts
    FROM crm_hcps h LEFT JOIN regions USING (region_id)
),
activity AS (
    SELECT *, if(n_calls > 0, total_scripts / n_calls, 0) AS scripts_per_call FROM doctors
),
primary_reps AS (
    SELECT hcp_id, rep_id, count(*) AS rep_calls,
           (sum(count(*)) OVER (PARTITION BY hcp_id))::BIGINT AS n_calls,
           count(*) OVER (PARTITION BY hcp_id) AS n_reps
    FROM valid_calls GROUP BY hcp_id, rep_id
    QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY count(*) DESC, rep_id) = 1
),
performance AS (
    SELECT rep_id, rep_name, region, tenure_years,
           coalesce(sum(written), 0)::BIGINT AS scripts,
           coalesce(sum(received), 0)::BIGINT AS calls,
           count(*) AS hcps_covered
    FROM primary_reps
    JOIN crm_reps USING (rep_id)
    LEFT JOIN regions USING (region_id)
    LEFT JOIN (SELECT hcp_id, total_scripts AS written, n_calls AS received FROM doctors)
        USING (hcp_id)
    GROUP BY ALL
)"""

CLEAN_CALLS = f"""{_SALES_CTES}
SELECT call_id, rep_id, hcp_id, call_date, call_month, channel AS call_type,
       coalesce(usable_min,
                if(channel IS NULL, NULL, median(usable_min) OVER (PARTITION BY channel))
       ) AS duration_min
FROM valid_calls
"""

CLEANING_REPORT = f"""{_SALES_CTES}
SELECT 'duplicate_calls' AS rule, count(*) - count(DISTINCT call_id) AS n_rows FROM crm_calls
UNION ALL SELECT 'duplicate_scripts', count(*) - count(DISTINCT script_id) FROM crm_prescriptions
UNION ALL SELECT 'calls_out_of_period', count(*) FROM dated_calls WHERE year(call_date) <> 2024
UNION ALL SELECT 'durations_nulled', count(duration_min) - count(usable_min) FROM valid_calls
UNION ALL SELECT 'potentials_nulled', count(*) FROM crm_hcps WHERE potential_score > 100
UNION ALL SELECT 'potentials_filled', count(*) FROM crm_hcps
          WHERE potential_score > 100 OR potential_score IS NULL
UNION ALL SELECT 'scripts_out_of_range', count(DISTINCT script_id) FROM crm_prescriptions
          WHERE script_count NOT BETWEEN 0 AND 150
UNION ALL SELECT 'emails_missing', count(*) FROM crm_reps
          WHERE coalesce({strip_whitespace("email")}, '') = ''
UNION ALL SELECT 'calls_kept', count(*) FROM valid_calls
UNION ALL SELECT 'scripts_kept', count(*) FROM valid_scripts
"""

DOCTOR_ACTIVITY = f"""{_SALES_CTES}
SELECT hcp_id, specialty, region, decile, potential_filled, n_calls, total_scripts, scripts_per_call
FROM activity
"""

VOLUME_LEADERS = f"""{_SALES_CTES}
SELECT dimension, label, sum(script_count)::BIGINT AS scripts,
       (row_number() OVER (PARTITION BY dimension ORDER BY scripts DESC, label))::INT AS position
FROM (SELECT 'product' AS dimension, product AS label, script_count FROM named_scripts
      UNION ALL SELECT 'region', region, script_count FROM named_scripts)
WHERE label IS NOT NULL
GROUP BY dimension, label
"""

CALL_ACTIVITY = f"""{_SALES_CTES}
SELECT dimension, label, count(*) AS n_calls,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct
FROM (SELECT 'channel' AS dimension, channel AS label FROM valid_calls
      UNION ALL SELECT 'month', strftime(call_date, '%Y-%m') FROM valid_calls)
WHERE label IS NOT NULL
GROUP BY dimension, label
"""

SCRIPT_HISTOGRAM = f"""{_SALES_CTES},
extent AS (SELECT min(total_scripts) AS lo, max(total_scripts) AS hi FROM doctors),
binned AS (
    SELECT if(lo = hi, 20, least((total_scripts - lo) * 40 // (hi - lo), 39)) AS slot
    FROM (SELECT total_scripts, min(total_scripts) OVER () AS lo, max(total_scripts) OVER () AS hi
          FROM doctors)
)
SELECT bin::INT AS bin, low + bin * width / 40 AS bin_low, low + (bin + 1) * width / 40 AS bin_high,
       (SELECT count(*) FROM binned WHERE slot = bin) AS n_doctors
FROM (SELECT unnest(range(40)) AS bin, if(lo = hi, lo - 0.5, lo)::DOUBLE AS low,
             if(lo = hi, 1, hi - lo) AS width
      FROM extent)
"""

SCRIPT_CONCENTRATION = f"""{_SALES_CTES}
SELECT hcp_id, total_scripts,
       row_number() OVER largest_first AS position,
       (sum(total_scripts) OVER largest_first)::BIGINT AS cum_scripts,
       100 * position / count(*) OVER () AS cum_doctor_pct,
       100 * cum_scripts / nullif(sum(total_scripts) OVER (), 0) AS cum_script_pct
FROM doctors
WINDOW largest_first AS (ORDER BY total_scripts DESC, hcp_id)
"""

TOP_DOCTOR_SHARE = f"""{_SALES_CTES}
SELECT count(*) AS n_doctors, count(*) // 5 AS top_doctors,
       coalesce(sum(total_scripts) FILTER (is_top), 0)::BIGINT AS top_scripts,
       coalesce(sum(total_scripts), 0)::BIGINT AS all_scripts,
       100 * top_scripts / nullif(all_scripts, 0) AS top_share_pct
FROM (SELECT total_scripts,
             row_number() OVER (ORDER BY total_scripts DESC) <= count(*) OVER () // 5 AS is_top
      FROM doctors)
"""

PRIMARY_REP = f"{_SALES_CTES} SELECT * FROM primary_reps"

FIRST_CALLS = f"""{_SALES_CTES}
SELECT rep_id, hcp_id, call_id, call_date, call_type, duration_min
FROM valid_calls
QUALIFY row_number() OVER (PARTITION BY rep_id, hcp_id ORDER BY call_date NULLS LAST, call_id) = 1
"""

REP_PERFORMANCE = f"""{_SALES_CTES}
SELECT *, scripts / nullif(calls, 0) AS scripts_per_call FROM performance
"""

REP_LEADERBOARD = f"""{_SALES_CTES},
ranked AS (
    SELECT row_number() OVER (ORDER BY scripts DESC, rep_id) AS position, rep_id, rep_name, scripts
    FROM performance
)
SELECT 'top' AS board, * FROM ranked WHERE position <= 15
UNION ALL SELECT 'bottom', * FROM ranked WHERE position > (SELECT count(*) - 5 FROM ranked)
"""

REGIONAL_LEADERS = f"""{_SALES_CTES}
SELECT region, rep_id, rep_name, scripts,
       floor(avg(scripts) OVER (PARTITION BY region) + 0.5)::BIGINT AS region_avg_scripts
FROM performance
QUALIFY scripts = max(scripts) OVER (PARTITION BY region)
"""

CALL_EFFECT = f"""{_SALES_CTES},
fit AS (
    SELECT {regression_aggregates("total_scripts", "n_calls")},
           var_pop(n_calls) AS xx, var_pop(potential_filled) AS pp, var_pop(total_scripts) AS yy,
           covar_pop(n_calls, potential_filled) AS xp, covar_pop(n_calls, total_scripts) AS xy,
           covar_pop(potential_filled, total_scripts) AS py,
           if(xx * pp - xp * xp > 1e-12 * xx * pp, xx * pp - xp * xp, NULL) AS determinant
    FROM activity
)
SELECT n AS n_doctors, r, intercept, slope, r_squared, slope_se,
       {t_tail("slope / nullif(slope_se, 0)", "n - 2")} AS p_value,
       (xy * pp - py * xp) / determinant AS controlled_slope,
       (controlled_slope * xy + (py * xx - xy * xp) / determinant * py) / nullif(yy, 0)
           AS controlled_r_squared
FROM fit
"""

CALL_TREND_LINE = f"""{_SALES_CTES},
fit AS (
    SELECT {regression_aggregates("total_scripts", "n_calls")}, min(n_calls) AS lo, max(n_calls) AS hi
    FROM doctors
)
SELECT point::INT AS point, lo + point * (hi - lo) / 99 AS calls,
       intercept + slope * calls AS predicted_scripts
FROM (SELECT *, unnest(range(100)) AS point FROM fit)
"""

CALL_LAG_EFFECT = f"""{_SALES_CTES},
grid AS (
    SELECT hcp_id, number,
           (SELECT count(*) FROM valid_calls c
            WHERE c.hcp_id = g.hcp_id AND call_month = make_date(2024, number, 1)) AS calls,
           (SELECT coalesce(sum(script_count), 0) FROM valid_scripts s
            WHERE s.hcp_id = g.hcp_id AND script_month = make_date(2024, number, 1)) AS scripts
    FROM (SELECT hcp_id, unnest(range(1, 13)) AS number FROM crm_hcps) g
),
fits AS (
    SELECT later.number - earlier.number AS lag_months,
           {regression_aggregates("later.scripts", "earlier.calls")}
    FROM grid earlier JOIN grid later
        ON later.hcp_id = earlier.hcp_id AND later.number - earlier.number IN (0, 1)
    GROUP BY lag_months
)
SELECT lag_months::INT AS lag_months, coalesce(n, 0) AS n_pairs, r, intercept, slope
FROM range(2) lags(lag_months) LEFT JOIN fits USING (lag_months)
"""

MATCHED_CALL_UPLIFT = f"""{_SALES_CTES},
strata AS (
    SELECT count(*) FILTER (treated) AS n_t, count(*) FILTER (NOT treated) AS n_c,
           avg(total_scripts) FILTER (treated) AS mean_t,
           avg(total_scripts) FILTER (NOT treated) AS mean_c
    FROM (SELECT *, n_calls > median(n_calls) OVER () AS treated FROM doctors)
    WHERE region_id IS NOT NULL AND specialty IS NOT NULL AND potential_score <= 100
    GROUP BY region_id, specialty, floor(potential_score / 10)
    HAVING n_t > 0 AND n_c > 0
)
SELECT count(*) AS n_groups,
       coalesce(sum(n_t), 0)::BIGINT AS n_treated, coalesce(sum(n_c), 0)::BIGINT AS n_controls,
       sum(n_t * mean_t) / sum(n_t) AS treated_mean, sum(n_t * mean_c) / sum(n_t) AS control_mean,
       treated_mean - control_mean AS uplift
FROM strata
"""


def _z_score(column: str) -> str:
    scaled = f"({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ()"
    return f"if(min({column}) OVER () = max({column}) OVER (), 0, {scaled})"


STANDARDIZED_FEATURES = f"""{_SALES_CTES}
SELECT hcp_id, {_z_score("total_scripts")} AS z_scripts,
       {_z_score("potential_filled")} AS z_potential,
       {_z_score("scripts_per_call")} AS z_scripts_per_call
FROM activity
"""

DIM_REP = f"""{_SALES_CTES}
SELECT rep_id, rep_name, region_id, region, tenure_years,
       coalesce({strip_whitespace("email")}, '') = '' AS email_missing
FROM crm_reps LEFT JOIN regions USING (region_id)
"""

FACT_SCRIPTS = f"""{_SALES_CTES}
SELECT script_id, script_month, hcp_id, rep_id, product_id, region_id, script_count
FROM named_scripts LEFT JOIN primary_reps USING (hcp_id)
"""

FACT_MONTHLY = f"""{_SALES_CTES}
SELECT script_month, region, product, sum(script_count)::BIGINT AS scripts
FROM named_scripts WHERE region IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
"""

KPI_SLICES = f"""{_SALES_CTES},
doctor_slices AS (
    SELECT CASE grouping(region, specialty) WHEN 1 THEN 'region' WHEN 2 THEN 'specialty'
                                            ELSE 'all' END AS slice_by,
           coalesce(region, specialty) AS label,
           coalesce(sum(total_scripts), 0)::BIGINT AS scripts, count(*) AS hcp_count,
           coalesce(sum(n_calls), 0)::BIGINT AS total_calls,
           scripts / nullif(total_calls, 0) AS scripts_per_call
    FROM doctors GROUP BY GROUPING SETS ((region), (specialty), ())
),
fact_slices AS (
    SELECT 'all' AS slice_by, 'all' AS label, coalesce(sum(script_count), 0) AS scripts
    FROM named_scripts
    UNION ALL
    SELECT 'product', product, sum(script_count) FROM named_scripts
    WHERE product IS NOT NULL GROUP BY product
)
SELECT slice_by, label, scripts AS total_scripts, hcp_count, total_calls, scripts_per_call
FROM doctor_slices WHERE label IS NOT NULL
UNION ALL
SELECT f.slice_by, f.label, f.scripts::BIGINT, hcp_count, total_calls, scripts_per_call
FROM fact_slices f JOIN doctor_slices d ON d.slice_by = 'all'
"""

REGION_TREND_LINES = f"""{_SALES_CTES}
SELECT region, n AS n_doctors, intercept, slope, r_squared, min_calls, max_calls,
       intercept + slope * min_calls AS scripts_at_min,
       intercept + slope * max_calls AS scripts_at_max
FROM (SELECT region, min(n_calls) AS min_calls, max(n_calls) AS max_calls,
             {regression_aggregates("total_scripts", "n_calls")}
      FROM doctors WHERE region IS NOT NULL GROUP BY region)
"""

CALL_BREAK_EVEN = f"""{_SALES_CTES},
prices AS (
    SELECT DISTINCT entry_id AS product_id, list_price_usd
    FROM ref_lists WHERE list_name = 'product'
),
filled_calls AS ({CLEAN_CALLS}),
valued AS (
    SELECT specialty, n_calls,
           CASE WHEN potential_filled < 25 THEN 0 WHEN potential_filled < 50 THEN 1
                WHEN potential_filled < 75 THEN 2 WHEN potential_filled >= 75 THEN 3 END AS band,
           (SELECT coalesce(sum(duration_min), 0) FROM filled_calls c
            WHERE c.hcp_id = d.hcp_id) AS minutes,
           (SELECT coalesce(sum(script_count * list_price_usd), 0)::DOUBLE
            FROM valid_scripts s JOIN prices USING (product_id)
            WHERE s.hcp_id = d.hcp_id) AS revenue
    FROM doctors d
)
SELECT specialty, band, count(*) AS n_doctors, sum(n_calls)::BIGINT AS total_calls,
       sum(minutes) AS call_minutes, sum(revenue) AS revenue_usd,
       if(min(n_calls) < max(n_calls), regr_slope(revenue, n_calls), NULL) AS break_even_per_call,
       break_even_per_call * 60 * total_calls / nullif(call_minutes, 0) AS break_even_per_hour
FROM valued GROUP BY specialty, band
"""

DURATION_QUARTILES = f"""{_SALES_CTES}
SELECT channel AS call_type, count(*) AS n_calls, q1_min, median_min, q3_min,
       count(*) FILTER (usable_min NOT BETWEEN q1_min - 1.5 * (q3_min - q1_min)
                                           AND q3_min + 1.5 * (q3_min - q1_min)) AS n_outliers
FROM (SELECT channel, usable_min, quantile_cont(usable_min, 0.25) OVER same AS q1_min,
             median(usable_min) OVER same AS median_min,
             quantile_cont(usable_min, 0.75) OVER same AS q3_min
      FROM valid_calls WHERE channel IS NOT NULL AND usable_min IS NOT NULL
      WINDOW same AS (PARTITION BY channel))
GROUP BY ALL
"""

REP_TERRITORY_EFFECT = f"""{_SALES_CTES},
line AS (SELECT {regression_aggregates("total_scripts", "potential_filled")} FROM doctors),
expectations AS (
    SELECT *, coalesce((SELECT intercept FROM line) + (SELECT slope FROM line) * potential_filled,
                       avg(total_scripts) OVER ()) AS expectation
    FROM doctors
),
scatter AS (SELECT stddev_pop(total_scripts - expectation) AS s FROM expectations),
territories AS (
    SELECT rep_id, count(*) AS n_doctors, avg(e.n_calls) AS calls_per_doctor,
           sum(total_scripts)::BIGINT AS scripts, sum(expectation) AS expected_scripts,
           (scripts - expected_scripts) / n_doctors AS excess_per_doctor
    FROM expectations e JOIN primary_reps USING (hcp_id)
    WHERE rep_id IN (SELECT rep_id FROM crm_reps)
    GROUP BY rep_id
)
SELECT *, CASE WHEN z < -1.96 THEN 'below territory' WHEN z > 1.96 THEN 'above territory'
               ELSE 'as expected' END AS verdict
FROM (SELECT *, excess_per_doctor * sqrt(n_doctors) / (SELECT s FROM scatter WHERE s > 1e-9) AS z
      FROM territories)
"""
