"""Test queries end to end on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tallyforge.catalog import QUERIES
from tests.awkward_tables import write_tables
from tests.helpers import collect_sorted_rows

JAN = "2024-01-01"
FEB = "2024-02-01"
DEC = "2024-12-01"
NOON = "2026-01-05 12:00:00"
NEXT_NOON = "2026-01-06 12:00:00"


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def make_crm_tables(*doctors):
    """Build CRM tables from one ``(specialty, region, potential, calls, scripts)`` per doctor."""
    tables = {"crm_hcps": [], "crm_calls": [], "crm_prescriptions": []}
    for i, (specialty, region, potential, calls, scripts) in enumerate(doctors):
        hcp_id = f"H{i}"
        tables["crm_hcps"].append((hcp_id, None, specialty, region, potential))
        visits = [
            (f"{hcp_id}-{n}", "R", hcp_id, JAN, "visit", None) for n in range(calls)
        ]
        tables["crm_calls"] += visits * 2
        tables["crm_prescriptions"] += [(hcp_id, hcp_id, "P", JAN, scripts)] * 2
    return tables


def history(market, *months, start=1980 * 12):
    """Build consecutive index rows from one ``(price, real price, cape)`` per month."""
    dates = (f"{n // 12}-{n % 12 + 1:02}-01" for n in range(start, start + len(months)))
    return [
        (market, day, price, None, None, None, None, real_price, None, None, cape)
        for day, (price, real_price, cape) in zip(dates, months)
    ]


def outcomes(market, *observations, latest_cape=10):
    """Build a history with exactly these ``(cape, annualized ten-year return)`` observations."""
    start_months = [(1, 1, cape) for cape, _ in observations]
    end_months = [
        (1, (1 + annual_return) ** 10, 10) for _, annual_return in observations
    ]
    padding = [(1, 1, 10)] * (120 - len(observations))
    return history(
        market, *start_months, *padding, *end_months, (1, 0, latest_cape), (1, 1, 0)
    )


def test_matched_uplift_weights_strata_by_treated_count(answer):
    """The median is 2 calls, and a doctor with exactly 2 is in the control group."""
    matched = [("A", "N", 10, 3, 50), ("A", "N", 19.9, 4, 70), ("A", "N", 15, 2, 20)]
    matched += [("A", "N", 100, 5, 90), ("A", "N", 100, 0, 50), ("A", "N", 100, 1, 151)]
    unmatched = [("A", "N", 20, 6, 1), ("A", "N", 101, 0, 1), ("A", None, 10, 0, 1)]
    assert answer(
        "crm_matched_call_uplift", **make_crm_tables(*matched, *unmatched)
    ) == approx_rows((2, 3, 3, 70, 65 / 3, 70 - 65 / 3))


def test_lag_effect_only_pairs_months_within_the_year(answer):
    calls = [
        ("1", "R", "H", "01/31/2024"),
        ("2", "R", "H", "31-Dec-2023"),
        ("3", "R", "H", None),
    ]
    scripts = [
        ("a", "H", "P", FEB, 6),
        ("b", "H", "P", "2025-01-01", 9),
        ("c", "X", "P", DEC, 9),
    ]
    tables = {
        "crm_hcps": [("H",)],
        "crm_calls": calls * 2,
        "crm_prescriptions": scripts * 2,
    }
    assert answer("crm_call_lag_effect", **tables) == approx_rows(
        (0, 12, -1 / 11, 6 / 11, -6 / 11), (1, 11, 1, 0, 6)
    )


def test_product_slice_does_not_filter_doctors(answer):
    tables = make_crm_tables(
        ("A", "N", 1, 2, 10), (None, "n", 1, 0, 4), ("B", None, 1, 0, 200)
    )
    tables["crm_prescriptions"].append(("unlisted", "X", "Q", JAN, 100))
    lookups = [
        ("N", "region", "NORTH"),
        ("n", "region", " north"),
        ("Q", "product", "cure"),
    ]
    assert answer("crm_kpi_slices", ref_lists=lookups, **tables) == [
        ("all", "all", 114, 3, 2, 7.0),
        ("product", "Cure", 100, 3, 2, 7.0),
        ("region", "North", 14, 2, 2, 7.0),
        ("specialty", "A", 10, 1, 2, 5.0),
        ("specialty", "B", 0, 1, 0, None),
    ]


def test_trend_lines_are_fitted_per_region(answer):
    lookups = [
        ("N", "region", "north"),
        ("n", "region", "North "),
        ("S", "region", "south"),
    ]
    doctors = [
        ("A", "N", 1, 0, 5),
        ("A", "n", 1, 4, 13),
        ("A", "S", 1, 2, 9),
        ("A", "?", 1, 1, 1),
    ]
    assert answer(
        "crm_region_trend_lines", ref_lists=lookups, **make_crm_tables(*doctors)
    ) == approx_rows(
        ("North", 2, 5, 2, 1, 0, 4, 5, 13),
        ("South", 1, None, None, None, 2, 2, None, None),
    )


def test_break_even_cost_equals_marginal_revenue_per_call(answer):
    tables = make_crm_tables(
        ("A", "N", 25, 1, 2), ("A", "N", 49, 3, 10), (None, "N", 24, 0, 151)
    )
    tables["crm_calls"].append(("timed", "R", "unlisted", JAN, " visit", 15.0))
    lookups = [("P", "product", "cure", None, None, 10)]
    assert answer("crm_call_break_even", ref_lists=lookups, **tables) == approx_rows(
        (None, 0, 1, 0, 0, 0, None, None), ("A", 1, 2, 4, 60, 120, 40, 160)
    )


@pytest.fixture
def game():
    sunday_night = "2026-01-04 23:59:59"
    return {
        "game_players": [
            *[(1, NOON, "ios", None, "ads")] * 2,
            (2, "2026-01-11 23:59:59", " IOS", None, None),
            (3, sunday_night, None, None, "ads"),
            (4, "never", None, None, None),
        ],
        "game_sessions": [
            (1, 1),
            (1, 1),
            (1, 30),
            (2, 7),
            (3, 0),
            (3, None),
            (8, 1),
            (9, 1),
        ],
        "game_purchases": [
            *[(1, 1, NOON, None, None, 5.0)] * 2,
            (2, 3, NOON, None, None, None),
            (3, 9, "never", None, None, 7.0),
        ],
        "game_ledger": [
            *[(1, 1, NOON, None, "source", 100)] * 2,
            (2, 2, NOON, None, "sink", -20),
            (3, 9, NEXT_NOON, None, "source", 10),
            (4, 9, NEXT_NOON, None, "sink", -10),
            (5, 9, sunday_night, None, "sink", -999),
            (6, 1, None, None, "source", 999),
        ],
        "game_matches": [
            (n, 1, NOON, item, 1)
            for n, item in enumerate(["axe", "AXE"] * 2 + ["bow", None] * 3)
        ],
    }


def test_kpi_cards_use_daily_averages_and_need_four_straight_wins_to_flag_an_item(
    answer, game
):
    assert answer("game_kpi_cards", **game) == [(50, 50, 50, 60, 5, 1)]


def test_platform_slices_exclude_players_with_null_platform(answer, game):
    assert answer("game_kpi_slices", **game) == [
        ("all", None, None, 4, 50, 50, 50),
        ("both", "Ios", "ads", 1, 100, 100, 100),
        ("both", "Ios", "unknown", 1, 0, 100, 100),
        ("channel", None, "ads", 2, 100, 50, 50),
        ("channel", None, "unknown", 2, 0, 50, 50),
        ("platform", "Ios", None, 2, 50, 100, 100),
    ]


def test_cohorts_end_on_sunday_and_use_exact_day_retention(answer, game):
    assert answer("game_cohort_retention", **game) == [
        (date(2025, 12, 29), 1, 0, 0, 0),
        (date(2026, 1, 5), 2, 0.5, 0.5, 0.5),
    ]


def test_funnel_stages_are_independent_and_include_orphan_player_ids(answer, game):
    assert answer("game_funnel", **game) == [
        (1, "Installed", 4, 100),
        (2, "Played a match", 1, 25),
        (3, "Returned D1", 3, 75),
        (4, "Ever paid", 3, 75),
    ]


def test_ab_test_sample_size_excludes_orphan_player_ids(answer, game):
    def expected_row(metric, role, mean, variance):
        scaled_std = 2.801585218 * math.sqrt(variance)
        return (
            metric,
            role,
            4,
            mean,
            math.sqrt(variance),
            800 * (scaled_std / mean) ** 2,
            scaled_std,
        )

    assert answer("game_ab_test_design", **game) == approx_rows(
        expected_row("d1_retained", "target", 0.25, 0.25),
        expected_row("d7_retained", "guardrail", 0.25, 0.25),
        expected_row("is_payer", "guardrail", 0.5, 1 / 3),
        expected_row("net_coins", "target", 20, 8800 / 3),
        expected_row("revenue_usd", "guardrail", 1.25, 6.25),
    )


def test_skill_uses_only_prior_matches(answer):
    """Three first matches are in stratum 2, and the three that follow one win in stratum 3."""
    results = [(1, "axe", 1), (1, "Axe", 1), (2, "bow", 1), (2, "axe", 0), (3, None, 1)]
    results += [(3, "bow", 1), (4, "bow", 0)]
    matches = [
        (n, player, NOON, item, won) for n, (player, item, won) in enumerate(results)
    ]
    bad_timestamp_row = (-1, 4, "?", "bow", 1)
    assert answer(
        "game_item_skill_effect", game_matches=[*matches * 2, bad_timestamp_row]
    ) == approx_rows(("Axe", 3, 2 / 3, 2 / 3, 0, 1), ("Bow", 3, 2 / 3, 2 / 3, 0, 1))


def test_regime_percentile_counts_only_values_strictly_below_latest(answer):
    index = history(1, *((1, 1, cape) for cape in (10, 20 - 1e-10, 30, 20, 0)))
    closes = [
        ("01-02", 5),
        ("01-03", 15),
        ("02-01", 12),
        ("03-01", None),
        ("04-01", 40),
    ]
    closes += [("05-01", 18), ("06-01", 99)]
    quotes = [
        (1, "gauge", f"1980-{day}", None, None, None, close) for day, close in closes
    ]
    cape, gauge = answer("market_regime", market_index=index, market_quotes=quotes)
    assert cape == (1, "cape", 4, pytest.approx(20), date(1980, 4, 1), 20, 25, None)
    assert gauge == (1, "gauge", 4, 20, date(1980, 5, 1), 18, 50, "elevated")


def test_forward_estimate_is_flagged_only_outside_observed_cape_range(answer):
    points = [(10, 0.1), (20, 0.05), (30, 0)]
    index = outcomes(1, *points, latest_cape=30) + outcomes(2, *points, latest_cape=40)
    index += outcomes(3, *points[:2]) + outcomes(4, (10, 0), (10, 0.1), (10, 0.2))
    mean = pytest.approx(0.05)
    assert answer("market_forward_estimate", market_index=index) == [
        (1, date(1990, 4, 1), 30, pytest.approx(0), mean, False),
        (2, date(1990, 4, 1), 40, pytest.approx(-0.05), mean, True),
    ]


def test_pooled_regression_uses_common_slope_and_per_market_intercepts(answer):
    """Slopes of -0.03 and 0.01 pool to -0.01 (standard error 0.02); t with 1 d.f. is Cauchy."""
    index = outcomes(1, (1, 0.06), (2, 0.04), (3, 0)) + outcomes(
        2, (7, 0.2), (8, 0.2), (9, 0.22)
    )
    index += outcomes(3, (1, 0.5), (2, 0))
    sum_of_squares = (0.0052 - 0.01 / 3) + (0.0004 - 0.0004 / 3)
    assert answer("market_valuation_across_markets", market_index=index) == approx_rows(
        (
            2,
            6,
            1,
            1,
            -0.01,
            0.0004 / sum_of_squares,
            0.02,
            1 - 2 * math.atan(0.5) / math.pi,
        )
    )


def test_decade_kpis_use_prior_history_for_peaks_and_returns(answer):
    months = [(100, 100, 9)] * 12 + [(150, 80, 15), (150, None, 0)]
    actual = answer(
        "market_kpi_by_decade", market_index=history(1, *months, start=1989 * 12)
    )
    kpis_1990s = (date(1990, 2, 1), None, pytest.approx(-20), pytest.approx(50))
    kpis_1980s = (date(1989, 12, 1), 9, 0, None)
    assert actual == [
        (1, "1980s", *kpis_1980s),
        (1, "1990s", *kpis_1990s),
        (1, "all", *kpis_1990s),
    ]


def test_drawdown_ends_when_price_equals_peak_but_not_on_missing_price(answer):
    index = history(
        1, *((1, real_price, 1) for real_price in (8, 4, 0, 4, 8, 8, 6, None))
    )
    index += history(2, (1, 1, 1), (1, 2, 1))
    assert answer("market_underwater_spells", market_index=index) == [
        (1, date(1980, 1, 1), date(1980, 2, 1), date(1980, 5, 1), -0.5, 4),
        (1, date(1980, 6, 1), date(1980, 7, 1), None, -0.25, 1),
    ]


def test_audits_count_raw_rows_without_cleaning(answer):
    calls = [("1", "A", "H", "2024-02-29", None, 120.0)] * 3 + [
        ("2", "a", "H", "02/30/2024", "", -0.5),
        ("3", "a", "X", None, " ", 120.5),
        ("4", "B", "H", "01/02/2024 12:30 AM", None, None),
        ("5", "A", "H", " 2024-01-01", None, 0.0),
    ]

    def audit_calls(query_name):
        rows = answer(query_name, crm_calls=calls, crm_reps=[("A",)], crm_hcps=[("H",)])
        return [row[1:] for row in rows if row[0] in ("crm_calls", "call_date")]

    columns = "call_id,rep_id,hcp_id,call_date,call_type,duration_min"
    assert audit_calls("raw_table_profile") == [(7, 6, columns, 2)]
    missing = [row for row in audit_calls("raw_null_audit") if row[2]]
    assert missing == [("call_date", 7, 1), ("call_type", 7, 5), ("duration_min", 7, 1)]
    assert audit_calls("raw_range_audit") == [("duration_min", 6, -0.5, 120.5, 1, 1)]
    assert audit_calls("raw_orphan_key_audit") == [
        ("hcp_id", 7, 1, 1),
        ("rep_id", 7, 3, 2),
    ]
    assert audit_calls("raw_time_format_audit") == [
        ("iso_date", 3, *[datetime(2024, 2, 29)] * 2),
        ("missing", 1, None, None),
        ("unreadable", 2, None, None),
        ("us_time", 1, *[datetime(2024, 1, 2, 0, 30)] * 2),
    ]
