"""Test column expressions against known values and their Python equivalents."""

import math
import random
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyforge.functions import aggregates, numbers, series, significance, text, times
from tallyforge.plans.game.items import classify_balance
from tallyforge.plans.quality.checklist import TIME_FORMATS
from tests.helpers import evaluate_expression, table

# Synthetic labels with deliberately inconsistent casing and whitespace.
TEXT_VARIANTS = [
    "set-top",
    "it's",
    "MK2b",
    "\tGILDED ÉPÉE\u00a0",
    "a  b",
    "2in1",
    "",
    " ",
    "iOS",
]
TEXT_VARIANTS += [
    "Already Tidy",
    "Trailing ",
    "straße ßeta",
    "ǆungla",
    "x\ny",
    "Ab\n",
    "Ab " * 20_000,
]


def test_normalize_text_matches_python_title_case_and_is_idempotent(spark):
    expected = [label.strip().title() for label in TEXT_VARIANTS] + [None]
    assert (
        evaluate_expression(
            spark, "string", [*TEXT_VARIANTS, None], text.normalize_text("x")
        )
        == expected
    )
    assert (
        evaluate_expression(spark, "string", expected, text.normalize_text("x"))
        == expected
    )


def test_normalize_text_matches_python_title_case_on_random_labels(spark):
    rng = random.Random(0)
    alphabet = "aAbZéÉøØñжЖ7 -'’,._/\t\u00a0"
    labels = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(20_000)]
    expected = [label.strip().title() for label in labels]
    assert (
        evaluate_expression(spark, "string", labels, text.normalize_text("x"))
        == expected
    )


def test_normalize_text_is_idempotent_on_dotted_accented_and_non_bmp_letters(spark):
    labels = ["İZMİR", "İzmir", "\U00010428\U00010400", "ǰAM"]
    expected = ["İzmir", "İzmir", "\U00010400\U00010428", "ǰam"]
    assert (
        evaluate_expression(
            spark, "string", labels + expected, text.normalize_text("x")
        )
        == expected * 2
    )


def test_is_blank_matches_unicode_whitespace_exactly(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    agrees_with_regex = text.is_blank("x") == F.col("x").rlike(r"\p{IsWhite_Space}")
    assert all(evaluate_expression(spark, "string", characters, agrees_with_regex))
    assert evaluate_expression(
        spark, "string", [None, "", " a "], text.is_blank("x")
    ) == [True, True, False]


def test_parse_time_is_strict_and_timezone_naive(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "03/04/2024": datetime(2024, 3, 4),
        "09-dEC-2024": datetime(2024, 12, 9),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "01/05/2026 12:05 AM": datetime(2026, 1, 5, 0, 5),
        "01/05/2026 12:05 PM": datetime(2026, 1, 5, 12, 5),
        "01/05/2026 11:59 PM": datetime(2026, 1, 5, 23, 59),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 ",
        "0000-01-01",
        "01-anF-2024",
        "2024",
    ]
    invalid += [
        "2024-01-01 10:00:60",
        "01/05/2026 00:05 AM",
        "01/05/2026 01:60 AM",
        None,
    ]
    timestamp_col = times.parse_time("x", TIME_FORMATS)
    parsed = evaluate_expression(spark, "string", [*valid, *invalid], timestamp_col)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_time_matches_strict_python_parsing_on_fuzzed_input(spark):
    patterns = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d-%b-%Y",
        "%Y-%m-%d %H:%M:%S",
        "%m/%d/%Y %I:%M %p",
    ]
    rng = random.Random(0)

    # Generate a valid timestamp string, then replace, delete or insert one character.
    def make_fuzzed_timestamp():
        timestamp = datetime(2023, 1, 1) + timedelta(seconds=rng.randrange(10**8))
        formatted = timestamp.strftime(rng.choice(patterns))
        position = rng.randrange(len(formatted) + 1)
        typo = rng.choice([*"123456789" * 3, *"-/: TZ+.x\n", ""])
        return (
            formatted[:position]
            + typo
            + formatted[position + rng.choice([0, 1, 1, 1]) :]
        )

    def parse_strict(value):
        for pattern in patterns:
            with suppress(ValueError):
                timestamp = datetime.strptime(value, pattern)
                zero_padded = timestamp.strftime(
                    pattern.replace("%Y", f"{timestamp.year:04}")
                )
                if zero_padded.lower() == value.lower():
                    return timestamp
        return None

    values = [make_fuzzed_timestamp() for _ in range(20_000)]
    parsed = evaluate_expression(
        spark, "string", values, times.parse_time("x", TIME_FORMATS)
    )
    assert parsed == [parse_strict(value) for value in values]


def test_parse_date_strict_reports_invalid_value(spark):
    month = times.parse_date_strict("x", [times.ISO_MONTH])
    assert evaluate_expression(spark, "string", ["1871-03"], month) == [
        date(1871, 3, 1)
    ]
    with pytest.raises(PySparkException, match="unreadable x: 1871-13"):
        evaluate_expression(spark, "string", ["1871-13"], month)


def test_elapsed_days_floors_to_24_hour_periods(spark):
    start = datetime(2026, 3, 7, 23)
    offsets = [timedelta(hours=hours) for hours in (0, 2, 23.5, 24, 96, -24, -25)]
    offsets += [timedelta(days=4, microseconds=-1), timedelta(microseconds=-1)]
    days = times.elapsed_days(F.lit(str(start)).cast("timestamp_ntz"), "x")
    end_times = [start + offset for offset in offsets]
    assert evaluate_expression(spark, "timestamp_ntz", end_times, days) == [
        offset.days for offset in offsets
    ]


def test_date_parts_use_iso_weeks(spark):
    parts = F.struct(*times.date_parts("x").values())
    assert evaluate_expression(
        spark, "date", [date(2025, 12, 29), date(2026, 1, 4)], parts
    ) == [
        (2025, 12, 29, "Monday", 1),
        (2026, 1, 4, "Sunday", 1),
    ]
    assert evaluate_expression(spark, "int", [1987, 2000], times.decade_label("x")) == [
        "1980s",
        "2000s",
    ]


def test_round_half_even_tolerates_floating_point_error(spark):
    midpoints = [
        0.125,
        math.nextafter(0.125, 1),
        0.135,
        math.nextafter(0.135, 0),
        1.015,
        None,
    ]
    rounded = evaluate_expression(
        spark, "double", [*midpoints, -0.001], numbers.round_half_even("x", 2)
    )
    assert rounded == [0.12, 0.12, 0.14, 0.14, 1.02, None, 0.0]
    assert str(rounded[-1]) == "0.0"


def test_range_bounds_are_inclusive_and_optional(spark):
    values = [-1, 0, 120, 121, None]
    bounded = numbers.null_if_outside("x", (0, 120))
    open_ended = numbers.is_outside("x", (0, None))
    assert evaluate_expression(spark, "int", values, bounded) == [
        None,
        0,
        120,
        None,
        None,
    ]
    assert evaluate_expression(spark, "int", values, open_ended) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_aggregates_skip_nulls_and_break_ties_by_key(spark):
    df = table(
        spark, "t int, v int", [(1, None), (2, 5), (3, 9), (4, 5), (5, 9), (6, None)]
    )
    assert df.agg(
        aggregates.first_non_null("v", "t"),
        aggregates.last_non_null("v", "t"),
        aggregates.key_of_min("t", "v"),
        aggregates.key_of_max("t", "v"),
        aggregates.total("v", F.col("t") > 5),
    ).first() == (5, 9, 2, 3, 0)


def test_series_functions_neither_skip_nor_fill_nulls(spark):
    values = [4.0, 2.0, None, 8.0, 0.0, 2.0]
    window = Window.orderBy("t")
    metrics_df = table(spark, "t int, v double", list(enumerate(values))).select(
        series.relative_change("v", window),
        series.drawdown("v", window),
        series.rolling_std("v", 2, window) / math.sqrt(2),
        series.is_stride_start(4, window),
    )
    changes, drawdowns, scaled_stddevs, stride_starts = zip(*metrics_df.collect())
    assert changes == (None, -0.5, None, None, -1.0, None)
    assert drawdowns == (0.0, -0.5, None, 0.0, -1.0, -0.75)
    assert scaled_stddevs == pytest.approx((None, 1, None, None, 4, 1))
    assert stride_starts == (True, False, False, False, True, False)


def test_p_values_stay_accurate_until_underflow(spark):
    z_scores = [0.0, -1.96, 8.0, 30.0]
    p_values = evaluate_expression(
        spark, "double", [*z_scores, 38.0, 1e9, None], significance.normal_p_value("x")
    )
    assert p_values[:4] == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], 1e-9, 0
    )
    assert p_values[4:] == [0.0, 0.0, None]

    t_stats = [0.0, 1.0, 1000.0]
    cauchy_p_values = evaluate_expression(
        spark, "double", t_stats, significance.t_p_value("x", F.lit(1))
    )
    assert cauchy_p_values == pytest.approx(
        [1 - 2 * math.atan(t) / math.pi for t in t_stats]
    )
    near_normal_p_values = evaluate_expression(
        spark, "double", [2.0, 900.0], significance.t_p_value("x", F.lit(1e9))
    )
    assert near_normal_p_values == pytest.approx([math.erfc(math.sqrt(2)), 0], rel=1e-5)


@pytest.mark.parametrize(
    ("matches", "wins", "interval", "p_value", "verdict"),
    [
        (10408, 6378, (60.34, 62.21), 2.174727e-123, "OVERPOWERED"),
        (4651, 2397, (50.10, 52.97), 3.592104e-02, "skewed (sig., small)"),
        (6657, 3249, (47.61, 50.01), 5.125796e-02, "balanced"),
        (7582, 3172, (40.73, 42.95), 4.407371e-47, "UNDERPOWERED"),
        (3, 0, (0.0, 56.15), 0.0, "balanced"),
    ],
)
def test_win_rate_statistics_match_known_values(
    spark, matches, wins, interval, p_value, verdict
):
    ci_low, ci_high, actual_p_value, actual_verdict = (
        table(spark, "matches bigint, wins bigint", [(matches, wins)])
        .select(
            *significance.wilson_interval("wins", "matches"),
            significance.proportion_p_value("wins", "matches"),
            classify_balance(),
        )
        .first()
    )
    assert (round(100 * ci_low, 2), round(100 * ci_high, 2)) == interval
    assert actual_p_value == pytest.approx(p_value, rel=1e-6, abs=0)
    assert actual_verdict == verdict
