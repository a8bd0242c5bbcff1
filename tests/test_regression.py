"""Tests for regression and overlapping-observation corrections, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.operators.regression import correlation_matrix, fit_controlled, fit_line
from tallyforge.operators.serial_regression import (
    block_bootstrap,
    newey_west,
    walk_forward,
)
from tallyforge.plans.market import queries as market
from tallyforge.plans.market.valuation import HORIZON_MONTHS, valuation_bootstrap
from tests.helpers import collect_sorted_rows


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def overlapping_series(rng, size, overlap):
    def sample_rolling_sum():
        return np.convolve(
            rng.normal(size=size + overlap - 1), np.ones(overlap), "valid"
        )

    x = sample_rolling_sum()
    return x, 0.5 * x + sample_rolling_sum()


def test_controlled_fit_matches_least_squares(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 200))
    x = a - b + rng.normal(size=200) + 1e6
    y = 2 * x + 3 * a + rng.normal(size=200)
    design = np.column_stack([np.ones(200), x - x.mean(), a, b])
    coefficients, rss, *_ = np.linalg.lstsq(design, y, rcond=None)

    fit = fit_controlled(
        make_df(spark, y=y, x=x, a=a, b=b), "y", "x", ["a", "b"]
    ).first()
    assert fit.slope == pytest.approx(coefficients[1])
    assert fit.r_squared == pytest.approx(1 - rss[0] / (200 * y.var()))


def test_constant_and_collinear_inputs_return_nulls(spark):
    x = np.arange(30) * 0.7
    df = make_df(spark, y=np.sin(x), x=x, twin=3 * x + 0.1, flat=np.full(30, 0.1))
    for control in ("twin", "flat"):
        assert fit_controlled(df, "y", "x", [control]).first() == (30, None, None)

    statistics = ["r", "slope", "r_squared", "slope_se", "p_value"]
    assert fit_line(df, "y", "flat").select(statistics).first() == (None,) * 5
    assert fit_line(df, "flat", "x").select(statistics).first() == (
        None,
        0,
        None,
        0,
        None,
    )

    correlations = correlation_matrix(
        df, {name: name for name in ("x", "twin", "flat")}
    ).collect()
    for row in correlations:
        assert row.r == (None if "flat" in (row.a, row.b) else pytest.approx(1))


def test_two_point_fit_has_null_standard_error(spark):
    fit = fit_line(
        make_df(spark, y=[1.0, 5.0, None], x=[0.0, 2.0, 9.0]), "y", "x"
    ).first()
    assert (fit.n, fit.intercept, fit.slope, fit.slope_se, fit.p_value) == (
        2,
        1,
        2,
        None,
        None,
    )


@pytest.mark.parametrize("lags", [0, 1, 7, 39, 120])
def test_newey_west_matches_sandwich_estimator(spark, lags):
    x, y = overlapping_series(np.random.default_rng(1), 40, overlap=5)
    design = np.column_stack([np.ones(40), x])
    t = np.arange(40)
    bread = np.linalg.inv(design.T @ design)
    scores = design * (y - design @ bread @ design.T @ y)[:, None]
    weights = np.maximum(0, 1 - abs(t[:, None] - t) / (lags + 1))
    covariance = bread @ scores.T @ weights @ scores @ bread

    fit = newey_west(
        make_df(spark, g=[0] * 40, t=t, x=x, y=y), "y", "x", "t", ["g"], lags
    ).first()
    assert fit.slope_se == pytest.approx(np.sqrt(covariance[1, 1]))


def test_walk_forward_excludes_observations_within_delay(spark):
    x, y = overlapping_series(np.random.default_rng(2), 30, overlap=3)
    x[:6] = 1.1
    df = make_df(spark, g=[0] * 30, t=np.arange(30), x=x, y=y)
    forecasts_df = walk_forward(df, "y", "x", "t", ["g"], delay=4, min_history=3)
    expected = {
        t: np.polyval(np.polyfit(x[: t - 3], y[: t - 3], 1), x[t])
        for t in range(10, 30)
    }
    assert dict(forecasts_df.select("t", "line_forecast").collect()) == pytest.approx(
        expected
    )


def test_block_bootstrap_has_better_coverage_than_iid_bootstrap(spark):
    rng = np.random.default_rng(3)
    n_series = 100
    size = 900
    x, y = np.concatenate(
        [overlapping_series(rng, size, 12) for _ in range(n_series)], axis=1
    )
    g, t = np.divmod(np.arange(x.size), size)
    df = make_df(spark, g=g, t=t, x=x, y=y)

    def compute_coverage(block):
        intervals = block_bootstrap(
            df, "y", "x", "t", ["g"], block, replicates=300
        ).collect()
        return np.mean(
            [interval.ci_low <= 0.5 <= interval.ci_high for interval in intervals]
        )

    assert compute_coverage(block=36) >= 0.85
    assert compute_coverage(block=1) <= 0.65


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_valuation_intervals_contain_fitted_slope_and_are_deterministic(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    bootstrap_df = market.market_valuation_bootstrap(spark, data_dir)
    newey_west_df = market.market_valuation_newey_west(spark, data_dir)
    fits = {row.market_id: row for row in newey_west_df.collect()}
    assert collect_sorted_rows(bootstrap_df) == collect_sorted_rows(
        market.market_valuation_bootstrap(spark, data_dir)
    )
    assert {row.market_id for row in bootstrap_df.collect()} == set(fits)
    for row in bootstrap_df.collect():
        fit = fits[row.market_id]
        assert (row.n, row.slope) == (fit.n, pytest.approx(fit.slope))
        assert row.n_blocks == row.n / 120 and row.ci_low < row.slope < row.ci_high
        if row.n <= 120:
            assert (row.ci_low, row.ci_high, row.excludes_zero) == (
                -np.inf,
                np.inf,
                False,
            )
        if row.n >= 240:
            uncorrected_se = row.slope_se * np.sqrt(2 / 3 * (1 - 1 / row.n_blocks))
            assert 0.5 < uncorrected_se / fit.slope_se < 3


@pytest.mark.parametrize("size", [150, 240, 480, 1200])
def test_valuation_intervals_cover_true_slope_of_zero(spark, size):
    """Simulate CAPE as a persistent AR(1) process, independent of random-walk log prices."""
    rng = np.random.default_rng(size)
    n_markets = 300
    n_months = size + HORIZON_MONTHS
    cape = rng.normal(size=(n_months, n_markets))
    cape[0] /= np.sqrt(1 - 0.99**2)
    for month in range(1, n_months):
        cape[month] += 0.99 * cape[month - 1]
    prices = np.exp(np.cumsum(rng.normal(0, 0.04, cape.shape), axis=0))
    month, market_id = np.divmod(np.arange(cape.size), n_markets)
    columns = {"cape": cape.ravel(), "real_price": prices.ravel()}
    intervals = valuation_bootstrap(
        make_df(spark, market_id=market_id, month=month, **columns)
    ).collect()
    assert [interval.n for interval in intervals] == [size] * n_markets
    false_positive_rate = np.mean([interval.excludes_zero for interval in intervals])
    assert false_positive_rate <= 0.1
    assert size < 1200 or false_positive_rate >= 0.01
