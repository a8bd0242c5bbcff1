"""Linear regression inference for overlapping observations, such as rolling returns.

Each ``by`` group is one time series, with its length bounded by the date range. Series are
processed in parallel. ``x`` and ``y`` must not be null.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import FLOAT_TOLERANCE, safe_divide, has_variation
from tallyforge.functions.series import preceding_window, cumulative_window, whole
from tallyforge.functions.significance import normal_p_value, t_p_value
from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize


def newey_west(
    df: DataFrame, y: str, x: str, order: str, by: Sequence[str], lags: int
) -> DataFrame:
    """Estimate the slope of ``y`` on ``x`` with a Newey-West (1987) standard error.

    Returns ``n``, ``slope``, ``slope_se``, ``z`` and ``p_value`` for each series with at least 3
    rows and non-constant ``x``. Uses Bartlett weights and normal p-values, with no small-sample
    correction.

    The weighted sum over pairs of scores equals the sum of the squared totals of all windows of
    ``lags + 1`` scores that overlap the series, divided by ``lags + 1``. A window's total is the
    difference of two cumulative sums, so the runtime is linear regardless of ``lags``.
    """
    window = Window.partitionBy(*by).orderBy(order)
    full_window, width = whole(window), lags + 1

    def demean(name: str) -> Column:
        varies = has_variation(
            F.min(name).over(full_window), F.max(name).over(full_window)
        )
        return F.when(varies, F.col(name) - F.avg(name).over(full_window)).otherwise(
            0.0
        )

    dx = F.col("_dx")
    dy = F.col("_dy")
    cum_score = F.col("_running")
    rolling_sum = cum_score - F.lag(cum_score, width, 0.0).over(window)
    # Scores sum to 0, so a window extending past the last row sums to the negated cumulative sum.
    boundary_term = F.when(
        F.lead(order, width).over(window).isNull(), cum_score
    ).otherwise(0.0)
    window_sums = (
        df.select(*by, order, demean(x).alias("_dx"), demean(y).alias("_dy"))
        .withColumn("_sxx", F.sum(dx * dx).over(full_window))
        .withColumn("slope", F.try_divide(F.sum(dx * dy).over(full_window), "_sxx"))
        .withColumn(
            "_running",
            F.sum(dx * (dy - F.col("slope") * dx)).over(cumulative_window(window)),
        )
        .withColumn("_squares", F.pow(rolling_sum, 2) + F.pow(boundary_term, 2))
    )
    fits = window_sums.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.max("slope").alias("slope"),
        F.try_divide(F.sqrt(F.sum("_squares") / width), F.max("_sxx")).alias(
            "slope_se"
        ),
    )
    return (
        fits.filter((F.col("n") >= 3) & F.col("slope").isNotNull())
        .withColumn("z", F.try_divide("slope", "slope_se"))
        .withColumn("p_value", normal_p_value("z"))
    )


def walk_forward(
    df: DataFrame,
    y: str,
    x: str,
    order: str,
    by: Sequence[str],
    delay: int,
    min_history: int,
) -> DataFrame:
    """Forecast each row's ``y`` from an expanding window that ends ``delay`` rows before it.

    Adds ``line_forecast`` (the least-squares prediction) and ``mean_forecast`` (the window mean).
    Rows whose window has fewer than ``min_history`` rows or a constant ``x`` are dropped. Moments
    are updated incrementally, so all refits take a single pass.
    """
    history = preceding_window(Window.partitionBy(*by).orderBy(order), delay)
    slope = F.try_divide(F.covar_pop(x, y).over(history), F.var_pop(x).over(history))
    mean = F.avg(y).over(history)
    has_min_history = F.count("*").over(history) >= min_history
    forecasts = df.withColumns(
        {
            "line_forecast": mean + slope * (F.col(x) - F.avg(x).over(history)),
            "mean_forecast": mean,
            "_usable": has_min_history
            & has_variation(F.min(x).over(history), F.max(x).over(history)),
        }
    )
    return forecasts.filter("_usable").drop("_usable")


def block_bootstrap(
    df: DataFrame,
    y: str,
    x: str,
    order: str,
    by: Sequence[str],
    block: int,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Estimate confidence intervals for the slope with a calibrated circular block bootstrap.

    Each replicate concatenates random blocks of ``block`` consecutive rows (the overlap length),
    preserving within-block dependence (Politis and Romano, 1992). Plain percentile intervals are
    too narrow for three reasons, all corrected here: block boundaries lose up to a third of the
    variance, the fit uses one of the ``n_blocks`` degrees of freedom, and a variance estimated from
    few blocks is itself uncertain, as in Student's t. The interval therefore widens without limit
    as a series shrinks to one block, and is unbounded at or below that length.

    Returns ``n``, ``n_blocks``, ``slope``, ``slope_se``, ``ci_low`` and ``ci_high`` for each series
    with at least 3 rows and non-constant ``x``. Sampling depends only on the seed and series key.
    """
    stat_names = ("n_blocks", "slope", "slope_se", "ci_low", "ci_high")
    variance_ratio = (2 + 1 / block**2) / 3

    # Nest the helpers so they are serialized with the task and depend only on NumPy and Arrow.
    def compute_slopes(sums: np.ndarray, n: int) -> np.ndarray:
        sx, sy, sxx, sxy = sums.T
        centred_sxx = sxx - sx * sx / n
        varies = centred_sxx > FLOAT_TOLERANCE * sxx
        return (sxy - sx * sy / n)[varies] / centred_sxx[varies]

    def estimate_se_and_margin(
        terms: np.ndarray, slope: float, rng: np.random.Generator
    ) -> tuple:
        n, dof = len(terms), len(terms) / block - 1
        if dof <= 0:
            return np.inf, np.inf
        cum_sums = np.cumsum(np.vstack([np.zeros(4), terms, terms]), axis=0)
        lengths = np.diff([*range(0, n, block), n])
        starts = rng.integers(n, size=(replicates, lengths.size))
        slopes = compute_slopes(
            (cum_sums[starts + lengths] - cum_sums[starts]).sum(axis=1), n
        )
        scaled_sq_errors = np.square(slopes - slope) * (dof + 1) / variance_ratio
        chi2_samples = np.maximum(
            rng.chisquare(dof, scaled_sq_errors.size), np.finfo(float).tiny
        )
        margin = np.quantile(
            np.sqrt(scaled_sq_errors) / np.sqrt(chi2_samples), confidence
        )
        return np.sqrt(scaled_sq_errors.mean() / dof), margin

    def bootstrap_series(key: tuple, series: pa.Table) -> pa.Table:
        series, n = series.sort_by(order), series.num_rows
        xs, ys = (series[name].to_numpy() - series[name][0].as_py() for name in (x, y))
        terms = np.column_stack([xs, ys, xs * xs, xs * ys])
        values = [None] * len(stat_names)
        for slope in compute_slopes(terms.sum(axis=0, keepdims=True), n):
            rng = np.random.default_rng(
                [seed, zlib.crc32("|".join(map(str, key)).encode())]
            )
            slope_se, margin = estimate_se_and_margin(terms, slope, rng)
            values = [n / block, slope, slope_se, slope - margin, slope + margin]
        return pa.table(
            {name: series[name][:1] for name in by}
            | {"n": [n]}
            | {
                name: pa.array([value], pa.float64())
                for name, value in zip(stat_names, values)
            }
        )

    schema = StructType([df.schema[name] for name in by]).add("n", "long")
    for name in stat_names:
        schema.add(name, "double")
    pairs = df.select(*by, order, F.col(x).cast("double"), F.col(y).cast("double"))
    intervals = pairs.groupBy(*by).applyInArrow(bootstrap_series, schema)
    return intervals.filter((F.col("n") >= 3) & F.col("slope").isNotNull())


def pooled_slope(df: DataFrame, y: str, x: str, by: Sequence[str]) -> DataFrame:
    """Estimate a common slope with series fixed effects and standard errors clustered by series.

    Clustering allows for arbitrary dependence within a series. Returns one row with ``n_series``,
    ``n``, ``slope``, the within-series ``r_squared``, ``slope_se`` and the ``p_value`` of a t-test
    with ``n_series - 1`` degrees of freedom.
    """
    n = F.count("*")
    moments = materialize(
        df.groupBy(*by).agg(
            n.alias("n"),
            (n * F.var_pop(x)).alias("xx"),
            (n * F.covar_pop(x, y)).alias("xy"),
            F.when(has_variation(F.min(y), F.max(y)), n * F.var_pop(y))
            .otherwise(0.0)
            .alias("yy"),
        )
    ).withColumn("xy", F.when(F.col("yy") > 0, F.col("xy")).otherwise(0.0))
    slope = safe_divide(F.sum("xy"), F.sum("xx"))
    scores = F.col("xy") - F.col("common") * F.col("xx")
    fit = lookup_join(moments, moments.agg(slope.alias("common"))).agg(
        n.alias("n_series"),
        total("n").alias("n"),
        slope.alias("slope"),
        safe_divide(slope * F.sum("xy"), F.sum("yy")).alias("r_squared"),
        safe_divide(
            F.sqrt(F.sum(scores * scores) * safe_divide(n, n - 1)), F.sum("xx")
        ).alias("slope_se"),
    )
    return fit.withColumn(
        "p_value", t_p_value(safe_divide("slope", "slope_se"), F.col("n_series") - 1)
    )
