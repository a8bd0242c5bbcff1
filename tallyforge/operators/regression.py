"""Single-pass correlation and least squares regression for any number of groups.

Statistics are computed from mergeable moments and are null when undefined (constant or collinear
inputs, too few rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column
from tallyforge.functions.numbers import FLOAT_TOLERANCE, has_variation
from tallyforge.functions.significance import t_p_value


def correlation_matrix(
    df: DataFrame, series: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair ``a``, ``b`` of the named columns.

    Rows with a null in any of the columns are dropped; ``n`` counts the remaining rows.
    """
    moments = _moments(df, list(series.values()), by)
    entries = [
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), _correlation(i, j).alias("r")
        )
        for i, a in enumerate(series)
        for j, b in enumerate(series)
    ]
    return moments.select(*by, "n", F.inline(F.array(*entries)))


def fit_line(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, ignoring rows where either is null.

    Returns ``n``, ``x_min``, ``x_max``, ``y_mean``, ``r``, ``intercept``, ``slope``, ``r_squared``,
    the classical ``slope_se``, its two-sided t-test ``p_value``, and any additional ``aggregates``
    computed over the same rows.
    """
    n = F.col("n")
    slope = F.try_divide(_co(0, 1), _co(1, 1))
    raw_rss = _co(0, 0) - slope * _co(0, 1)
    rss = F.when(raw_rss > FLOAT_TOLERANCE * _co(0, 0), raw_rss).otherwise(0.0)
    fits = _moments(df, [y, x], by, **aggregates).select(
        *by,
        n,
        *aggregates,
        F.col("_min1").alias("x_min"),
        F.col("_max1").alias("x_max"),
        F.col("_mean0").alias("y_mean"),
        _correlation(0, 1).alias("r"),
        (F.col("_mean0") - slope * F.col("_mean1")).alias("intercept"),
        slope.alias("slope"),
        F.pow(_correlation(0, 1), 2).alias("r_squared"),
        F.when(n > 2, F.sqrt(F.try_divide(rss, (n - 2) * _co(1, 1)))).alias("slope_se"),
    )
    return fits.withColumn(
        "p_value", t_p_value(F.try_divide("slope", "slope_se"), n - 2)
    )


def fit_controlled(
    df: DataFrame, y: str, x: str, controls: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``y`` on ``x`` and ``controls``; return the ``slope`` of ``x`` and ``r_squared``.

    The controls are partialled out of the co-moments one at a time (the Frisch-Waugh-Lovell
    theorem), so no matrix has to be collected to the driver.
    """
    n_variables = 2 + len(controls)
    moments = _moments(df, [y, x, *controls], by)
    moments = moments.withColumns(
        {f"_spread{i}": _co(i, i) for i in range(n_variables)}
    )

    def rss_or_null(i: int) -> Column:
        return F.when(_co(i, i) > FLOAT_TOLERANCE * F.col(f"_spread{i}"), _co(i, i))

    for control in reversed(range(2, n_variables)):
        moments = moments.withColumns(
            {
                f"_co{i}_{j}": _co(i, j)
                - _co(i, control) * _co(j, control) / rss_or_null(control)
                for i, j in combinations_with_replacement(range(control), 2)
            }
        )
    slope = _co(0, 1) / rss_or_null(1)
    r_squared = 1 - F.try_divide(_co(0, 0) - slope * _co(0, 1), "_spread0")
    return moments.select(*by, "n", slope.alias("slope"), r_squared.alias("r_squared"))


def integer_regression_slopes(
    y_total: str, x1: str, x2: str, rows: str
) -> tuple[Column, Column]:
    """Return aggregates for both slopes of a two-predictor regression, null if it is singular.

    Each input row summarizes ``rows`` observations with the same integer ``x1`` and ``x2``, whose
    responses sum to ``y_total``. Moments are summed as exact decimals, so predictors with large
    values and low variance, such as dates, are not mistaken for collinear ones.
    """
    has_both = F.isnotnull(x1) & F.isnotnull(x2)
    weight, y = (
        F.when(has_both, F.col(name).cast("decimal(38,0)")) for name in (rows, y_total)
    )

    def co_moment(weighted: Column, x: str) -> Column:
        product_of_sums = F.sum(weighted) * F.sum(weight * F.col(x))
        return (F.sum(weight) * F.sum(weighted * F.col(x)) - product_of_sums).cast(
            "double"
        )

    s11, s22 = (co_moment(weight * F.col(x), x) for x in (x1, x2))
    s1y, s2y = (co_moment(y, x) for x in (x1, x2))
    s12 = co_moment(weight * F.col(x1), x2)
    determinant = s11 * s22 - s12 * s12
    determinant = F.when(determinant > FLOAT_TOLERANCE * s11 * s22, determinant)
    return (
        (s1y * s22 - s2y * s12) / determinant,
        (s2y * s11 - s1y * s12) / determinant,
    )


def evaluate_line(x: ColumnOrName) -> Column:
    """Return the predicted value at ``x`` from each row's ``intercept`` and ``slope``."""
    return F.col("intercept") + F.col("slope") * as_column(x)


def line_points(
    fits: DataFrame, n_points: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Generate evenly spaced ``point``, ``x`` and ``y`` rows for each :func:`fit_line` result."""
    exploded = fits.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    x = F.col("x_min") + F.col("point") * (F.col("x_max") - F.col("x_min")) / (
        n_points - 1
    )
    return exploded.select(*by, "point", x.alias("x"), evaluate_line(x).alias("y"))


def _moments(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Compute the count, means, min/max and centred cross-product sums, indexed from 0."""
    variables = {
        f"_v{i}": as_column(column).cast("double") for i, column in enumerate(columns)
    }
    names = list(variables)
    agg_exprs = {"n": F.count("*"), **aggregates}
    for i, name in enumerate(names):
        agg_exprs |= {
            f"_mean{i}": F.avg(name),
            f"_min{i}": F.min(name),
            f"_max{i}": F.max(name),
        }
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    agg_exprs |= {f"_co{i}_{j}": F.covar_pop(names[i], names[j]) for i, j in pairs}

    non_null = df.withColumns(variables).dropna(subset=names)
    moments = non_null.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    # Merging partial moments leaves rounding error in a constant column's variance; reset it to 0.
    varies = [
        has_variation(F.col(f"_min{i}"), F.col(f"_max{i}")) for i in range(len(names))
    ]
    return moments.withColumns(
        {
            f"_co{i}_{j}": F.when(
                varies[i] & varies[j], _co(i, j) * F.col("n")
            ).otherwise(0.0)
            for i, j in pairs
        }
    )


def _co(i: int, j: int) -> Column:
    return F.col(f"_co{min(i, j)}_{max(i, j)}")


def _correlation(i: int, j: int) -> Column:
    r = F.try_divide(_co(i, j), F.sqrt(_co(i, i) * _co(j, j)))
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
