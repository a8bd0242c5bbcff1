"""P-values and confidence intervals.

Spark has no error or beta function, but it bundles Apache Commons Math, which ``try_reflect``
calls within the JVM. Tail probabilities are computed directly rather than as ``1 - CDF``, so very
small p-values keep their precision. Apply these functions to aggregated rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column

# Smaller p-values are close to underflow and are reported as 0.
MIN_P_VALUE = 1e-300


def _tail_probability(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    p_value = F.try_reflect(java_class, F.lit(method), *args).cast("double")
    return (
        F.when(args[0].isNull(), None)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return _tail_probability("Erf", "erfc", F.abs(z) / math.sqrt(2))


def t_p_value(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return the two-sided p-value under Student's t-distribution."""
    t = as_column(t)
    dof = as_column(degrees_of_freedom).cast("double")
    beta_x = F.try_divide(dof, dof + t * t)
    return _tail_probability("Beta", "regularizedBeta", beta_x, dof / 2, F.lit(0.5))


def proportion_p_value(
    successes: ColumnOrName, trials: ColumnOrName, expected: float = 0.5
) -> Column:
    """Return the two-sided z-test p-value for a success rate against ``expected``.

    Uses the sample variance. A rate of 0 or 1 has zero variance, so z is infinite and the p-value
    is 0.
    """
    rate = F.try_divide(successes, trials)
    z = F.try_divide(rate - expected, F.sqrt(F.try_divide(rate * (1 - rate), trials)))
    return F.when(rate.isin(0.0, 1.0), 0.0).otherwise(normal_p_value(z))


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, confidence: float = 0.95
) -> tuple[Column, Column]:
    """Return the Wilson (1927) score interval for a success rate.

    The lower bound is exactly 0 if no trials succeed; the upper bound is exactly 1 if all do.
    """
    n_successes = as_column(successes).cast("double")
    n = as_column(trials).cast("double")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    centre = n_successes + z * z / 2
    margin = z * F.sqrt(F.try_divide(n_successes * (n - n_successes), n) + z * z / 4)
    lower = F.when(n_successes == 0, 0.0).otherwise((centre - margin) / (n + z * z))
    upper = F.when(n_successes == n, 1.0).otherwise((centre + margin) / (n + z * z))
    return lower, upper
