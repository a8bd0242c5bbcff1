"""Tests for bracket-based exact quantile selection, using NumPy as the reference."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyforge.operators import quantiles
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.plans.crm.queries import crm_clean_calls
from tests.helpers import get_executed_plan, jobs_run, table

QUANTILE_PROBABILITIES = {
    "least": Fraction(0),
    "p1": Fraction(1, 100),
    "third": Fraction(1, 3),
    "median": Fraction(1, 2),
    "most": Fraction(1),
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "skewed": rng.lognormal(0, 3, 60_000),
        "sorted": np.arange(30_001.0),
        "one hot value": np.append(np.full(20_000, 7.0), rng.normal(7, 1, 20_000)),
        "two halves": np.repeat([-1.0, 1.0], 10_000),
        "few values": rng.integers(0, 9, 10_000).astype(float),
        None: rng.normal(size=9_999),
        **{f"of {size}": rng.normal(size=size) for size in range(1, 6)},
    }


def assert_matches_numpy_quantiles(spark, groups, **options):
    names = [name for name, values in groups.items() for _ in values]
    df = spark.createDataFrame(
        pa.table({"g": names, "v": np.hstack(list(groups.values()))})
    )
    actual = exact_quantiles(
        df, "v", QUANTILE_PROBABILITIES, ["g"], **options
    ).collect()
    assert {row.g: row.n for row in actual} == {
        name: len(groups[name]) for name in groups
    }
    for name, _, *values in actual:
        expected = np.quantile(
            groups[name], list(map(float, QUANTILE_PROBABILITIES.values()))
        )
        assert values == pytest.approx(expected, rel=1e-12), name


@pytest.mark.parametrize("bracket_rows", [quantiles.BRACKET_ROWS, 50])
def test_quantiles_are_exact_regardless_of_bracket_size(spark, groups, bracket_rows):
    assert_matches_numpy_quantiles(spark, groups, bracket_rows=bracket_rows)


def test_quantiles_are_exact_when_brackets_exceed_broadcast_limit(
    spark, groups, monkeypatch
):
    monkeypatch.setattr(quantiles, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_numpy_quantiles(spark, groups)


def test_quantiles_ignore_nan_and_include_infinity(spark):
    df = table(
        spark, "v double", [(None,), (float("nan"),), (1.0,), *[(float("inf"),)] * 3]
    )
    probabilities = {"median": Fraction(1, 2)}
    assert exact_quantiles(df, "v", probabilities).collect() == [(4, float("inf"))]
    assert exact_quantiles(df.limit(2), "v", probabilities).collect() == [(0, None)]
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(df, "v", {"beyond": Fraction(3, 2)})


def test_call_imputation_runs_few_jobs_without_sorting(spark, sample_dir):
    with jobs_run(spark) as jobs:
        plan = get_executed_plan(crm_clean_calls(spark, sample_dir))
    assert len(jobs) <= 10 and "Sort" not in plan
