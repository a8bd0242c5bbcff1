"""Test running totals, medians and derived summaries against pure Python references."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyforge.operators.cleaning import fill_with_median
from tallyforge.operators.ordering import (
    cumulative_counts,
    first_per_key,
    running_peaks,
    running_totals,
)
from tallyforge.operators.summaries import exact_median, histogram, top_share
from tests.helpers import collect_sorted_rows, settings, table

EVENTS_SCHEMA = "id int, owner string, step double, amount bigint"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    owners = ["bot"] * 8 + [None, None, "", 'quo"te', "é", "z", "𝒳"]
    steps = [None, -1.5, 0.0, 0.0, 0.0, 1e-300, 2.0]
    return [
        (n, *map(rng.choice, (owners, steps, [None, -4, 1, 7]))) for n in range(3000)
    ]


def running_sums(events, grouped):
    sums, result = Counter(), []
    for event_id, owner, _, amount in sorted(
        events, key=lambda e: (e[2] is not None, e[2], e[0])
    ):
        group = owner if grouped else "all"
        sums[group] += amount or 0
        result.append((event_id, sums[group]))
    return sorted(result)


@pytest.mark.parametrize("by", [[], ["owner"]])
def test_running_totals_match_sequential_reference(spark, events, by):
    totals_df = running_totals(
        table(spark, EVENTS_SCHEMA, events), ["step", "id"], {"sum": "amount"}, by
    )
    assert collect_sorted_rows(totals_df.select("id", "sum")) == running_sums(
        events, bool(by)
    )


@pytest.mark.parametrize(
    "guide",
    [[], [(5, "bot", 0.0, 0)], [(n, "bot", 0.5 + n / 9999, 0) for n in range(6400)]],
)
def test_unrepresentative_boundary_sample_does_not_change_running_totals(
    spark, events, guide
):
    df = table(spark, EVENTS_SCHEMA, events)
    guide = table(spark, EVENTS_SCHEMA, guide)
    totals_df = running_totals(df, ["step", "id"], {"sum": "amount"}, ["owner"], guide)
    assert collect_sorted_rows(totals_df.select("id", "sum")) == running_sums(
        events, grouped=True
    )


def test_running_peaks_equal_max_running_totals(spark, events):
    sums = defaultdict(list)
    for event_id, running_total in running_sums(events, grouped=True):
        sums[events[event_id][1]].append(running_total)
    df = table(spark, EVENTS_SCHEMA, events)
    for sign in (1, -1):
        peaks_df = running_peaks(df, ["step", "id"], sign * F.col("amount"), ["owner"])
        expected = {owner: max(sign * value for value in sums[owner]) for owner in sums}
        assert dict(peaks_df.select("owner", "peak").collect()) == expected


def test_running_totals_are_correct_with_many_shuffle_partitions(spark):
    def make_ids_df(step):
        return spark.range(0, 3_600_000, step, 2).withColumn(
            "hot", F.col("id") < 2_400_000
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        numbered_df = running_totals(
            make_ids_df(60), ["id"], {"place": F.lit(1)}, ["hot"], guide=make_ids_df(1)
        )
        expected = F.col("id") / 60 + 1 - F.when(F.col("hot"), 0).otherwise(40_000)
        assert (
            numbered_df.agg(F.count_if(F.col("place") == expected)).first()[0] == 60_000
        )


def test_cumulative_counts_match_python_reference(spark, events):
    actual_df = cumulative_counts(
        table(spark, EVENTS_SCHEMA, events), "step", {"n": F.count("*")}, ["owner"]
    )
    counts = Counter((owner, step) for _, owner, step, _ in events if step is not None)

    def count_up_to(owner, limit):
        return sum(
            n for (group, step), n in counts.items() if group == owner and step <= limit
        )

    assert actual_df.columns == ["owner", "value", "n", "n_through", "n_total"]
    assert Counter(collect_sorted_rows(actual_df)) == Counter(
        (*key, n, count_up_to(*key), count_up_to(key[0], 2))
        for key, n in counts.items()
    )


def test_medians_are_exact_and_interpolated(spark):
    groups = {"even": [1, 2, 3, 10], "odd": [5, 1, 9], "tied": [2, 2, 2, 8]}
    groups |= {"one": [4], None: [0, 1]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        table(spark, "g string, v int", [*rows, ("none", None)]), "v", ["g"]
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(groups[name]) for name in groups
    }


def test_median_is_exact_with_many_distinct_values(spark):
    size = 100_000
    squares_df = spark.range(size).select((F.col("id") * F.col("id")).alias("v"))
    assert exact_median(squares_df, "v").first()[0] == statistics.median(
        n * n for n in range(size)
    )


@pytest.mark.parametrize(("exact", "filled"), [(True, 2.5), (False, 2.0)])
def test_median_imputation_skips_all_null_groups_and_null_keys(spark, exact, filled):
    observed = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), (None, 7.0)]
    df = table(
        spark, "g string, v double", [*observed, ("a", None), ("b", None), (None, None)]
    )
    actual_df = fill_with_median(df, "v", ["g"], exact)
    assert set(collect_sorted_rows(actual_df)) == {
        *observed,
        ("a", filled),
        ("b", None),
        (None, None),
    }


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", None, "undated"),
        ("a", 2, "later"),
        ("a", 1, None),
        ("b", None, "only"),
    ]
    actual_df = first_per_key(
        table(spark, "k string, t int, v string", rows), ["k"], ["t"]
    )
    assert collect_sorted_rows(actual_df) == [("a", 1, None), ("b", None, "only")]


def test_histogram_edges_are_exact_fractions(spark):
    values = range(3, 3 + 57)
    actual_df = histogram(
        table(spark, "v int", [(value,) for value in values]), "v", 40
    )
    expected = Counter(min(int(Fraction(value - 3, 56) * 40), 39) for value in values)
    assert dict(actual_df.select("bin", "n").collect()) == expected


def test_histogram_centers_unit_range_on_constant_value(spark):
    actual_df = histogram(table(spark, "v double", [(3.0,), (3.0,), (None,)]), "v", 2)
    assert collect_sorted_rows(actual_df) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([9, 1, 0, 0], (4, 0, 0, 10, 0.0)),
        ([7, 3, 3, 3, 1, 1, 1, 1, 0, 0, 0], (11, 2, 10, 20, 50.0)),
        ([0] * 5, (5, 1, 0, 0, None)),
    ],
)
def test_top_share_splits_ties_at_cutoff(spark, values, expected):
    assert (
        top_share(table(spark, "v int", [(value,) for value in values]), "v").first()
        == expected
    )
