"""Test slot-decomposed hard negative mining against a brute-force ranking for each anchor."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge.llm import expected_sql, queries
from tallyforge.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.comparison import assert_matches_sql
from tests.helpers import table
from tests.llm.corpora import collect_multiset, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_triples(rows, anchor_modulus, config):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e100 for x in vector)
    ]
    triples = Counter()
    for index, (anchor, anchor_vector, anchor_label) in enumerate(valid_rows):
        if anchor % anchor_modulus:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows[:index] + valid_rows[index + 1 :]
        )
        positives = [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ]
        for positive, positive_score in positives[: config.positives]:
            lower, upper = (
                config.lowest_percent * positive_score,
                config.highest_percent * positive_score,
            )
            negatives = [
                (n, -s)
                for s, n, same_label in ranked
                if not same_label and lower <= -100 * s <= upper
            ]
            for rank, (negative, score) in enumerate(negatives[: config.negatives], 1):
                triples[anchor, positive, rank, negative, positive_score, score] += 1
    return triples


def collect_hard_negatives(
    spark, rows, anchor_modulus, config=MiningConfig(), **options
):
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "is_anchor", "vector", "score"
    )
    return collect_multiset(
        mine_hard_negatives(
            embeddings, F.col("vec_id") % anchor_modulus == 0, config, **options
        )
    )


@pytest.mark.parametrize("block_components", [200, 1 << 21])
@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(7, 2, 0, 100, 2)])
def test_matches_brute_force_for_any_block_size(spark, mining, block_components):
    rng = random.Random(0)
    labels = ["hot"] * 15 + [*map(str, range(30))]
    rows = [
        (n, [rng.gauss(0, 1) for _ in range(4)], rng.choice(labels))
        for n in rng.sample(range(-300, 300), 400)
    ]
    expected = reference_triples(rows, 5, mining)
    assert len(expected) > 500
    assert (
        collect_hard_negatives(
            spark, rows, 5, mining, block_components=block_components
        )
        == expected
    )


def test_score_window_is_inclusive_and_spans_lower_slots(spark):
    positives = [(1, [100], "a"), (2, [60], "a"), (3, [0], "a"), (4, [-20], "a")]
    negatives = [(n, [n - 20], "b") for n in (116, 115, 77, 70, 69, 50, 49, 20, 5)]
    actual = collect_hard_negatives(
        spark, [(0, [1], "a"), *positives, *negatives], 1000, MiningConfig(scale=1)
    )
    assert sorted((row[1], row[2], row[5]) for row in actual) == [
        *[(1, 1, 95), (1, 2, 57), (1, 3, 50)],
        *[(2, 1, 57), (2, 2, 50), (2, 3, 49)],
        (3, 1, 0),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(n, [rng.random(), rng.random()], "ab"[n % 2]) for n in range(30)]
    invalid = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0], [1e300, 0.5]]
    edge_cases = [[], [0.0, 0.0], [0.9], [0.5] * 3000, [1_000_000.004, 2_000_000.3]]
    rows += [
        (40 + n, vector, "ab"[n % 2])
        for n, vector in enumerate((invalid + edge_cases) * 3)
    ]
    rows += [
        (81, [1_000_000.004, 1_700_000.3], "a"),
        (82, [900_000.1, 1_300_000.7], "b"),
    ]
    rows += [
        (None, [0.7, 0.7], "a"),
        (90, [0.7, 0.7], None),
        rows[3],
        rows[3],
        (4, [0.3], "b"),
    ]
    assert collect_hard_negatives(spark, rows, 1) == reference_triples(
        rows, 1, MiningConfig()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [(0, [], "a")], [(1, [1.0], "a")]]
)
def test_returns_no_rows_without_anchors_or_candidates(spark, rows):
    assert not collect_hard_negatives(spark, rows, 2)


def test_rejects_inverted_score_window(spark):
    with pytest.raises(ValueError, match="window"):
        collect_hard_negatives(
            spark, [], 1, MiningConfig(lowest_percent=95, highest_percent=50)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.hard_negatives(spark, sample_dir)
    assert result_df.count() > 0
    assert_matches_sql(result_df, expected_sql.HARD_NEGATIVES, sample_dir)
