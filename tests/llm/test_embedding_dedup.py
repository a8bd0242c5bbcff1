"""Test the epsilon grid order join against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import expected_sql, queries
from tallyforge.llm.embedding_dedup import (
    find_embedding_duplicates,
    find_candidate_interval_pairs,
    compute_principal_axes,
)
from tests.comparison import assert_matches_sql
from tests.helpers import table
from tests.llm.corpora import collect_multiset, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(vectors, labels, min_cosine):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & (labels[:, None] == labels)
    min_ids = np.arange(len(normalized))
    previous = None
    while not np.array_equal(min_ids, previous):
        min_ids, previous = (
            np.where(adjacency, min_ids[min_ids], len(normalized)).min(axis=1),
            min_ids,
        )
    ids = np.arange(len(normalized))
    return Counter(zip(ids, adjacency.sum(axis=1) - 1, min_ids, min_ids == ids))


@pytest.mark.parametrize(
    ("width", "min_cosine", "interval_rows"),
    [(3, 0.998, 700), (12, 0.93, 90), (12, 0.93, 2048)],
)
def test_matches_brute_force_for_any_interval_size(
    spark, width, min_cosine, interval_rows
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(300, width))
    vectors = centroids[rng.zipf(1.3, 1800) % 300] + 0.25 * rng.normal(
        size=(1800, width)
    )
    vectors[::5] = vectors[0]
    labels = (rng.random(1800) < 0.1).astype(int)
    df = table(
        spark, VECTORS_SCHEMA, list(zip(range(1800), vectors.tolist(), labels.tolist()))
    )
    result_df = find_embedding_duplicates(df, min_cosine, interval_rows=interval_rows)
    assert collect_multiset(result_df) == expected_groups(vectors, labels, min_cosine)


def test_prunes_distant_interval_pairs(spark):
    rows = [(0, 1, n, [n + offset]) for n in range(100) for offset in (0.0, 0.5)]
    sorted_df = table(
        spark, "label int, width int, `interval` long, place array<double>", rows
    )
    pairs = (
        find_candidate_interval_pairs(sorted_df, n_axes=1, epsilon=1.5)
        .select("low", "high")
        .collect()
    )
    assert sorted(pairs) == [
        (low, high) for low in range(100) for high in range(100)[low:][:3]
    ]


def test_first_principal_axis_maximizes_variance(spark):
    rows = [([5.0, offset, offset / 100],) for offset in (-2.0, -1.0, 1.0, 2.0)]
    axes = compute_principal_axes(table(spark, "vector array<double>", rows), 2)
    assert abs(axes[1, 0]) > 0.999
    assert axes.T @ axes == pytest.approx(np.eye(2))


def test_handles_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.93)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 1)]
    singletons += [
        (33, [1.0, 0.0, 0.0], 0),
        (34, make_unit_vector(0.93 - 1e-9), 0),
        (None, None, None),
    ]
    duplicates = {
        (3, 4, 1, False): [(3, [1.0, 0.0], 0)] * 2,
        (1, 4, 1, True): [(1, [1e300, 0.0], 0)],
        (None, 4, 1, False): [(None, [1e-300, 0.0], 0)],
        (4, 4, 1, False): [(4, make_unit_vector(0.93 + 1e-9), 0)],
        (5, 1, 5, True): [(5, [1.0] * 3000, 0)],
        (6, 1, 5, False): [(6, [2.0] * 2999 + [0.0], 0)],
    }
    df = table(
        spark,
        VECTORS_SCHEMA,
        [*singletons, *(row for rows in duplicates.values() for row in rows)],
    )
    expected = {(row[0], 0, row[0], True): 1 for row in singletons}
    expected |= {result: len(rows) for result, rows in duplicates.items()}
    assert (
        collect_multiset(
            find_embedding_duplicates(with_conflicting_columns(df, "vector", "kept"))
        )
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_embedding_duplicates(
            table(spark, VECTORS_SCHEMA, []), label=None
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, large_dir):
    result_df = queries.embedding_duplicates(spark, large_dir)
    assert_matches_sql(result_df, expected_sql.EMBEDDING_DUPLICATES, large_dir)
