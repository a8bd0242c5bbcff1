"""Test document statistics, boosted trees against naive references, and held-out accuracy."""

import math
import random
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyforge.llm import queries
from tallyforge.llm.boosting import BoostingConfig, fit_forest
from tallyforge.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from tests.helpers import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(rng):
    """Generate deliberately corrupted text to use as a low-quality example."""
    words = generate_text(rng, rng.randint(30, 90)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60]
    )


def test_document_statistics_match_hand_computed_values():
    stats = compute_document_statistics(
        pa.array(["", "Go go #1!\nlonger.\nlonger.", ""])
    )
    assert all(values[0] == values[2] == 0 for values in stats.values())
    assert {name: values[1] for name, values in stats.items()} == pytest.approx(
        {
            "n_bytes": 25,
            "lower_case_share": 15 / 25,
            "upper_case_share": 1 / 25,
            "digit_share": 1 / 25,
            "space_share": 4 / 25,
            "punctuation_share": 2 / 25,
            "exclamation_share": 1 / 25,
            "symbol_share": 1 / 25,
            "non_ascii_share": 0,
            "n_words": 5,
            "longest_word": 7,
            "mean_word_length": 21 / 5,
            "short_word_share": 3 / 5,
            "lettered_word_share": 4 / 5,
            "stutter_share": 2 / 5,
            "distinct_word_share": 3 / 5,
            "commonest_word_share": 2 / 5,
            "distinct_pair_share": 1,
            "n_lines": 3,
            "mean_line_length": 23 / 3,
            "finished_line_share": 1,
            "distinct_line_share": 2 / 3,
        }
    )


def test_forest_learns_feature_interaction_and_matches_per_row_traversal():
    rng = np.random.default_rng(0)
    rows = np.column_stack([rng.normal(size=(4000, 3)), np.ones(4000)])
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.5)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], BoostingConfig(trees=30, depth=3))
    probs = forest.probabilities(rows[3000:])
    assert ((probs > 0.5) == labels[3000:]).mean() > 0.97

    for row, prob in zip(rows[3000:3020], probs):
        margin = forest.bias
        for features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert prob == pytest.approx(1 / (1 + math.exp(-margin)))


def test_stump_leaf_values_equal_newton_step():
    rows = np.arange(10.0)[:, None]
    labels = np.repeat([0.0, 1.0], 5)
    stump = fit_forest(rows, labels, BoostingConfig(trees=1, depth=1, learning_rate=1))
    assert (stump.bias, stump.thresholds[0, 0]) == (0, 4.5)
    assert stump.leaves[0] == pytest.approx([-2.5 / 2.25, 2.5 / 2.25])


def test_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    config = BoostingConfig(trees=3, depth=3)
    rows = rng.integers(0, 9, (500, 4)).astype(float)
    labels = (rows[:, 0] * rows[:, 1] + rng.normal(0, 9, 500) > 3 * rows[:, 2]).astype(
        float
    )
    forest = fit_forest(rows, labels, config)

    def grow_tree(node_mask, depth, probs):
        def compute_leaf_value(mask):
            return (labels - probs)[mask].sum() / (
                (probs * (1 - probs))[mask].sum() + 1
            )

        def score_split(split):
            return sum(
                compute_leaf_value(mask) * (labels - probs)[mask].sum()
                for mask in split
            )

        splits = (
            [node_mask & (x <= threshold), node_mask & (x > threshold)]
            for x in rows.T
            for threshold in range(9)
        )
        valid_splits = [
            split for split in splits if depth and min(map(np.sum, split)) >= 5
        ]
        best_split = max([[node_mask], *valid_splits], key=score_split)
        if len(best_split) == 1:
            return node_mask * compute_leaf_value(node_mask)
        return sum(grow_tree(mask, depth - 1, probs) for mask in best_split)

    margins = np.full(500, forest.bias)
    for _ in range(config.trees):
        margins += 0.1 * grow_tree(
            np.ones(500, bool), config.depth, 1 / (1 + np.exp(-margins))
        )
    np.testing.assert_allclose(forest.probabilities(rows), 1 / (1 + np.exp(-margins)))


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_corrupted_text(rng)
            if n % 4 == 0
            else generate_text(rng, rng.randint(30, 90))
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    docs = documents(spark, texts)
    model = train_quality_model(
        docs, table(spark, LABELS_SCHEMA, labels), max_training_rows=200
    )

    noisy_labels = [
        *labels,
        (None, 1),
        (1, None),
        (2, 7),
        *((n, 0) for n in range(1000, 1500)),
    ]
    noisy_model = train_quality_model(
        with_conflicting_columns(docs.union(docs).repartition(3), "label", "quality"),
        with_conflicting_columns(
            table(spark, LABELS_SCHEMA, labels + noisy_labels), "text"
        ),
        max_training_rows=200,
    )
    assert all(np.array_equal(*pair) for pair in zip(model, noisy_model))

    unseen_texts = [
        *EDGE_CASE_TEXTS,
        generate_corrupted_text(rng),
        generate_text(rng, 50),
        generate_text(rng, 200_000),
    ] * 2
    actual = score_quality(
        with_conflicting_columns(documents(spark, unseen_texts), "score"), model
    ).collect()
    assert_conflicting_columns_preserved(actual)
    scores = [row.score for row in actual]
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert scores[0] == scores[1] and scores[:13] == scores[13:]
    assert scores[10] < 0.1 and scores[11] > 0.9
    assert score_quality(docs.limit(0), model).collect() == []


def test_scores_default_to_one_half_without_training_data(spark):
    docs = documents(spark, ["some text", None])
    model = train_quality_model(docs, table(spark, LABELS_SCHEMA, []))
    assert [row[2:] for row in score_quality(docs, model, 0.5).collect()] == [
        (0.5, 1)
    ] * 2


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, tmp_path):
    predictions = queries.quality_scores(spark, sample_dir).toArrow().to_pandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert len(predictions) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    is_held_out = labels.doc_id.isin(held_out.doc_id).astype(int)
    labels.assign(quality=labels.quality ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    rescored_df = queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(rescored_df.collect()) == dict(
        zip(predictions.doc_id, predictions.score)
    )
