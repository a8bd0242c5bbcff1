"""Test the convolutional classifier against naive loops, numerical gradients and held-out labels.

The "toxic" terms are nonsense words invented for these tests.
"""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyforge.llm import queries, toxicity
from tallyforge.llm.convolution import (
    Network,
    TrainingConfig,
    fit_network,
    compute_gradients,
)
from tallyforge.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    hash_words,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SCORED_SCHEMA = "doc_id long, lang string, score double"
SHORT_TEXTS = [
    "one",
    "",
    "one two",
    "Two, one; three four five one",
    "six " * 3 + "seven",
]


@pytest.fixture(scope="module")
def random_network():
    sample_normal = np.random.default_rng(0).normal
    kernels = [sample_normal(size=(width, 3, 4)) for width in (1, 2, 4)]
    biases, output_weights = sample_normal(size=(2, 3, 2, 3))
    return Network(
        sample_normal(size=(50, 4)),
        kernels,
        biases,
        output_weights / 9,
        sample_normal(size=1),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 40)} {'zarg' * (n % 4 == 0)} {generate_text(rng, 40)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (4, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, ""]), "label", "place"
    )
    return train_toxicity_model(
        docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text")
    )


def test_forward_pass_matches_reference(random_network):
    def reference_probability(text):
        vectors = random_network.embeddings[
            hash_words(pa.array([text]), 50).buckets
        ].sum(axis=1)
        margin = 0
        for index in np.ndindex(random_network.biases.shape):
            width_index, rank, filter_index = index
            weights = random_network.kernels[width_index][:, filter_index]
            responses = [
                sum(map(np.dot, weights, vectors[start:]))
                for start in range(len(vectors))
            ]
            pooled = sorted(responses + [-np.inf] * 2, reverse=True)[rank]
            margin += random_network.output[index] * max(
                pooled + random_network.biases[index], 0
            )
        return 1 / (1 + np.exp(-margin - random_network.intercept[0]))

    actual = random_network.probabilities(hash_words(pa.array(SHORT_TEXTS), 50))
    assert actual == pytest.approx(list(map(reference_probability, SHORT_TEXTS)))


def test_gradients_match_finite_differences(random_network):
    texts = hash_words(pa.array(SHORT_TEXTS), 50)
    labels = np.array([1, 0, 0, 1, 0])

    def compute_loss(weights, index, delta):
        weights[index] += delta
        probs = random_network.probabilities(texts)
        weights[index] -= delta
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    buckets, bucket_grads, dense_grads = compute_gradients(
        random_network, texts, labels
    )
    embedding_grads = np.zeros_like(random_network.embeddings)
    np.add.at(embedding_grads, buckets, bucket_grads)
    all_weights = [random_network.embeddings, *random_network.dense_weights()]
    for weights, grad in zip(all_weights, [embedding_grads, *dense_grads]):
        for index in np.ndindex(weights.shape):
            numerical_grad = (
                compute_loss(weights, index, 1e-6) - compute_loss(weights, index, -1e-6)
            ) / 2e-6
            assert grad[index] == pytest.approx(numerical_grad, abs=1e-6)


def test_wider_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    phrases = [("blue", "zarg"), ("blue zarg", "")]
    texts = [
        " ".join(f"{generate_text(rng, 6)} {part}" for part in phrases[label])
        for label in labels
    ]
    hashed = hash_words(pa.array(texts), 4096)
    train_idx = np.r_[:1000]
    test_idx = np.r_[1000:1200]
    network = fit_network(
        hashed.take(train_idx), labels[train_idx], TrainingConfig(buckets=4096)
    )
    assert (
        (network.probabilities(hashed.take(test_idx)) > 0.5) == labels[test_idx]
    ).mean() > 0.97


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(2), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} zarg",
        "vin «ZARG»!",
        "vin «ZARG»!",
    ]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score"), model
    ).collect()
    scores = [row.score for row in actual]
    assert_conflicting_columns_preserved(actual)
    assert scores[0] == scores[1] and scores[-1] == scores[-2]
    assert all(0 <= score < 0.7 for score in scores[:-3])
    assert all(0.7 < score <= 1 for score in scores[-3:])
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["zarg", None])
    constant_model = train_toxicity_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert [
        row.score for row in score_toxicity(docs, constant_model).collect()
    ] == pytest.approx([score] * 2)


@pytest.mark.parametrize(
    ("limits", "n_drawn"),
    [({"max_training_rows": 7}, 7), ({"max_training_bytes": 100}, 11)],
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, monkeypatch, limits, n_drawn
):
    monkeypatch.setattr(
        toxicity, "fit_network", lambda texts, *_: np.diff(texts.bounds).tolist()
    )
    docs = documents(spark, ["a b c d e"] * 50)
    labels_df = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(50)])
    assert train_toxicity_model(docs.union(docs), labels_df, **limits) == [5] * n_drawn


def test_calibrated_thresholds_maximise_f1_per_language(spark):
    rng = np.random.default_rng(3)
    score_midpoints = {"sure": 0.8, "shy": 0.3, None: 0.5}
    cases = [
        (
            lang,
            float(np.clip(rng.normal(midpoint + 0.1 * (2 * toxic - 1), 0.08), 0, 1)),
            toxic,
        )
        for lang, midpoint in score_midpoints.items()
        for toxic in [0] * 150 + [1] * 50
    ]

    def find_best_threshold(lang):
        scores, toxic = np.array([case[1:] for case in cases if case[0] == lang]).T
        candidates = (
            (
                2 * toxic[predicted].sum() / (predicted.sum() + toxic.sum()),
                -abs(percent / 100 - 0.7),
                percent / 100,
            )
            for percent in range(1, 100)
            for predicted in [scores >= percent / 100]
        )
        return (lang, *max(candidates)[::-2])

    expected = list(map(find_best_threshold, [None, "shy", "sure"]))
    cases += [("rare", 0.2, 1), ("rare", 0.75, 0), ("shy", None, 1)]
    scored_df = with_conflicting_columns(
        table(spark, SCORED_SCHEMA, [(n, *c[:2]) for n, c in enumerate(cases)]), "step"
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, case[2]) for n, case in enumerate(cases)]
    )
    thresholds_df = calibrate_thresholds(
        scored_df.union(scored_df.limit(99)), labels_df
    )
    assert collect_sorted_rows(thresholds_df) == expected

    threshold_by_lang = {"rare": 0.7} | {
        lang: threshold for lang, threshold, _ in expected
    }
    flagged = flag_toxic(
        scored_df.withColumn("threshold", scored_df.doc_id), thresholds_df
    ).collect()
    assert_conflicting_columns_preserved(flagged)
    assert [(row.threshold, row.flagged) for row in sorted(flagged)] == [
        (threshold_by_lang[lang], (score or 0) >= threshold_by_lang[lang])
        for lang, score, _ in cases
    ]
    assert calibrate_thresholds(scored_df.limit(0), labels_df).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    docs, labels = (
        pd.read_parquet(f"{large_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    predictions = (
        queries.toxicity_scores(spark, large_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert (
        len(predictions) == len(docs)
        and predictions.predicted.eq(predictions.score >= 0.7).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in predictions.doc_id
    ]
    for prediction_col in ("predicted", "flagged"):
        fpr, recall = (
            predictions[predictions.held_out]
            .merge(labels)
            .groupby("toxic")[prediction_col]
            .mean()
        )
        assert fpr < 0.01 and recall > 0.9

    is_held_out = labels.doc_id.isin(predictions.doc_id[predictions.held_out])
    labels.assign(toxic=labels.toxic ^ is_held_out).astype(int).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs.assign(lang="other", source="other").to_parquet(tmp_path / "documents.parquet")
    rescored = queries.toxicity_scores(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    np.testing.assert_allclose(rescored["score"], predictions.score, rtol=1e-5)
