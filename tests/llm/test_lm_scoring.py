"""Test cross-entropy difference scoring against pure-Python reference bigram models."""

import math
import random
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import lm_scoring, queries
from tallyforge.llm.lm_scoring import (
    score_documents,
    train_model_pair,
    train_on_flagged_corpus,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text):
    lowered = "".join(character.lower()[0] for character in text or "")
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", lowered)


def fit_reference_model(corpus, vocabulary):
    """Fit a bigram model and return a function computing a text's cross-entropy in bits per token."""

    def extract_bigrams(text):
        words = [word if word in vocabulary else "<unknown>" for word in tokenize(text)]
        return list(zip(["<start>", *words], words))

    bigram_counts = Counter(
        bigram for text in corpus for bigram in extract_bigrams(text)
    )
    context_counts, word_counts = (
        Counter(bigram[i] for bigram in bigram_counts.elements()) for i in (0, 1)
    )
    n_successors = Counter(context for context, _ in bigram_counts)
    n_tokens = bigram_counts.total()

    def probability(context, word):
        unigram_prob = (word_counts[word] + 1) / (n_tokens + len(vocabulary) + 1)
        if not context_counts[context]:
            return unigram_prob
        return (
            max(bigram_counts[context, word] - 1, 0)
            + n_successors[context] * unigram_prob
        ) / context_counts[context]

    assert sum(
        probability("<start>", word) for word in [*vocabulary, "<unknown>"]
    ) == pytest.approx(1)
    return lambda text: pd.Series(
        [-math.log2(probability(*bigram)) for bigram in extract_bigrams(text)]
    ).mean()


@pytest.mark.parametrize("min_share", [1e-6, 5e-4])
def test_losses_match_reference_on_regular_and_edge_case_rows(spark, min_share):
    rng = random.Random(0)
    target = [generate_text(rng, 150, "south") for _ in range(40)] + [None, ""]
    texts = [generate_text(rng, 100, lang) for lang in ("south", "north", "east") * 12]
    texts += [*EDGE_CASE_TEXTS, texts[2], generate_text(rng, 120_000)]
    vocabulary, frequent_words = set(), set()
    for corpus in (target, texts):
        counts = Counter(word for text in corpus for word in tokenize(text))
        min_count = max(2, min_share * counts.total())
        vocabulary |= {word for word, count in counts.items() if count >= 2}
        frequent_words |= {word for word, count in counts.items() if count >= min_count}
    models = fit_reference_model(target, vocabulary), fit_reference_model(
        texts, vocabulary
    )

    docs = with_conflicting_columns(documents(spark, texts), "score", "target")
    fitted = train_model_pair(documents(spark, target), docs, min_share=min_share)
    assert len(fitted.backoff.words) == len(frequent_words) <= 2 / min_share
    assert fitted.rare_words.count() == len(vocabulary - frequent_words)
    assert fitted.rare_pairs.isEmpty() == (min_share == 1e-6)
    actual = collect_sorted_rows(score_documents(docs, fitted))
    assert [row[:2] for row in actual] == [
        (n, len(tokenize(t))) for n, t in enumerate(texts)
    ]
    for row, text in zip(actual, texts):
        losses = [model(text) for model in models]
        expected = (
            pytest.approx((*losses, losses[0] - losses[1]), abs=1e-5)
            if row[1]
            else (None,) * 3
        )
        assert row[2:] == expected
    assert (
        max(row[4] for row in actual[:36:3]) < 0 < min(row[4] for row in actual[1:36:3])
    )


@pytest.mark.parametrize("min_share", [0.01, 1.0])
def test_scores_full_vocabulary_regardless_of_broadcast_size(spark, min_share):
    rng = random.Random(0)

    def generate_long_tail_texts(n_texts):
        words = (f"w{int(rng.paretovariate(0.3))}" for _ in range(60 * n_texts))
        return [" ".join(next(words) for _ in range(60)) for _ in range(n_texts)]

    target, background, unseen = (
        generate_long_tail_texts(15),
        generate_long_tail_texts(30),
        generate_long_tail_texts(10),
    )
    background += target[:5]
    corpus_counts = (
        Counter(tokenize(" ".join(corpus))) for corpus in (target, background)
    )
    vocabulary = {
        word for counts in corpus_counts for word, count in counts.items() if count >= 2
    }
    models = fit_reference_model(target, vocabulary), fit_reference_model(
        background, vocabulary
    )

    corpora = documents(spark, target), documents(spark, background)
    fitted = train_model_pair(*corpora, min_share=min_share)
    texts = target + background + unseen
    assert len(fitted.backoff.words) < len(vocabulary) / 4
    actual = collect_sorted_rows(score_documents(documents(spark, texts), fitted))
    expected = [
        pytest.approx([model(text) for model in models], abs=1e-5) for text in texts
    ]
    assert [list(row[2:4]) for row in actual] == expected


def test_flagged_target_rows_train_both_models_with_frequent_partial_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_TALLY_KEYS", 1)
    rng = random.Random(1)
    texts = [generate_text(rng, 80, lang) for lang in ("south", "north", "east") * 10]
    counts = Counter(tokenize(" ".join(texts)))
    vocabulary = {word for word, count in counts.items() if count >= 2}
    models = fit_reference_model(texts[::3], vocabulary), fit_reference_model(
        texts, vocabulary
    )

    docs = documents(spark, texts)
    fitted = train_on_flagged_corpus(
        docs, F.expr("nullif(doc_id % 3, 1) = 0"), min_share=0.005
    )
    expected = [
        pytest.approx([model(text) for model in models], abs=1e-5) for text in texts
    ]
    assert [
        list(row[2:4]) for row in collect_sorted_rows(score_documents(docs, fitted))
    ] == expected


def test_empty_corpora_give_zero_scores_and_rows_are_scored_independently(spark):
    empty_df = documents(spark, [])
    models = train_model_pair(empty_df, empty_df)
    docs = table(spark, "doc_id long, text string", [(None, "a b"), (1, "c"), (1, "c")])
    assert collect_sorted_rows(score_documents(docs, models)) == [
        (None, 2, 0, 0, 0),
        *[(1, 1, 0, 0, 0)] * 2,
    ]
    assert score_documents(empty_df, models).collect() == []


def test_query_scores_low_quality_documents_higher(spark, sample_dir):
    scores = queries.cross_entropy_scores(spark, sample_dir).toArrow().to_pandas()
    labelled = scores.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"), how="left")
    assert len(scores) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    high_quality, unlabelled, low_quality = (
        labelled.fillna(0.5).groupby("quality").score.median()[[1, 0.5, 0]]
    )
    assert high_quality < unlabelled < low_quality
