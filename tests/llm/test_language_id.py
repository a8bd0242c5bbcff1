"""Test Naive Bayes language identification against a reference model and on held-out data."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyforge.llm import queries
from tallyforge.llm.language_id import (
    MATRIX_CELLS,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.helpers import table
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(None, "none"), ("", "north"), (generate_text(rng, 500, "south"), None)]
    return train_language_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    )


def test_posteriors_match_reference_ngram_model(spark):
    def extract_ngrams(text):
        words = [f"{word} " for word in re.findall("[a-z]+", text.lower())]
        prefixes = [word[: end + 1] for word in words for end in range(len(word))]
        return [(order, prefix[-order:]) for prefix in prefixes for order in (1, 2)]

    def joint_probability(text, lang):
        samples = [sample for sample, label in rows if label == lang]
        counts = Counter(
            ngram for sample in samples for ngram in extract_ngrams(sample)
        )
        likelihoods = (
            (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**18)
            for ngram in extract_ngrams(text)
        )
        return len(samples) * math.prod(likelihoods)

    rows = [("ab ab, ba", "x"), ("Abc", "x"), ("Abc", "x"), ("cab 12 bc", "y")]
    fitted = train_language_model(
        table(spark, LABELLED_SCHEMA, rows), max_order=2, smoothing=0.5
    )
    for row in identify_languages(
        documents(spark, ["ab", "ca!", "b c", "zz"]), fitted
    ).collect():
        probs = {lang: joint_probability(row.text, lang) for lang in "xy"}
        assert row.lang_pred == max(probs, key=probs.get)
        assert row.score == pytest.approx(
            max(probs.values()) / sum(probs.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(1)
    mostly_east = (
        f"{generate_text(rng, 2000, 'south')} {generate_text(rng, 200_000, 'east')}"
    )
    cases = [(text, "und") for text in (None, "", " \n", "7 ?!", "😀 ²", "\x00")]
    cases += [("Vinskor ### | 123", "north")] * 2 + [
        ("QUEÑO", "south"),
        (mostly_east, "east"),
    ]
    docs = with_conflicting_columns(table(spark, LABELLED_SCHEMA, cases), "score")
    predictions = identify_languages(docs, model).collect()
    assert model.languages == ["east", "north", "south"]
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    assert_conflicting_columns_preserved(predictions)

    assert (
        filter_by_language(docs, model).collect()
        == docs.where("lang <> 'und'").collect()
    )
    assert [
        row.text for row in filter_by_language(docs, model, ["south"]).collect()
    ] == ["QUEÑO"]


def test_unseen_scripts_score_zero_and_are_filtered_out(spark, model):
    unseen = [
        "这是一个没有学过的语言写成的句子。" * 5,
        "これはまなんでいないことばです",
    ]
    known = ["vin", f"{generate_text(random.Random(2), 40)} 这是一个句子"]
    docs = documents(spark, unseen + known)
    predictions = identify_languages(docs, model).collect()
    assert all(row.lang_pred in model.languages for row in predictions)
    assert [row.text for row in predictions if row.score == 0] == unseen
    assert [row.text for row in filter_by_language(docs, model).collect()] == known


def test_model_trained_on_sample_rejects_only_unseen_scripts(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    fitted = train_language_model(docs.where("doc_id % 2 = 0"))
    unseen = [
        "هذه جملة مكتوبة بلغة غير معروفة",
        "ეს არის უცნობი ენა",
        "μια άγνωστη γλώσσα",
    ]
    assert filter_by_language(documents(spark, unseen), fitted).collect() == []
    assert (
        identify_languages(docs, fitted)
        .where("score = 0 AND lang_pred <> 'und'")
        .isEmpty()
    )


def test_breaks_ties_alphabetically(spark):
    fitted = train_language_model(
        table(spark, LABELLED_SCHEMA, [("same", "b"), ("same", "a")])
    )
    assert identify_languages(documents(spark, ["same"]), fitted).first()[2:] == (
        "a",
        0.5,
    )


def test_empty_inputs_identify_no_language(spark, model):
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, ["text"]), empty_model).first()[2:] == (
        "und",
        0,
    )
    assert identify_languages(documents(spark, [None]), model).first()[2:] == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_with_200_languages_keeps_all_hash_buckets_and_matches_reference(spark):
    def hash_ngrams(text):
        for word in (
            f"{word} " for word in re.findall("[a-z\x80-\uffff]+", text.lower())
        ):
            for end, order in product(range(len(word)), range(4)):
                hash_value = 0
                for offset in range(min(order, end), -1, -1):
                    symbol = ord(word[end - offset]) + ((order - offset) << 21)
                    hash_value = (hash_value + symbol) * 0x9E3779B1 % 2**32
                yield hash_value >> 14

    def log_likelihood(buckets, counts):
        return sum(
            math.log((counts[n] + 0.1) / (counts.total() + 0.1 * 2**18))
            for n in buckets
        )

    rng = random.Random(3)
    rows = [
        (generate_text(rng, 30, rng.choice([*SYLLABLES])), f"lang{n:03}")
        for n in range(199)
    ]
    rows.append((rows[40][0], "twin"))
    counts_by_lang = {lang: Counter(hash_ngrams(text)) for text, lang in rows}
    fitted = train_language_model(table(spark, LABELLED_SCHEMA, rows).coalesce(1))
    shapes = [np.shape(block.log_probabilities) for block in fitted.blocks()]
    assert shapes == [(MATRIX_CELLS // 2**18, 2**18)] * 6 + [(8, 2**18)]

    texts = [text.split()[0] for text, _ in rows[::9]] + [rows[40][0], rows[177][0]] * 2
    predictions = sorted(
        identify_languages(documents(spark, [*texts, None]), fitted).collect()
    )
    assert predictions.pop()[1:] == (None, "und", 0)
    for row, text in zip(predictions, texts, strict=True):
        buckets = list(hash_ngrams(text))
        log_probs = {
            lang: log_likelihood(buckets, counts)
            for lang, counts in counts_by_lang.items()
        }
        best_lang = max(log_probs, key=log_probs.get)
        score = 1 / sum(
            math.exp(value - log_probs[best_lang]) for value in log_probs.values()
        )
        assert (row.lang_pred, row.score) == (best_lang, pytest.approx(score, rel=1e-4))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, tmp_path):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        queries.language_predictions(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(docs)
    )
    assert len(predictions) == len(docs)
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in predictions.doc_id
    ]
    test_set = predictions[
        predictions.held_out
        & predictions.text.map(lambda text: any(map(str.isalpha, text)))
    ]
    assert (test_set.lang_pred == test_set.lang).mean() >= 0.98

    is_held_out = docs.doc_id.isin(predictions.doc_id[predictions.held_out])
    docs.assign(lang=docs.lang.mask(is_held_out, "other")).to_parquet(
        tmp_path / "documents.parquet"
    )
    masked_predictions = (
        queries.language_predictions(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert len(masked_predictions.merge(predictions)) == len(predictions)
