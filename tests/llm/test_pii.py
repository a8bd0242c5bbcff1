"""Test PII detection against reference regexes and term disclosure against hand-computed cases.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import math
import random
import re

import pandas as pd
import pytest

from tallyforge.llm import queries
from tallyforge.llm.pii import RedactionPolicy, redact, sanitise
from tests.helpers import get_executed_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    nothing_left_of,
    generate_text,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"a_@.+- (\n😀٣", "b.c", "x@y.z"]
    fragments += ["1", "0255", "256", "9" * 25, "1.2.", "+49 30", CARD_NUMBER]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]
    actual = sanitise(documents(spark, texts)).collect()
    assert len(actual) == len(texts)
    assert {span.kind for row in actual for span in row.spans} >= set(
        REFERENCE_DETECTORS
    )
    for row in actual:
        entities = [span[:3] for span in row.spans if span.kind != "term"]
        assert sorted(entities) == sorted(reference_spans(row.text)), row.text


@pytest.mark.parametrize(("max_disclosure", "street"), [(0.9, "Elmway"), (0.79, "el*")])
def test_disclosing_terms_are_generalised_or_removed(spark, max_disclosure, street):
    """The email occurs in 3 of 96 documents (5 bits); the street occurs in 6 and discloses 4 bits."""
    pii_texts = [
        f"{prefix} Vintar Zebulon, Elmway, vz@post.test"
        for prefix in ("To", "By", "For")
    ]
    pii_texts[0] += " or VINTAR"
    duplicates = ["Quillon has +1 555 010 0199"] * 5
    clean_texts = ["Elmway is closed"] * 3
    clean_texts += [f"To see, for a visit, go by {n} or else" for n in range(85)]
    docs = documents(spark, pii_texts + duplicates + clean_texts)
    actual = dict(redact(docs, RedactionPolicy(max_disclosure)).collect())
    assert [actual[n] for n in range(96)] == [
        f"To vi* [REMOVED], {street}, [EMAIL] or vi*",
        f"By vi* [REMOVED], {street}, [EMAIL]",
        f"For vi* [REMOVED], {street}, [EMAIL]",
        *["[REMOVED] [REMOVED] [PHONE]"] * 5,
        *clean_texts,
    ]


def test_rare_entities_are_disclosed_by_nearby_terms(spark):
    filler = " is on the way to the quay" * 3
    cases = {
        f"Quillon is on +1 555 010 0199{filler} Xylo, quillon": f"qu* is on [PHONE]{filler} Xylo, qu*",
        "Zebulon is on 10.0.0.1": "[REMOVED] is on [IP]",
        f"10.0.0.1{filler} Zebulon": f"[IP]{filler} [REMOVED]",
        f"Wabe{' ' * 40}10.0.0.2{' ' * 41}Waxel": f"wa*{' ' * 40}[IP]{' ' * 41}Waxel",
        f"Wamp{' ' * 41}10.0.0.3{' ' * 40}Wazir": f"Wamp{' ' * 41}[IP]{' ' * 40}wa*",
    }
    cases |= {f"{n}{filler}": f"{n}{filler}" for n in range(60)}
    actual = dict(redact(documents(spark, list(cases))).collect())
    assert [actual[n] for n in range(len(cases))] == list(cases.values())


def reference_term_spans(texts, policy):
    """Return each text's expected term spans by scoring disclosure for every term-entity pair."""

    def tokenise(text):
        return [(m[0].lower(), *m.span()) for m in re.finditer("[A-Za-z]+", text)]

    def get_forms(word):
        return {word, f"{word[:2]}*"}

    terms = {
        text: set().union(*(get_forms(word) for word, *_ in tokenise(text)))
        for text in texts
    }
    entities = {
        text: {text[start:end] for _, start, end in reference_spans(text)}
        for text in texts
    }
    nearby_pairs = {
        (form, text[entity_start:entity_end])
        for text in texts
        for _, entity_start, entity_end in reference_spans(text)
        for word, start, end in tokenise(text)
        for form in get_forms(word)
        if max(start - entity_end, entity_start - end) <= policy.max_gap
    }

    def discloses(term, entity):
        cooccurrences = [
            text for text in texts if term in terms[text] and entity in entities[text]
        ]
        information = math.log2(
            len(texts) / sum(entity in entities[text] for text in texts)
        )
        pmi = information + math.log2(
            len(cooccurrences) / sum(term in terms[text] for text in texts)
        )
        has_support = (
            len(set(cooccurrences)) >= policy.min_texts
            or (term, entity) in nearby_pairs
        )
        return has_support and pmi >= policy.max_disclosure * information > 0

    def find_term_spans(text):
        unsafe_terms = {
            term
            for term in terms[text]
            if any(discloses(term, e) for e in entities[text])
        }
        return [
            (
                "term",
                start,
                end,
                "[REMOVED]" if get_forms(word) <= unsafe_terms else f"{word[:2]}*",
            )
            for word, start, end in tokenise(text)
            if word in unsafe_terms
        ]

    return list(map(find_term_spans, texts))


def test_disclosing_terms_match_brute_force_reference(spark):
    rng = random.Random(3)
    policy = RedactionPolicy(max_disclosure=0.7, max_gap=12)
    names = ["".join(rng.choices("abcdefghijkl", k=5)).title() for _ in range(25)]

    def generate_message():
        person_id = int(rng.triangular(0, 25, 0))
        words = rng.choices(
            ["to", "the", "bad", "each", "able", "call", "face", "idea"], k=14
        )
        words += [names[person_id]] * (rng.random() < 0.8)
        words += [rng.choice(names)] * rng.randint(-9, 1)
        words += [f"10.0.0.{person_id}"] * (rng.random() < 0.8)
        return " ".join(rng.sample(words, len(words)))

    texts = [generate_message() for _ in range(120)]
    texts += texts[:20]
    expected = reference_term_spans(texts, policy)
    assert {span[3] == "[REMOVED]" for spans in expected for span in spans} == {
        True,
        False,
    }
    actual = sorted(sanitise(documents(spark, texts), policy).collect())
    assert [
        [span for span in row.spans if span.kind == "term"] for row in actual
    ] == expected


def test_no_pii_remains_in_shared_directory(spark):
    texts = [
        f"Quillon pays with {CARD_NUMBER} at vz@post.test",
        *["who pays with what at all"] * 20,
    ]
    with nothing_left_of(
        spark, "Quillon", CARD_NUMBER, CARD_NUMBER.replace(" ", ""), "vz@post.test"
    ):
        actual = sorted(redact(documents(spark, texts)).collect())
    assert actual[0].text == "[REMOVED] pays with [CARD] at [EMAIL]"


def test_handles_edge_case_rows(spark):
    filler = generate_text(random.Random(1), 100_000)
    pathological_text = (
        f"{'a' * 200_000} @ {'12-' * 100_000} {'7' * 200_000} x@{'y.' * 100_000}z"
    )
    cases = {
        text: text
        for text in [*EDGE_CASE_TEXTS, "1.2.3.256", "4111 1111 1111 1112", "a@b"]
    }
    cases |= {
        f"😀 a@b.test,10.0.0.1;{CARD_NUMBER}": "😀 [EMAIL],[IP];[CARD]",
        "+1.22.33.44 55@b.test!": "[PHONE]!",
        # The filler also occurs on its own, so its words do not disclose the phone number.
        filler: filler,
        f"{filler} +1 (555) 010-0199": f"{filler} [PHONE]",
        pathological_text: pathological_text.partition("x@")[0] + "[EMAIL]",
        "c@d.test é " * 20_000: "[EMAIL] é " * 20_000,
    }
    docs = table(
        spark, "doc_id long, text string", [(None, text) for text in cases] * 2
    )
    actual = sanitise(with_conflicting_columns(docs, "spans", "term")).collect()
    assert len(actual) == 2 * len(cases)
    assert all(row.sanitised == cases[row.text] for row in actual)
    assert_conflicting_columns_preserved(actual)
    overlapping_spans = next(row.spans for row in actual if row.sanitised == "[PHONE]!")
    expected_spans = [("phone", 0, 14), ("ip", 1, 11), ("email", 12, 21)]
    assert [span[:3] for span in overlapping_spans] == expected_spans


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_query_returns_spans_for_all_documents_without_python_udfs(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    result_df = queries.personal_data_spans(spark, sample_dir)
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts.index)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            row.spans.startswith(serialized_spans)
            and row.spans.count("term:") == row.n_term
        )
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(result_df))
