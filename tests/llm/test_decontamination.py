"""Test suffix-array decontamination against a brute-force search of all position pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import expected_sql, queries
from tallyforge.llm.decontamination import find_contamination, remove_contaminated
from tallyforge.llm.suffix_array import sort_suffixes
from tests.comparison import assert_matches_sql
from tests.helpers import get_executed_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_findings(text, items, window):
    words, candidates = split_words(text), []
    for item_id, item in ((str(item_id), split_words(item)) for item_id, item in items):
        for start in range(len(words)):
            for item_start in range(len(item)):
                length = [
                    *map(bytes.__eq__, words[start:], item[item_start:]),
                    False,
                ].index(False)
                if length >= min(window, len(item)):
                    candidates.append((start, -length, item_id, item_start))
    matches, covered = [], set()
    for start, neg_length, item_id, item_start in sorted(candidates):
        if start - neg_length > max(covered, default=-1) + 1:
            matches.append((start, -neg_length, item_id, item_start))
        covered.update(range(start, start - neg_length))
    return len(words), len(covered), matches, sorted({match[2] for match in candidates})


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_sorts_suffixes_lexicographically(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_matches_brute_force_on_repetitive_text(spark, part_bytes):
    rng = random.Random(1)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b", "é", "É"], k=n_words))

    items = [(n, random_text(rng.randint(3, 16))) for n in range(14)] + [
        (20, "a " * 9),
        (21, "b é"),
    ]
    texts = [random_text(rng.randint(0, 50)) for _ in range(80)]
    texts += [f"{random_text(3)} {item} {random_text(3)}" for _, item in items] + [
        "a " * 30
    ]
    docs = documents(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    actual = find_contamination(
        docs, benchmark, window=5, part_bytes=part_bytes
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row[2:] == expected_findings(row.text, items, 5)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    question = "one two three four five six seven eight nine ten eleven twelve"
    long_item = generate_text(rng, 5000, "south")
    filler = generate_text(rng, 700_000)
    items = [
        (10, question),
        (10, question),
        (9, question),
        (3, None),
        (4, "?!"),
        (5, long_item),
    ]
    clean = [*EDGE_CASE_TEXTS, question[:44], question[45:], "not listed"]
    contaminated = [question.upper().replace(" ", "--")] * 2 + [
        f"{filler} {long_item}",
        "Unlisted!",
    ]
    docs = table(
        spark,
        "doc_id long, text string",
        [(None, text) for text in clean + contaminated],
    )
    docs = with_conflicting_columns(docs, "matches")
    benchmark = with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, [*items, (None, "unlisted")])
    )

    actual = find_contamination(docs, benchmark).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.n_words for row in actual] == [
        len(split_words(text)) for text in clean + contaminated
    ]
    assert [(row.n_hit, row.matches, row.item_ids) for row in actual] == [
        *[(0, [], [])] * len(clean),
        *[(12, [(0, 12, "10", 0)], ["10", "9"])] * 2,
        (5000, [(700_000, 5000, "5", 0)], ["5"]),
        (1, [(0, 1, None, 0)], []),
    ]
    clean_df = remove_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert [row.text for row in clean_df.collect()] == clean


def test_partitioned_benchmark_preserves_edge_case_and_duplicate_rows(spark):
    items = [(n, f"question {n} of four") for n in range(4)]
    contaminated = [" ".join(item for _, item in items), *(item for _, item in items)]
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, *contaminated]] * 2
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "digest", "found"
    )
    actual = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, items), part_bytes=40
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected_hits = [
        *((text, 0) for text in EDGE_CASE_TEXTS),
        *zip(contaminated, [16, 4, 4, 4, 4]),
    ]
    assert Counter((row.text, row.n_hit) for row in actual) == Counter(
        expected_hits * 2
    )


def test_empty_inputs_return_no_matches(spark):
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert find_contamination(documents(spark, ["a b"]), empty_benchmark).first()[
        2:
    ] == (2, 0, [], [])
    assert find_contamination(documents(spark, [None]), benchmark).first()[2:] == (
        0,
        0,
        [],
        [],
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []


def test_query_matches_reference_sql_in_one_pass_without_shuffle(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result_df, expected_sql.BENCHMARK_CONTAMINATION, sample_dir)
    plan = get_executed_plan(result_df)
    assert plan.count("in_blocks(") == 1 and "Exchange" not in plan
