"""Test frequency splitting and the lag scan against a brute-force comparison at every lag."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import queries
from tallyforge.llm.periodic_runs import (
    RepetitionConfig,
    find_runs_in_block,
    find_periodic_runs,
    split_on_rare_words,
)
from tests.helpers import get_executed_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def plain_runs(text, repetition=RepetitionConfig()):
    """Compute the expected periodic runs and collapsed text by brute force."""
    words, periods = split_words(text), {}
    tokens = np.unique(words, return_inverse=True)[1]
    for lag in range(1, len(words) // repetition.repeats + 1):
        min_match_length = max(repetition.words, repetition.repeats * lag) - lag
        for match in re.finditer(rb"\x01+", (tokens[lag:] == tokens[:-lag]).tobytes()):
            if len(match[0]) >= min_match_length:
                periods.setdefault((match.start(), len(match[0]) + lag), lag)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return runs, " ".join(word for n, word in enumerate(words) if n not in dropped)


def reference_summary(text):
    runs, collapsed = plain_runs(text)
    longest = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_runs, collapsed)
        ),
    )


def collect_runs(texts, repetition=RepetitionConfig()):
    rows = pa.table(find_runs_in_block(pa.array(texts), repetition)).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


NESTED_REPETITIONS = st.recursive(
    st.sampled_from(["a ", "b ", "c\n", "A ", "é\t "]),
    lambda inner: st.builds(
        lambda parts, repeats: ("".join(parts) * repeats)[:600],
        st.lists(inner),
        st.integers(1, 7),
    ),
    max_leaves=12,
)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(NESTED_REPETITIONS, min_size=1, max_size=4),
    st.integers(3, 5),
    st.integers(1, 14),
)
def test_nested_and_overlapping_runs_match_reference(texts, min_repeats, min_words):
    repetition = RepetitionConfig(min_repeats, min_words)
    assert collect_runs(texts, repetition) == [
        plain_runs(text, repetition) for text in texts
    ]


def test_short_binary_texts_match_reference():
    texts = [" ".join(f"{number:b}") for number in range(1 << 14)]
    assert collect_runs(texts) == list(map(plain_runs, texts))


def test_rolling_hash_collision_inputs_match_reference():
    thue_morse = [str(number.bit_count() % 2) for number in range(1 << 13)]
    texts = [
        " ".join(words)
        for words in (thue_morse, thue_morse[:2048] * 4 + thue_morse[2048:2100])
    ]
    assert collect_runs(texts) == list(map(plain_runs, texts))


def test_splitting_converges_to_segments_without_rare_words():
    words = split_words(generate_text(random.Random(0), 5000))
    words[700:700] = ["x", "y", "z"] * 5
    tokens = np.unique(words, return_inverse=True)[1]
    spans = split_on_rare_words(
        tokens, np.array([0]), np.array([len(words)]), RepetitionConfig()
    )
    segments = [words[start : start + length] for start, length in zip(*spans)]
    assert ["x", "y", "z"] * 5 in segments and sum(map(len, segments)) < 100
    assert all(min(Counter(segment).values()) >= 4 for segment in segments)


def test_long_texts_are_fully_scanned_across_repetition_patterns():
    n = 300_000
    long_pattern = " ".join(map(str, range(70_000)))
    sliding_window_text = " ".join(
        str(start + offset) for start in range(n // 4) for offset in range(4)
    )
    assert collect_runs(
        ["a " * n + "b " * n, f"{long_pattern} " * 4 + "0", sliding_window_text]
    ) == [
        ([(0, n, 1), (n, n, 1)], "a b"),
        ([(0, 280_001, 70_000)], long_pattern),
        ([], sliding_window_text),
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["so so so so so so on"] * 2,
        "so so so so so",
        "x " * 9,
    ]
    docs = table(spark, "doc_id long, text string", [(None, text) for text in texts])
    actual = find_periodic_runs(
        with_conflicting_columns(docs, "runs", "collapsed")
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert [(row.runs, row.collapsed) for row in actual] == list(map(plain_runs, texts))
    assert [row.n_words for row in actual] == [len(split_words(text)) for text in texts]
    assert find_periodic_runs(documents(spark, [])).collect() == []
    assert find_periodic_runs(documents(spark, [None])).first()[2:] == (0, [], "")


def test_rejects_config_with_fewer_than_three_repeats(spark):
    with pytest.raises(ValueError, match="3 repeats"):
        find_periodic_runs(documents(spark, []), RepetitionConfig(repeats=2))


def test_longest_run_tie_is_broken_by_earliest_start(spark):
    text = f"{'a b ' * 4}{'c ' * 8}"
    assert queries.summarise_runs(documents(spark, [text])).first()[1:6] == (
        2,
        0,
        8,
        2,
        4000,
    )


def test_query_scans_all_documents_in_one_pass(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    result_df = queries.periodic_runs(spark, sample_dir)
    assert sorted(result_df.collect()) == sorted(
        (d["doc_id"], *reference_summary(d["text"])) for d in docs
    )
    plan = get_executed_plan(result_df)
    assert plan.count("in_blocks(") == 1 and "Exchange" not in plan
