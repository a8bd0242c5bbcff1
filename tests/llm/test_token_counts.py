"""Test the transducer's token counts against the ``tokenizers`` library."""

import os
import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyforge.llm import queries
from tallyforge.llm.token_counts import count_block_tokens, count_tokens
from tallyforge.llm.transducer import Transducer, read_merge_rules
from tests.helpers import get_executed_plan, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"' s t re ve m ll d r l S <|endoftext|> <|end < | >".split(),
    *". ... 12 ² the ing é e\u0301 漢 😀".split(),
    *[" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85", "\x00"],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def machine(path):
    return Transducer(read_merge_rules(path))


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 9),
)
def test_counts_match_library_across_chunk_sizes(
    machine, library_counts, texts, chunk_chars
):
    assert count_block_tokens(
        machine, pa.array(texts), chunk_chars
    ).tolist() == library_counts(texts)


def test_counts_match_library_for_all_edge_case_fragment_triples(
    machine, library_counts
):
    texts = [a + b + c for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    assert count_block_tokens(machine, pa.array(texts), 16).tolist() == library_counts(
        texts
    )


def test_counts_match_library_when_transducer_never_resynchronises(
    machine, library_counts
):
    rng = random.Random(0)
    texts = [
        unit * 3001 for unit in ("a", "-", "=", "0", " ", "\n", "ab", "ÃÂ", "'s", "<|")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "0123456789", "-=*")
    ]
    texts.append("".join(map(chr, rng.sample(range(0xE000, 0x32000), 5000))))
    assert count_block_tokens(machine, pa.array(texts), 37).tolist() == library_counts(
        texts
    )


@pytest.mark.parametrize("character", "-a0")
def test_long_single_character_run_uses_linear_memory(
    machine, library_counts, character
):
    text = "x " + character * 2_000_000
    tracemalloc.start()
    try:
        actual = count_block_tokens(machine, pa.array([text])).tolist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == library_counts([text])
    assert peak_bytes < 20 * len(text)


def test_handles_edge_case_rows(spark, path, library_counts):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b c",
        "a b c d",
        generate_text(random.Random(1), 200_000),
    ]
    docs = table(spark, "doc_id long, text string", [(None, text) for text in texts])
    actual = count_tokens(
        with_conflicting_columns(docs, "n_tokens"), path, limit=3
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in actual] == [
        (len((text or "").encode()), count, count > 3)
        for text, count in zip(texts, library_counts(texts))
    ]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merge_rules(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_counts_tokens_for_all_documents_in_one_pass(
    spark, sample_dir, library_counts
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = queries.token_counts(spark, sample_dir)
    expected = dict(zip(docs["doc_id"], library_counts(docs["text"])))
    assert {row.doc_id: row.n_tokens for row in result_df.collect()} == expected
    plan = get_executed_plan(result_df)
    assert plan.count("in_blocks(") == 1 and "Exchange" not in plan
