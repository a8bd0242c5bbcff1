"""Test word splitting, hashing and text blocks against pure Python references."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm.texts import NOT_SPACE, blocks, code_points, split_words

TEXTS = st.lists(st.text("ab \n\x00é😀", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = split_words(pa.array(["cut off", *texts])[1:], NOT_SPACE)
    decoded_words = [word.decode() for word in words.encoded().to_pylist()]
    words_by_text = [
        decoded_words[start:stop] for start, stop in pairwise(words.bounds)
    ]
    assert words_by_text == [re.findall(r"[^ \n]+", text) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_code_points_round_trip(texts):
    points, bounds = code_points(pa.array(texts))
    assert [
        "".join(map(chr, points[start:stop])) for start, stop in pairwise(bounds)
    ] == texts


def test_block_size_is_bounded_without_splitting_texts():
    texts = pa.array(["x" * 400, "x" * 400, "x" * 5000, *[""] * 20])
    assert [block.stop for block in blocks(texts, 1000)] == [2, 3, 18, 23]
