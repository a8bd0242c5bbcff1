"""Tests for connected components, both within a task and across tasks."""

import random

import numpy as np

from tallyforge.llm.components import LinkAccumulator, connected_components
from tests.helpers import table


def test_accumulator_weights_links_by_copy_count_and_labels_components_by_min_node():
    accumulator = LinkAccumulator(
        np.array([50, 10, 40, 30, 20, 60]), np.array([1, 2, 3, 1, 1, 9])
    )
    accumulator.add(np.array([0, 3]), np.array([2, 4]))
    accumulator.add(np.array([2]), np.array([1]))
    rows = [tuple(row.values()) for row in accumulator.table().to_pylist()]
    assert rows == [(50, 3, 10), (10, 3, 10), (40, 3, 10), (30, 1, 20), (20, 1, 20)]


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    star = [(999, node) for node in range(100, 400)]
    edges = table(
        spark, "a long, b long", [*zip(chain, chain[1:]), *star, *star, (500, 500)]
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
