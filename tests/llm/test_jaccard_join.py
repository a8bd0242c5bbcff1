"""Test the metric-space Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest

from tallyforge.llm import expected_sql, queries, voronoi
from tallyforge.llm.jaccard_join import drop_near_duplicates, find_jaccard_duplicates
from tallyforge.llm.shingles import SimilarityConfig, rare_passages
from tests.comparison import assert_matches_sql
from tests.helpers import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
)

INDEX_SCHEMA = "node long, size int, passage long, holders long, reach long"


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(rows, similarity=SimilarityConfig()):
    sets = [shingle_set(text, similarity.words) for _, text in rows]

    def is_similar(left, right):
        overlap = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - overlap
        return overlap and 100 * overlap >= similarity.percent * union_size

    groups = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return Counter(
        (row[0], len(shingles), *group)
        for row, shingles, group in zip(rows, sets, groups)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "one", "two"])
    return " ".join(words)


def generate_near_duplicate_texts(rng):
    """Generate near-duplicate clusters, an overlapping chain, shared passages and unrelated texts."""
    texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(30)]
    for size, max_edits in [(90, 5), (25, 2), (2, 1), (3, 9)]:
        base = generate_text(rng, 110)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for _ in range(size)
        ]
    texts += [
        make_numbered_words(start, start + rng.randint(40, 50))
        for start in range(0, 160, 2)
    ]
    passage = generate_text(rng, 70)
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "sets_per_task"),
    [
        (SimilarityConfig(), 1024),
        (SimilarityConfig(), 8),
        (SimilarityConfig(words=2, percent=90), 5),
    ],
)
def test_matches_brute_force_for_any_region_size(spark, similarity, sets_per_task):
    texts = generate_near_duplicate_texts(random.Random(sets_per_task))
    load = sets_per_task * voronoi.MIN_LOAD
    result_df = find_jaccard_duplicates(
        documents(spark, texts), similarity, region_load=load
    )
    assert collect_multiset(result_df) == expected_groups(
        list(enumerate(texts)), similarity
    )


def test_matches_brute_force_on_boilerplate_pages(spark, monkeypatch):
    monkeypatch.setattr(voronoi, "_HOLDERS_PER_PART", 16)
    rng = random.Random(3)
    boilerplate = [generate_text(rng, rng.randint(20, 70)) for _ in range(12)]
    texts = [" ".join(rng.sample(boilerplate, rng.randint(3, 9))) for _ in range(250)]
    expected = expected_groups(list(enumerate(texts)))
    assert 50 < sum(n_links > 0 for *_, n_links in expected) < 250
    assert (
        collect_multiset(find_jaccard_duplicates(documents(spark, texts))) == expected
    )


@pytest.mark.parametrize(("n_shared", "visits"), [(59, []), (60, [(1, 0)])])
def test_prunes_candidate_regions_with_insufficient_overlap(spark, n_shared, visits):
    """Two 70-shingle sets need an overlap of 60 to match, but only 53 to appear in the index."""
    rows = [
        (node, [n + 100 * node * (n >= n_shared) for n in range(70)])
        for node in range(2)
    ]
    sets = table(spark, "node long, shingles array<long>", rows)
    index = rare_passages(sets, SimilarityConfig())
    assert index.count() == 2
    assignments = sets.selectExpr("node", "node AS region")
    assert voronoi.find_candidate_regions(index, assignments).collect() == visits


def test_splits_wide_region_recursively_and_counts_each_pair_once(spark):
    similarity = SimilarityConfig(percent=97)
    load = 6 * voronoi.MIN_LOAD
    rows = [(node, 1, list(range(node, node + 400))) for node in range(200)]
    sets = table(spark, "node long, copies long, shingles array<long>", rows)
    members = table(
        spark,
        "region long, node long, load long, distance double, guest boolean",
        [
            (0, node, voronoi.MIN_LOAD, 2 * node / (400 + node), False)
            for node in range(200)
        ],
    )
    regions = voronoi.split_regions(members, sets, similarity, load)
    assignments = regions.collect()
    assert len({row.region for row in assignments}) > 8
    assert sorted(row.node for row in assignments if not row.guest) == list(range(200))
    assert any(row.guest for row in assignments)

    links = (
        voronoi.join_regions(regions, sets, similarity, load)
        .groupBy("node")
        .sum("links")
    )
    assert dict(links.collect()) == {
        node: min(node, 6) + min(199 - node, 6) for node in range(200)
    }


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    """Each set replaces 5 of 100 shingles with unique ones, so only the centroid is close to all."""
    load, size = 50 * voronoi.MIN_LOAD, 2000
    rows = [
        (node, 1, [n + 100 * (node + 1) * (n // 5 == node % 20) for n in range(100)])
        for node in range(size)
    ]
    sets = table(spark, "node long, copies long, shingles array<long>", rows)
    entries = [(node, 100, 0, size, 133) for node in range(size)]
    regions = voronoi.assign_initial_regions(
        sets, table(spark, INDEX_SCHEMA, entries), SimilarityConfig()
    )
    regions = voronoi.split_regions(regions, sets, SimilarityConfig(), load)
    assert (
        max(row.distance for row in regions.collect()) < SimilarityConfig().radius / 2
    )
    actual = voronoi.join_regions(regions, sets, SimilarityConfig(), load).collect()
    assert sorted(actual) == [(node, size - 1, 0) for node in range(size)]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    long_text = generate_text(rng, 150_000)
    return [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, "Too  FEW\twords"),
        (31, "too few words"),
        (32, "too few words here"),
        (33, "É"),
        (34, "too\u00a0few words"),
        (40, make_numbered_words(0, 7)),
        (41, make_numbered_words(0, 8)),
        (42, make_numbered_words(100, 178)),
        (43, make_numbered_words(100, 203)),
        (50, long_text),
        (51, apply_random_edits(rng, long_text, 500)),
        (52, long_text[: len(long_text) // 2]),
        *[(60, "a repeated row")] * 3,
        (60, "the same id with another text"),
        (None, "a repeated row"),
        *[(None, "a group without any id")] * 2,
        *[(70, None)] * 2,
        (80, "echo " * 3000),
        (81, "echo " * 5),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", odd_rows), "component_id"
    )
    actual = collect_multiset(find_jaccard_duplicates(docs))
    assert actual == expected_groups(odd_rows)
    at_threshold = (41, 4, 40, 1)
    below_threshold = (43, 99, 43, 0)
    assert actual[at_threshold] == actual[below_threshold] == 1


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", odd_rows), "stays"
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(rows)
    expected = [
        *range(13),
        30,
        32,
        33,
        34,
        40,
        42,
        43,
        50,
        52,
        60,
        60,
        None,
        70,
        70,
        80,
    ]
    assert Counter(row.doc_id for row in rows) == Counter(expected)
    assert {(row.doc_id, row.text) for row in rows} <= set(odd_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        find_jaccard_duplicates(documents(spark, ["a"]), SimilarityConfig(percent=0))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_copy_groups(spark, sample_dir)
    assert_matches_sql(result_df, expected_sql.NEAR_COPY_GROUPS, sample_dir)
