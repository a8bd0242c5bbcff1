"""Test Poisson counts against their distribution and source mixing against target shares."""

import math
import random
import struct
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyforge.llm import queries
from tallyforge.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with source sizes of 64,000 (web), 4,000 (books) and 1,000 (null), including separators."""
    sources = ["web"] * 6400 + ["books"] * 400 + [None] * 100
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "x" * 9, source) for n, source in enumerate(sources)],
    )


def quantile(uniform, mean):
    pmf = (math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf >= uniform)


def reference_xxhash64(*values):
    """Compute Spark's ``xxhash64`` of packed values, using each hash as the seed for the next."""
    digest = 42
    for value in values:
        digest = digest if value is None else xxh64_intdigest(value, digest)
    return struct.pack("<Q", digest)


def reference_mix(rows):
    """Return (doc_id, copy, n_copies, shuffle_key) in shuffle order for the default weights and seed."""
    sizes, samples = Counter(), []
    for _, text, source in rows:
        sizes[source] += len(text) + 1
    size_per_weight = sizes.total() / sum(map(math.sqrt, sizes.values()))
    for doc_id, text, source in rows:
        packed_id = None if doc_id is None else struct.pack("<q", doc_id)
        doc_hash = reference_xxhash64(bytes(4), packed_id, text.encode())
        uniform = ((struct.unpack("<Q", doc_hash)[0] >> 12) + 0.5) / 2**52
        n_copies = quantile(uniform, size_per_weight / math.sqrt(sizes[source]))
        for copy in range(n_copies):
            shuffle_key = reference_xxhash64(doc_hash, struct.pack("<q", copy))
            samples.append((doc_id, copy, n_copies, *struct.unpack("<q", shuffle_key)))
    return sorted(samples, key=lambda sample: sample[-1])


def test_mix_counts_and_order_match_reference(docs):
    mixed_df = mix_sources(docs, compute_repetition_rates(docs)).drop("text", "source")
    assert mixed_df.collect() == reference_mix(docs.collect())


def test_poisson_quantile_inverts_cdf_across_means(spark):
    rng = random.Random(0)
    uniforms = [1e-9, 1 - 1e-6, *(rng.random() for _ in range(20))]
    cases = [
        (u, mean)
        for u in uniforms
        for mean in (1e-4, 0.4, 1.0, 7.5, 200.0, 300.0, 5000.0)
    ]
    input_df = table(spark, "u double, mean double", [*cases, (0.5, 0.0), (0.5, None)])
    actual = input_df.select(poisson_quantile(F.col("u"), F.col("mean"))).collect()
    assert [row[0] for row in actual] == [quantile(*case) for case in cases] + [0, 0]


def test_repetition_rates_scale_sizes_to_target_shares(docs):
    rates_df = compute_repetition_rates(
        docs, {"web": 3, None: 1, "absent": 4}, epochs=2
    )
    assert collect_sorted_rows(rates_df) == [
        (None, 1000, 0.25, 34.5),
        ("books", 4000, 0, 0),
        ("web", 64_000, 0.75, 103_500 / 64_000),
    ]
    shares_df = compute_repetition_rates(docs).select("source", "target_share")
    assert dict(shares_df.collect()) == pytest.approx(
        {None: 1 / 11, "books": 2 / 11, "web": 8 / 11}
    )
    with pytest.raises(ValueError, match="negative"):
        compute_repetition_rates(docs, {"web": -1})


def test_mix_meets_target_shares_and_shuffles_deterministically(docs):
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    rates_df = compute_repetition_rates(docs, weights)
    mixed = mix_sources(docs, rates_df).collect()
    assert len(mixed) == pytest.approx(6900, rel=0.04)
    for subset in (mixed[:2000], mixed[-2000:]):
        shares = {
            name: n / len(subset)
            for name, n in Counter(row.source for row in subset).items()
        }
        assert shares == pytest.approx(weights, abs=0.04)

    counts = Counter(
        row.n_copies for row in mixed if row.source == "web" and row.copy == 0
    )
    mean = 3450 / 6400
    for n in (1, 2, 3):
        expected = 6400 * math.exp(-mean) * mean**n / math.factorial(n)
        assert counts[n] == pytest.approx(expected, abs=4 * math.sqrt(expected))
    expected_copies = {
        (row.doc_id, copy) for row in mixed for copy in range(row.n_copies)
    }
    assert sorted((row.doc_id, row.copy) for row in mixed) == sorted(expected_copies)

    assert mix_sources(docs.repartition(5), rates_df).collect() == mixed
    assert mix_sources(docs, rates_df, seed=1).collect() != mixed


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (1, "", "a"),
        (2, "é" * 10**6, "b"),
        (3, "x", "c"),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "copy", "draw"
    )
    assert [row[1] for row in collect_sorted_rows(compute_repetition_rates(docs))] == [
        1,
        2,
        10**6 + 1,
        2,
    ]
    rates_df = table(
        spark, "source string, rate double", [(None, 3000.0), ("a", 20.0), ("b", 9.0)]
    )
    mixed = mix_sources(docs, rates_df).collect()
    assert_conflicting_columns_preserved(mixed)
    assert {row[:3] for row in mixed} == set(rows[:4])
    copies_by_id = {row.doc_id: row.n_copies for row in mixed}
    assert copies_by_id[None] == pytest.approx(3000, abs=250)
    assert Counter(row.doc_id for row in mixed) == copies_by_id | {
        1: 2 * copies_by_id[1]
    }
    assert sorted(row.copy for row in mixed if row.doc_id is None) == list(
        range(copies_by_id[None])
    )
    duplicate_indices = [i for i, row in enumerate(mixed) if row.doc_id == 1]
    assert all(mixed[i] == mixed[i + 1] for i in duplicate_indices[::2])


def test_empty_input_or_weights_return_empty_mix(spark, docs):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert mix_sources(empty_df, compute_repetition_rates(empty_df)).collect() == []
    assert mix_sources(docs, compute_repetition_rates(docs, {})).collect() == []


def test_query_samples_approximately_one_epoch(spark, large_dir):
    total_length = F.sum(F.length("text"))
    corpus_size = (
        queries.read_table(spark, large_dir, "documents").agg(total_length).first()[0]
    )
    sampled_size = queries.mixed_corpus(spark, large_dir).agg(total_length).first()[0]
    assert sampled_size == pytest.approx(corpus_size, rel=0.07)
