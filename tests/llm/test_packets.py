"""Test packed counts and lookups against Python dicts, using many small shards and Arrow batches."""

from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import packets
from tallyforge.llm.packets import PACKET_SCHEMA, pack, sum_by_key, sum_lookups
from tests.helpers import settings, table

SKEWED_KEYS = np.random.default_rng(0).zipf(1.3, 3000) * np.tile([1, -1], 1500)


@pytest.fixture(autouse=True)
def small_shards(spark, monkeypatch):
    monkeypatch.setattr(packets, "SHARD_RECORDS", 50)
    conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield


def test_sum_by_key_returns_one_total_per_key(spark):
    batches = pack([SKEWED_KEYS, np.ones_like(SKEWED_KEYS)], 13)
    packets_df = table(
        spark,
        PACKET_SCHEMA,
        [tuple(row.values()) for b in batches for row in b.to_pylist()],
    )
    assert sorted(sum_by_key(packets_df, 13, ["key", "n"]).collect()) == sorted(
        Counter(SKEWED_KEYS).items()
    )


def test_sum_lookups_sums_matched_values_per_row(spark):
    lookup = {key: key % 1000 + 1 for key in SKEWED_KEYS.tolist() if key % 3}
    request_rows = list(enumerate([[], [3, 6], *SKEWED_KEYS.reshape(100, 30).tolist()]))
    requests_df = table(spark, "row long, keys array<long>", request_rows)
    lookup_df = table(spark, "key long, worth long", list(lookup.items()))
    result_df = sum_lookups(requests_df, lookup_df, len(SKEWED_KEYS))
    expected = {
        row: sum(lookup.get(key, 0) for key in keys) for row, keys in request_rows[2:]
    }
    assert sorted(result_df.collect()) == sorted(expected.items())
    assert sum_lookups(requests_df, lookup_df.limit(0), 0).collect() == []
