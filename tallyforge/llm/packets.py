"""Large-scale aggregation and lookup of 64-bit keys, packing thousands into each shuffled row.

Spark spends about a microsecond on each row it shuffles and aggregates, and a corpus has one key per
word. Tasks therefore hash-partition their records into shards by key and emit one packet per shard.
The number of shards scales with the data, so each shard's distinct keys fit in a task's memory.

A record is a row of an int64 matrix, with its key in the first column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.arrays import flatten_list_array, run_start_mask, mix64
from tallyforge.llm.texts import utf8_bytes

PACKET_SCHEMA = "shard long, records binary"

# Approximate number of records per shard, and the batch size for packing.
SHARD_RECORDS = 1 << 19


def pack(columns: Sequence[np.ndarray], n_shards: int) -> Iterator[pa.RecordBatch]:
    """Hash-partition the records in ``columns`` and serialize them as ``PACKET_SCHEMA`` rows."""
    for start in range(0, len(columns[0]), SHARD_RECORDS):
        records = np.column_stack(
            [column[start : start + SHARD_RECORDS] for column in columns]
        )
        shard_ids = mix64(records[:, 0].view(np.uint64)) % np.uint64(n_shards)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        shard_ids = shard_ids[order].astype(np.int64)
        records = records.take(order, axis=0)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        offsets = (np.append(shard_starts, len(records)) * records[0].nbytes).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records)]
        packets = pa.Array.from_buffers(pa.binary(), len(shard_starts), buffers)
        yield pa.record_batch({"shard": shard_ids[shard_starts], "records": packets})


def sum_by_key(packets: DataFrame, n_shards: int, names: Sequence[str]) -> DataFrame:
    """Group packed records by key and sum their values. ``names`` lists the output columns."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            _sum_records_by_key(_unpack(shard["records"].combine_chunks(), len(names))),
            names,
        )

    schema = ", ".join(f"{name} long" for name in names)
    return (
        _repartition_by_shard(packets, n_shards)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
    )


def sum_lookups(requests: DataFrame, lookup_df: DataFrame, n_keys: int) -> DataFrame:
    """Look up each ``row``'s ``keys`` in a table with a ``key`` column and integer value columns.

    Returns the summed values for each ``row`` with at least one match. ``n_keys`` is an upper bound
    on the number of requested keys. A task loads one shard of the table at a time and streams the
    requests, so hot keys need no extra memory. It emits at most one record per matched key.
    """
    value_cols = lookup_df.drop("key").columns
    n_shards = max(n_keys, lookup_df.count()) // (4 * SHARD_RECORDS) + 1

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack(
                [batch[name].to_numpy() for name in ("key", *value_cols)], n_shards
            )

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = flatten_list_array(batch["keys"])
            yield from pack(
                [keys, np.repeat(batch["row"].to_numpy(), np.diff(offsets))], n_shards
            )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        entry_chunks = []
        key_index = None
        for shard, is_request, packets in _iter_packet_groups(batches):
            if shard != current_shard:
                current_shard = shard
                entry_chunks = []
                key_index = None
            if not is_request:
                entry_chunks.append(_unpack(packets, 1 + len(value_cols)))
            elif entry_chunks:
                if key_index is None:
                    entry_keys, *columns = _sum_records_by_key(np.vstack(entry_chunks))
                    key_index = pd.Index(entry_keys)
                keys, row_ids = _unpack(packets, 2).T
                positions = key_index.get_indexer(keys)
                row_ids, positions = row_ids[positions >= 0], positions[positions >= 0]
                matches = np.column_stack(
                    [row_ids, *(column[positions] for column in columns)]
                )
                yield from pack(_sum_records_by_key(matches), n_shards)

    entry_packets = lookup_df.mapInArrow(pack_entries, PACKET_SCHEMA).withColumn(
        "is_request", F.lit(0)
    )
    request_packets = requests.mapInArrow(pack_requests, PACKET_SCHEMA).withColumn(
        "is_request", F.lit(1)
    )
    sorted_packets = _repartition_by_shard(
        entry_packets.union(request_packets), n_shards
    ).sortWithinPartitions("shard", "is_request")
    return sum_by_key(
        sorted_packets.mapInArrow(join_partition, PACKET_SCHEMA),
        n_shards,
        ["row", *value_cols],
    )


def _repartition_by_shard(packets: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin rather than by hash, since they are equal in size."""
    shuffle_partitions = int(
        packets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cast_df = packets.withColumn("shard", F.col("shard").cast("int"))
    return cast_df.repartitionById(min(n_shards, 4 * shuffle_partitions), "shard")


def _iter_packet_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Array]]:
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["is_request"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(group_keys)), len(batch)]
        ):
            yield *divmod(group_keys[start], 2), batch["records"][start:stop]


def _unpack(packets: pa.Array, n_columns: int) -> np.ndarray:
    return np.frombuffer(utf8_bytes(packets)[0], np.int64).reshape(-1, n_columns)


def _sum_records_by_key(records: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each value column."""
    records = records.take(np.argsort(records[:, 0]), axis=0)
    group_starts = np.flatnonzero(run_start_mask(records[:, 0]))
    return [
        records[group_starts, 0],
        *(np.add.reduceat(column, group_starts) for column in records.T[1:]),
    ]
