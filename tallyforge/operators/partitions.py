"""Size shuffles by row count, so that larger tables use more tasks rather than larger ones.

Adaptive query execution coalesces small partitions, but never splits those of an aggregate or a
window. These helpers only affect partitioning, never query results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.files import get_size_bytes

ROWS_PER_TASK = 1_000_000

# Inputs within both limits are too small to justify running a job to measure them.
_SMALL_INPUT_BYTES = 8 * 1024 * 1024
_SMALL_INPUT_FILES = 32

_ROWS_PER_SAMPLE = 10_000


def required_task_count(n_rows: int) -> int:
    """Return the minimum number of tasks needed to sort or hash ``n_rows`` rows."""
    return math.ceil(n_rows / ROWS_PER_TASK)


def spread(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``n_rows`` rows.

    The partition count is rounded up to a multiple of the core count. A later window or aggregate
    on the same keys needs no extra shuffle. A DataFrame that fits in one task is returned as is.
    """
    n_tasks = required_task_count(n_rows)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores * math.ceil(n_tasks / n_cores), *keys)
        if n_tasks > 1
        else df
    )


def reads_large_input(df: DataFrame) -> bool:
    """Return whether the input files exceed the count or size limit, without running a job."""
    files = df.inputFiles()
    sizes = (get_size_bytes(df.sparkSession, unquote(file)) for file in files)
    return len(files) > _SMALL_INPUT_FILES or sum(sizes) > _SMALL_INPUT_BYTES


def estimate_load(df: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """Return the estimated row count and the ``xxhash64`` of keys that would fill half a task."""
    counts = (
        df.sample(1 / _ROWS_PER_SAMPLE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    estimated_rows = F.col("count") * _ROWS_PER_SAMPLE
    hot_keys = F.collect_list(F.when(estimated_rows >= ROWS_PER_TASK / 2, F.col("key")))
    n_rows, hot_key_hashes = counts.agg(F.sum(estimated_rows), hot_keys).first()
    return n_rows or 0, sorted(hot_key_hashes)
