"""Range partitioning into contiguous, roughly equal chunks that tasks can sort independently."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyforge.functions.columns import ColumnOrName, sort_key
from tallyforge.operators.partitions import spread, required_task_count

CHUNK = "_chunk"

_CHUNKS_PER_PARTITION = 4
_MIN_ROWS_PER_CHUNK = 200
_KEYS_PER_CHUNK = 20


class RangeChunker:
    """Fixed range boundaries over ``columns`` in ascending order, sampled from ``guide``.

    Unlike ``repartitionByRange``, which resamples each time it is planned, fixed boundaries assign a
    row to the same chunk in every branch of a query. There are a few chunks per shuffle partition,
    or per task if the row count requires more. Boundaries affect data distribution, never results.
    """

    def __init__(self, guide: DataFrame, columns: Sequence[ColumnOrName]):
        n_partitions = int(guide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._rows = n_rows = max(guide.count(), 1)
        n_partitions = max(n_partitions, required_task_count(n_rows))
        target_chunks = max(
            min(n_partitions * _CHUNKS_PER_PARTITION, n_rows // _MIN_ROWS_PER_CHUNK), 2
        )
        n_chunks = 2 ** math.ceil(math.log2(target_chunks))
        sample_size = n_chunks * _KEYS_PER_CHUNK

        self._key = sort_key(columns)
        sampled_keys = guide.sample(min(1.0, sample_size / n_rows), seed=0).select(
            self._key.alias("key")
        )
        # The explode prevents Spark from re-sorting the sampled keys for every boundary.
        sorted_keys = F.explode(F.array(F.sort_array(F.collect_list("key")))).alias(
            "drawn"
        )
        sorted_sample = (
            sampled_keys.orderBy("key").limit(2 * sample_size).agg(sorted_keys)
        )
        boundary_sql = f"to_json(get(drawn, int(size(drawn) * n DIV {n_chunks})))"
        boundaries = F.expr(
            f"transform(sequence(1L, {n_chunks - 1}), n -> {boundary_sql})"
        )
        self._cuts = sorted_sample.select(F.array_compact(boundaries)).collect()[0][0]
        self._array_type = ArrayType(sampled_keys.schema["key"].dataType)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk`` by binary search, using one projection per step so that codegen succeeds."""
        df = df.withColumns({"_key": self._key, CHUNK: F.lit(0)})
        step = (len(self._cuts) + 1) // 2
        while step:
            pivot = F.get(self._array(self._cuts[step - 1 :: 2 * step]), CHUNK)
            upper_half = F.when(pivot <= F.col("_key"), 1).otherwise(0)
            df = df.withColumn(CHUNK, 2 * F.col(CHUNK) + upper_half)
            step //= 2
        return df.drop("_key")

    def spread(self, chunked_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Partition labelled rows so that windows over ``by`` and chunk run in bounded-size tasks."""
        return spread(chunked_df, [*by, CHUNK], self._rows)

    def divided_groups(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return rows of groups that contain a chunk boundary. ``by`` must prefix the sort key."""
        if not by:
            return df
        boundaries = df.sparkSession.tvf.explode(self._array(self._cuts)).toDF("_cut")
        same_group = [
            F.col(name).eqNullSafe(F.col(f"_cut.k{i}")) for i, name in enumerate(by)
        ]
        return df.join(F.broadcast(boundaries), same_group, "left_semi")

    def _array(self, boundaries: Sequence[str]) -> Column:
        """Build a key array from JSON, which takes one call and is constant-folded to one literal."""
        return F.from_json(F.lit(f"[{','.join(boundaries)}]"), self._array_type)
