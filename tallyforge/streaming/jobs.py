"""File stream sources and checkpointed, resumable streaming jobs that write to tables."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyforge.sources.batches import (
    BATCH_COLUMN,
    get_latest_rows,
    read_batches,
    write_batch,
    write_snapshot,
)
from tallyforge.sources.csv import READ_OPTIONS
from tallyforge.sources.files import join_path
from tallyforge.sources.schemas import RAW_SCHEMAS

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB keeps it on
# disk instead of the heap, and changelog checkpointing keeps checkpoints proportional to batch size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_BATCH_ROWS = 50_000_000
_MIN_BATCHES = 3

_settings_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a folder using the raw table's declared schema.

    Files are read regardless of modification time. By default, Spark skips files more than a week
    older than the newest one.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name]).format(file_format)
    reader = reader.option("maxFileAge", "36500d")
    if file_format == "csv":
        reader = reader.options(**READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(folder))


def replay_as_stream(
    source_df: DataFrame,
    table_name: str,
    staging_dir: str,
    max_batch_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Replay a raw table as a file stream by staging it in a new directory.

    Each micro-batch is limited to ``max_batch_rows`` and to roughly a third of the table.
    """
    spark = source_df.sparkSession
    rows_per_batch = min(math.ceil(source_df.count() / _MIN_BATCHES), max_batch_rows)
    rows_per_file = max(rows_per_batch // spark.sparkContext.defaultParallelism, 1)
    source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
    num_files = len(
        spark.read.schema(source_df.schema).parquet(staging_dir).inputFiles()
    )
    files_per_batch = min(
        math.ceil(num_files / _MIN_BATCHES), max_batch_rows // rows_per_file
    )
    return read_file_stream(
        spark, staging_dir, table_name, files_per_batch=files_per_batch
    )


def merge_copies(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, for sources that may repeat a row many times.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate to its key's
    partition. Map-side deduplication reduces that skew at the cost of passing all rows through Python.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query.

    source: name of the raw input table.
    transform: converts the raw stream into output rows.
    key: upsert key columns; if empty, rows are appended.
    finish: adds derived columns to each micro-batch before it is upserted.

    A job's folder contains its table and checkpoint. Restarting with the same folder resumes the
    job. Appends use Spark's exactly-once file sink. Upserts write full current values, so
    retrying a micro-batch after a failure is idempotent.
    """

    source: str
    transform: Callable[[DataFrame], DataFrame]
    key: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, stream_df: DataFrame, folder: str, every: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or trigger on an interval such as ``every="1 minute"``."""
        spark = stream_df.sparkSession
        output_df = self.transform(stream_df)
        writer = (
            self._upserts(output_df, folder)
            if self.key
            else self._appends(output_df, folder)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = writer.option("checkpointLocation", join_path(folder, "checkpoint"))
        with _settings_lock, _state_defaults(spark):
            return writer.trigger(**trigger).start()

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current contents of the table written by the job in ``folder``."""
        path = join_path(folder, "table")
        if not self.key:
            return spark.read.parquet(path)
        return get_latest_rows(read_batches(spark, path), self.key).drop(BATCH_COLUMN)

    def snapshot(self, spark: SparkSession, folder: str) -> None:
        """Compact a keyed table's current rows into a snapshot to speed up reads."""
        if not self.key:
            raise ValueError("a table that is only appended to needs no snapshot")
        write_snapshot(spark, join_path(folder, "table"), self.key)

    def _appends(self, df: DataFrame, folder: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", join_path(folder, "table")
        )

    def _upserts(self, df: DataFrame, folder: str) -> DataStreamWriter:
        def upsert(batch_df: DataFrame, batch_number: int) -> None:
            write_batch(self.finish(batch_df), join_path(folder, "table"), batch_number)

        return df.writeStream.outputMode("update").foreachBatch(upsert)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
