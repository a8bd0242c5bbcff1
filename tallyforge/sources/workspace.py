"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyforge.sources.files import hadoop_path, is_inside, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    is removed when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and is_inside(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="tallyforge-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder to avoid recomputing it on reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run :func:`materialize` and also return aggregate metrics observed in the same pass.

    This avoids extra Spark jobs to compute them. Any metric may be ``None`` for empty input.
    """
    observation = Observation()
    names = [f"measure{n}" for n in range(len(aggregates))]
    metrics = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, list(map(observation.get.get, names))


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary subfolder of the shared folder and delete it when the context exits."""
    folder = make_unique_path(spark, "scratch")
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    try:
        yield folder
    finally:
        file_system.delete(jvm_path, True)


def write_and_read_parquet(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
