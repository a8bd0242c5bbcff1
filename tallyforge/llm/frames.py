"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.files import join_path
from tallyforge.sources.workspace import (
    make_unique_path,
    scratch_folder,
    write_and_read_parquet,
)

NUM_FOLDS = 5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Model = TypeVar("Model", bound=tuple)

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def materialize(df: DataFrame, label: str, scratch_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are never read again, so Spark cleans them up immediately. Pass
    ``scratch_dir`` to store a temporary table there, under ``label``.
    """
    spark = df.sparkSession
    if not scratch_dir and (scratch_dir := _working_folder.get()):
        label = f"{label}-{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return write_and_read_parquet(
            df,
            (
                join_path(scratch_dir, label)
                if scratch_dir
                else make_unique_path(spark, label)
            ),
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it materialized."""
    with scratch_folder(spark) as scratch_dir:
        token = _working_folder.set(scratch_dir)
        try:
            result = build()
        finally:
            _working_folder.reset(token)
        return materialize(result, label)


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a named tuple of bounded size and return a getter for use in tasks."""
    model_cls = type(model)
    broadcast_fields = spark.sparkContext.broadcast(tuple(model))
    return lambda: model_cls(*broadcast_fields.value)


def carried(df: DataFrame) -> list[Column]:
    """Alias all columns to ``_0``, ``_1``, etc. to pass them through without name collisions."""
    escaped_names = (name.replace("`", "``") for name in df.columns)
    return [
        F.col(f"`{name}`").alias(f"_{index}")
        for index, name in enumerate(escaped_names)
    ]


def restore_columns(
    df: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> list[Column]:
    """Restore the names aliased by :func:`carried`, replacing or appending ``new_columns``."""
    new_columns = dict(new_columns or {})
    columns = {
        name: F.col(f"_{index}") for index, name in enumerate(df.columns)
    } | new_columns
    output_names = df.withColumns(dict.fromkeys(new_columns, F.lit(None))).columns
    return [columns[name].alias(name) for name in output_names]


def row_key(id_col: str, text_col: str) -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def assign_fold(id_col: str, n_folds: int = NUM_FOLDS) -> Column:
    """Return a zero-based fold index from the CRC-32 of the id as a string; null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds
