"""Test helpers for building DataFrames and inspecting results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_tables import arrow_table


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def raw_table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of the named raw table."""
    return spark.createDataFrame(arrow_table(name, rows))


def evaluate_expression(
    spark: SparkSession, data_type: str, values: Sequence, expression: Column
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows_by_batch(folder: Path) -> list[int]:
    """Return the row count of each batch in an output folder."""
    return [ds.dataset(batch).count_rows() for batch in sorted(folder.iterdir())]


def sum_shuffle_writes(df: DataFrame, unit: str) -> int:
    """Sum the ``Records`` or ``Bytes`` written by all shuffles in an executed plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        metric = node.metrics().get(f"shuffle{unit}Written")
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
