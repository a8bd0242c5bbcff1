"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL query result."""
    assert_same_table(actual_df.toArrow(), run_duckdb(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order.

    Doubles must agree to 8 significant digits, and p-values to 6 with no absolute tolerance.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert _normalize_type(actual_col.type) == _normalize_type(
            expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            tolerance = (
                {"rtol": 1e-6} if name == "p_value" else {"rtol": 1e-8, "atol": 1e-11}
            )
            values = (
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                *values, equal_nan=False, err_msg=name, **tolerance
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
