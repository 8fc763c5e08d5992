"""Test helpers for collecting rows, inspecting query plans and comparing results with DuckDB."""

import io
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from dialworth.functions.columns import cols
from dialworth.schemas import TABLE_SCHEMAS


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(cols(order_by or df.columns)).collect()]


def values(df: DataFrame, column: Column | str) -> list:
    """Collect the values of a column or expression in input order."""
    return [row[0] for row in df.select(column).collect()]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, floats last so that rounding errors do not reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    actual = _sort_rows(df.toArrow())
    expected = _sort_rows(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            pa.types.is_nested(actual_col.type) or actual_col.type == expected_col.type
        ), f"type of {name}"
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert not mismatches, f"{name}: {mismatches[:3]}"
