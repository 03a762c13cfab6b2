"""Test helpers for running DuckDB SQL over a data directory, comparing tables and inspecting query plans."""

from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.sources.tables import SCHEMAS, get_table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
