"""Helpers for comparing Spark and DuckDB results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.datasets import SCHEMAS


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in expected.schema if field.type != pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*exact_columns, *expected.column_names])
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col, expected_col = (
            actual[name].cast(expected[name].type),
            expected[name],
        )
        if name not in exact_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return "instant" if getattr(data_type, "tz", None) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
