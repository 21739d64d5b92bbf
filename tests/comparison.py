"""Compare a DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_tables_dir(scale_factor: str) -> str:
    """Return the sample table directory for a scale factor, such as `sf0.01`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only `mean_*` columns have a float tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in expected_row
        ), f"{actual_row} is not {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _values_match(column_name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        tolerance = 1e-9 if column_name.startswith("mean_") else 0.0
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
