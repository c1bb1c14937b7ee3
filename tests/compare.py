"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the float columns cast to float32 to ignore rounding differences."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(
            name, table[name].cast(pa.float32(), safe=False)
        )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual[name].to_numpy(), expected[name].to_numpy(), err_msg=name
            )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a job's result matches the output of the reference SQL on the same tables."""
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def read_csv_lines(csv_dir: Path) -> list[str]:
    """Return a single header followed by the data lines of all part files in a Spark CSV output directory."""
    parts = [path.read_text().splitlines() for path in sorted(csv_dir.glob("*.csv"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]
