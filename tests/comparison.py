"""Compare a Spark result with the DuckDB reference query of the same name."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.queries import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql.build_statement(query_name)))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_names(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        _sort_for_comparison(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    for field in expected.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, (field.name, mismatches[:3])
