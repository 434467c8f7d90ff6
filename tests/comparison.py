"""Compare a Spark result with a DuckDB query over the same data directory."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_pattern).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only float64 is compared with a tolerance.

    A NaN must be matched by a NaN.
    """
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_float64(field.type):
            matches &= np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-12,
            )
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            matches &= np.array(
                [a == b or (a != a and b != b) for a, b in pairs], dtype=bool
            )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, first in "
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, at_least: int = 0
) -> None:
    """Assert that ``df`` matches ``query`` run over ``data_dir``. The query must return ``at_least`` rows or more."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert expected.num_rows >= at_least, "the tables give this query nothing to find"
    assert_same_table(df.toArrow(), expected)
