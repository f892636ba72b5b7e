"""Helpers for comparing Spark results with reference SQL and hand-written expected tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffinlake.plans.definitions import build_sql_definition
from tiffinlake.sources.feeds import get_feed_path
from tiffinlake.sources.schemas import FEED_SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the feeds in `source_dir` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for feed_name in FEED_SCHEMAS:
            path = Path(get_feed_path(source_dir, feed_name))
            if path.exists():
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(parquet_path)).create_view(feed_name)
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = [
        field
        for field in table.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-6,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_reference_sql(
    result_df: DataFrame, source_dir: str, definition_name: str
) -> None:
    """Assert that `result_df` matches the output of the named SQL definition run against the same feeds."""
    assert_tables_equal(
        result_df, run_sql(source_dir, build_sql_definition(definition_name))
    )
