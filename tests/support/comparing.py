"""Helpers for comparing Spark results with DuckDB SQL results."""

import importlib
import importlib.util
from collections import Counter
from pathlib import Path

import duckdb

from caretally.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_job_sql(job):
    """Return the constant named after the job from its sibling ``sql`` module, or ``None`` if there is none."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def query(input_dir, sql):
    """Run SQL in DuckDB against the source tables in ``input_dir`` and return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            table_path = Path(input_dir) / f"{table_name}.parquet"
            if table_path.exists():
                connection.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(table_name)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(input_dir, sql):
    return query(input_dir, sql)[1]


def to_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to 9 decimal places."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows_equal(df, expected):
    actual = to_multiset(df.collect())
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(df, input_dir, sql):
    expected_dtypes, expected_rows = query(input_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)
