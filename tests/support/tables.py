"""Helpers for writing small input tables and comparing results against reference SQL."""

import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from picturemill.plans.registry import load_equivalent_sql
from picturemill.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(days=0, minutes=0, microseconds=0):
    """Return the timestamp at the given offset from 2024-01-01."""
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(
        days, minutes=minutes, microseconds=microseconds
    )


def write_table(path, table, rows):
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(
            Path(data_dir) / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql_file(data_dir, name):
    """Run the SQL file ``name`` in DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    relation = connection.sql(load_equivalent_sql(name))
    return list(relation.columns), relation.fetchall()


def get_sql_rows(data_dir, name):
    return run_sql_file(data_dir, name)[1]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert list(map(sort_key, actual)) == list(map(sort_key, expected))
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )


def write_files(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_files(folder):
    return {
        path.name: path.read_bytes()
        for path in Path(folder).iterdir()
        if path.is_file()
    }
