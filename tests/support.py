"""Test helpers for writing small tables and comparing results."""

import importlib.util
import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from trunkwatch.sources import tables

ALL_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]
START_TIME = datetime(2025, 3, 5, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset):
    return START_TIME + timedelta(**offset)


def to_arrow_table(table, rows):
    """Convert dict rows to an Arrow table with the table's schema. Missing columns are null."""
    columns = (column.split() for column in table.schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_table(directory, table, rows):
    pq.write_table(
        to_arrow_table(table, rows), Path(directory) / f"{table.name}.parquet"
    )
    return str(directory)


def read_table(directory, table):
    return pq.read_table(Path(directory) / f"{table.name}.parquet").to_pylist()


def append_stream_file(directory, table, rows):
    """Add a Parquet file to a streaming source directory, with a later mtime than all existing files."""
    Path(directory).mkdir(exist_ok=True)
    file_index = len(os.listdir(directory))
    path = Path(directory) / f"part-{file_index:04}.parquet"
    pq.write_table(to_arrow_table(table, rows), path)
    os.utime(path, (time.time() + file_index, time.time() + file_index))


def crash(checkpoint):
    """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (Path(checkpoint) / "query" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_call_rows(*calls):
    """Fill in partial call records, defaulting to sequential IDs and an arrival time equal to ``record_ts``."""
    defaults = {"topic_partition": 0, "record_ts": START_TIME}
    return [
        {
            **defaults,
            "record_id": record_id,
            "arrived_at": call.get("record_ts", START_TIME),
            **call,
        }
        for record_id, call in enumerate(calls, 1)
    ]


def is_foreign(address):
    return (
        address is not None and address.startswith("+") and not address.startswith("+1")
    )


def read_international_calls(directory):
    return [
        call
        for call in read_table(directory, tables.CALL_EVENTS)
        if is_foreign(call["from_address"])
    ]


def read_json_lines(directory):
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [
        row["result"]
        for row in collect_dicts(
            df.select("number", expression.alias("result")).orderBy("number")
        )
    ]


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def collect_dicts(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps normalized to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def run_sql(sql, directory):
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return collect_dicts(pa.table(connection.sql(sql)))


def get_reference_sql(query):
    """Return the query's reference SQL from its sibling ``duckdb_sql`` module, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    if importlib.util.find_spec(f"{package}.duckdb_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{package}.duckdb_sql"), query.__name__.upper(), None
    )


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets and share the same column order, with a float tolerance of 1e-9."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row.values() if not isinstance(value, float)]
            ),
        )

    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert list(actual_row) == list(expected_row)
        float_cols = (
            name for name, value in expected_row.items() if isinstance(value, float)
        )
        assert actual_row == {
            **expected_row,
            **{
                name: pytest.approx(expected_row[name], rel=1e-9, abs=1e-9)
                for name in float_cols
            },
        }
    assert len(actual) == len(expected)
