"""Helpers for building small test tables and comparing Spark results with reference SQL."""

from __future__ import annotations

import math
import os
import time
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fieldwork.schemas import SCHEMAS
from fieldwork.sources import published

INPUT_TABLES = (
    "call_results",
    "script_results",
    "caller_sessions",
    "participations",
    "hub_events",
    "hubs",
    "roster",
    "sync_control",
    "source_registry",
    "sheet_rows",
    "master_contacts",
    "template_runs",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the declared schema from dicts or tuples. Omitted fields are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def append_parquet_file(data_dir: str | Path, table_name: str, rows: list) -> None:
    """Append rows to a table in ``data_dir`` as a single Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(os.listdir(table_dir))
    temp_path = table_dir / "_arriving"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    # Streams read files in modification-time order and must never see a partially written file.
    os.utime(temp_path, (time.time() + part_number,) * 2)
    temp_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def write_tables(data_dir: str | Path, **tables: list) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    dtypes = (
        pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in strip_timezones(result).columns)
    rows = (
        tuple(str(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    )
    return sorted(rows, key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    actual = strip_timezones(actual)
    expected = strip_timezones(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def _simulate_crash(table: str, after_writing: bool):
    original_commit = published._commit

    def commit_or_crash(df, path, *args):
        if not path.endswith(f"/{table}"):
            return original_commit(df, path, *args)
        if after_writing:
            original_commit(df, path, *args)
        raise SimulatedCrash(f"stopped at {table}")

    with mock.patch.object(published, "_commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=f"stopped at {table}"
        ):
            yield


def stopped_before_writing(table: str):
    """Return a context manager that injects and expects a crash just before ``table`` is committed."""
    return _simulate_crash(table, after_writing=False)


def stopped_after_writing(table: str):
    """Return a context manager that injects and expects a crash just after ``table`` is committed."""
    return _simulate_crash(table, after_writing=True)
