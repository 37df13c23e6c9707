"""Helpers for building small inputs and comparing results."""

import datetime as dt
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from careframe.catalog import Job, get_reference_sql
from careframe.settings import HOT_KEY_ROWS, SLICE_ROWS
from careframe.sources.schemas import SCHEMAS

# Lower the thresholds so that small test tables trigger hot key handling.
HOT_KEY_SETTINGS = {HOT_KEY_ROWS.name: 12, SLICE_ROWS.name: 3}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def day(day_number: int | None) -> dt.date | None:
    """Convert a day number to a date, where day 1 is 2024-01-01. Pass None through."""
    return (
        None
        if day_number is None
        else dt.date(2023, 12, 31) + dt.timedelta(days=day_number)
    )


def noon(day_number: int) -> dt.datetime:
    """Return 12:00 on the date given by :func:`day`."""
    return dt.datetime.combine(day(day_number), dt.time(12))


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_rows(
    path: Path, table: str, rows: list[dict], written: int | None = None
) -> None:
    """Write rows to Parquet with the table's schema, filling missing columns with null.

    ``written`` sets the modification time in epoch seconds, which determines the order
    in which a streaming source reads files.
    """
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    if written is not None:
        os.utime(path, (written, written))


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    """Write every extract to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract at ``source``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count each distinct row for order-independent comparison, rounding floats to 9 decimals."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def to_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def nulls_first_key(*values) -> tuple:
    """Return a sort key that matches Spark's ascending, nulls-first ordering."""
    return tuple((value is not None, value) for value in values)


def assert_matches_sql_spec(result_df: DataFrame, job: Job, source: str) -> None:
    """Assert that column names, types and rows match the job's reference SQL run in DuckDB."""
    expected = connect_duckdb(source).sql(get_reference_sql(job)).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(map(dict.values, actual.to_pylist())) == to_multiset(
        map(dict.values, expected.to_pylist())
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. It reflects AQE changes only after an action has run."""
    return df._jdf.queryExecution().executedPlan().toString()
