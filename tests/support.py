"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbside.plans import sql
from kerbside.sources import schemas

TABLE_TYPES = {
    "trips": schemas.TRIP_TYPES,
    "resent_trips": dict(sorted(schemas.TRIP_TYPES.items())),
    "text_time_trips": schemas.TEXT_TIME_TRIP_TYPES,
    "erased_taxis": schemas.ERASURE_TYPES,
    "zone_cells": schemas.ZONE_CELL_TYPES,
    "erasure_file_lines": schemas.FILE_LINE_TYPES,
    "zone_file_lines": schemas.FILE_LINE_TYPES,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def cell_number(index: int) -> int:
    """Return a synthetic cell ID as an integer, the format used in the zone lookup."""
    return 0x8AA000000000000 + index


def cell(index: int) -> str:
    """Return a synthetic cell ID as a hex string, the format used in trip records."""
    return format(cell_number(index), "x")


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    taxi=1,
    time="2015-01-20 12:00",
    miles=2.0,
    fare=10.0,
    start=1,
    end=2,
    minutes=10,
    **other,
) -> dict:
    """Build a trip row. ``start`` and ``end`` are cell indexes or raw cell ID strings."""
    pickup = at(time) if isinstance(time, str) else time
    dropoff = None if None in (pickup, minutes) else pickup + timedelta(minutes=minutes)
    return {
        "taxi_id": taxi,
        schemas.PICKUP_TIME: pickup,
        schemas.DROPOFF_TIME: dropoff,
        "trip_distance": miles,
        "fare_amount": fare,
        schemas.PICKUP_CELL: cell(start) if isinstance(start, int) else start,
        schemas.DROPOFF_CELL: cell(end) if isinstance(end, int) else end,
        "received_at": dropoff,
        **other,
    }


def listing(index: int, zone: str | None, borough: str | None = "Centre") -> tuple:
    return cell_number(index), zone, borough


def make_file_lines(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def write_table(path: Path, table: str, rows: Iterable) -> None:
    """Write rows (dicts, tuples or scalars) to Parquet using the given input table's schema."""
    types = TABLE_TYPES[table]
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(types, row if isinstance(row, tuple) else [row]))
        )
        for row in rows
    ]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables. The zone lookup defaults to cells 1 to 4, the rest to empty."""
    tables.setdefault(
        "zone_cells",
        [
            listing(1, "A"),
            listing(2, "B"),
            listing(3, "C", "North"),
            listing(4, "D", "North"),
        ],
    )
    for table in TABLE_TYPES:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def data_files(directory: Path, suffix: str = "parquet") -> list[Path]:
    """List the data files in a directory recursively, including hidden subdirectories."""
    return sorted(path for path in directory.rglob(f"*.{suffix}") if path.is_file())


def read_csv_lines(directory: Path) -> list[str]:
    """Read the lines of the CSV file in a directory, which must contain exactly one."""
    (file,) = data_files(directory, "csv")
    return file.read_text(encoding="utf-8").splitlines()


@contextmanager
def stopped_at(
    owner: object, step: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the nth call to ``step``; assert the block raises."""
    original, calls = getattr(owner, step), []

    def inject_failure(*args, **kwargs):
        calls.append(step)
        should_fail = len(calls) == call
        if after or not should_fail:
            result = original(*args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_duckdb_query(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_TYPES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.execute(query)


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return run_duckdb_query(data_dir, sql.with_shared_ctes(query)).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    expected = run_duckdb_query(data_dir, query)
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"found {result_df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(result_df, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
