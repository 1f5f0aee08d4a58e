"""Helpers for comparing results and building small test inputs."""

import json
import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweir.sources.inputs import INPUT_SCHEMAS, input_path

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Monday, 4 March 2024, at midnight UTC.
MONDAY_MS = 1_709_510_400_000

SQL_TIMEOUT_SECONDS = 90


def millis_to_datetime(millis: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)


def message(
    message_id: int, payload: dict | str | bytes | None, arrived_ms: float = MONDAY_MS
) -> tuple:
    """Build a topic record, deriving its partition and offset from the message ID."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    content = text.encode() if isinstance(text, str) else text
    return (
        message_id,
        message_id % 2,
        message_id // 2,
        millis_to_datetime(arrived_ms),
        content,
    )


def write_rows(path: Path | str, schema: StructType, rows: Iterable[Sequence]) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table, schema in INPUT_SCHEMAS.items():
        write_rows(input_path(str(data_dir), table), schema, tables.get(table, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        watchdog = threading.Timer(SQL_TIMEOUT_SECONDS, connection.interrupt)
        watchdog.start()
        try:
            return connection.sql(sql).to_arrow_table()
        finally:
            watchdog.cancel()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    values = df.select(name).toArrow()[0].to_pylist()
    return sorted(values, key=lambda value: (value is None, value))


def _order(row: Sequence) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    doubles = (value for value in row if isinstance(value, float))
    float_keys = [(1, 0.0) if math.isnan(value) else (0, value) for value in doubles]
    return exact_keys, [value is None for value in row], float_keys


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected = sorted(expected, key=_order)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if len(row) != len(expected_row)
        or not all(map(_values_match, row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (got, wanted): {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL query's result in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    fields, expected_fields = (
        list(zip(t.schema.names, t.schema.types)) for t in (actual, expected)
    )
    assert fields == expected_fields, f"columns {fields} instead of {expected_fields}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
