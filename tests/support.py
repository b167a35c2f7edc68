"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
import re
from contextlib import redirect_stdout
from datetime import date, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stockwright.sources.schemas import SCHEMAS

TODAY = date(2026, 3, 18)

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    "DECIMAL(18,8)": pa.decimal128(18, 8),
    "DECIMAL(9,2)": pa.decimal128(9, 2),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def sample_data(name: str) -> str:
    """Return the sample data directory for the named scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def sale(sku_no: str | None, qty: int | None, ago: int = 0, **extra_columns) -> dict:
    """Build a sales line dated ``ago`` days before ``TODAY``."""
    return {
        "sku_no": sku_no,
        "sales_qty": qty,
        "sales_date": days_ago(ago),
        **extra_columns,
    }


def promotion(
    sku_no: str | None, start_ago: int, end_ago: int, planned: int | None = None
) -> dict:
    """Build a promotion row with dates given as days before ``TODAY``; negative offsets are in the future."""
    dates = {
        "promotion_start_date": days_ago(start_ago),
        "promotion_end_date": days_ago(end_ago),
    }
    return {"sku_no": sku_no, "plan_discount_count": planned, **dates}


def arrow_table(table: str, rows: list[dict], first_id: int = 1) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted columns are null and ids are sequential."""
    fields = re.findall(r"(\w+) ([A-Z_<>]+(?:\(\d+,\d+\))?)", SCHEMAS[table])
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    decimal_columns = {name for name, dtype in fields if dtype.startswith("DECIMAL")}
    records = []
    for row_id, row in enumerate(rows, start=first_id):
        assert row.keys() <= set(schema.names), row.keys() - set(schema.names)
        decimals = {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        records.append({"id": row_id, **row, **decimals})
    return pa.Table.from_pylist(records, schema)


def add_file(data_dir: Path | str, table: str, rows: pa.Table) -> None:
    """Write the rows as a new Parquet part file in a table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path | str, **rows: list[dict]) -> str:
    """Write all source tables to a directory; omitted tables are written empty."""
    assert rows.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        add_file(data_dir, table, arrow_table(table, rows.get(table, [])))
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the source tables in ``data_dir`` and return its rows."""
    with database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_csv(path: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read a directory of CSV files in filename order and return the header and rows."""
    header, rows = None, []
    for part in sorted(Path(path).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            header, *body = csv.reader(csv_file)
        rows += body
    return header, rows


def files_under(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, for asserting that nothing has changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (tuple(row[name] for name in keys) if len(keys) > 1 else row[keys[0]]): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n     got {got}\nexpected {want}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as a DuckDB query on the tables in ``data_dir``."""
    with database(data_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        expected_types = list(
            zip(
                result.columns,
                [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types],
            )
        )
        assert (
            df.dtypes == expected_types
        ), f"\n     got {df.dtypes}\nexpected {expected_types}"
        assert_same_rows(df.collect(), result.fetchall())


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _row_sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [
        (
            (0, "")
            if value is None
            else (1, str(value) if isinstance(value, list) else value)
        )
        for value in rounded
    ]
