"""Helpers shared by the tests."""

import codecs
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from fieldops.definitions import build_sql_definition

TABLES = (
    "commercial_orders",
    "emergency_orders",
    "lookup_sheet",
    "order_workbooks",
    "order_csv_files",
    "city_boundaries",
)


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def load_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return ds.dataset(Path(data_dir, f"{table_name}.parquet")).to_table()


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if Path(data_dir, f"{table_name}.parquet").exists():
                connection.register(table_name, load_table(data_dir, table_name))
        return pa.table(connection.sql(query))


def run_reference_sql(data_dir: str | Path, job_name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against the tables in ``data_dir``."""
    return run_sql(data_dir, build_sql_definition(job_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(field.name, "ascending") for field in sort_fields])
        for t in (actual, expected)
    )
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            row_idx = next(
                i
                for i, pair in enumerate(zip(left.to_pylist(), right.to_pylist()))
                if pair[0] != pair[1]
            )
            actual_row, expected_row = (
                table.take([row_idx]).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{field.name}: {actual_row} != {expected_row}")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_export_parts(
    output_dir: Path, export_name: str
) -> list[tuple[list[str], str]]:
    """Return the header and body of each CSV part file in an export. Every file must start with a BOM."""
    parts = []
    for path in sorted((output_dir / "exports" / export_name).glob("*.csv")):
        content = path.read_bytes()
        assert content.startswith(codecs.BOM_UTF8)
        header, _, body = content.decode("utf-8-sig").partition("\n")
        parts.append((header.split(";"), body))
    assert parts
    return parts


def get_file_stats(directory: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``directory``, recursively."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
